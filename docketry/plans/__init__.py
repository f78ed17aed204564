"""Predefined pipelines over a directory of tables: functions that take `(spark, data_dir)` and return a DataFrame.

Each plan composes a few operators and jobs with fixed parameters, so it also
serves as a usage example. Plans that write data use a new scratch folder.
Where the result can be expressed in SQL, a DuckDB reference query is defined
next to the function, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PLAN_MODULES = ("search", "pages", "ingest", "corrections", "reports", "predictions")


def find_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _PLAN_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
