"""Helpers for writing algorithms as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def interleave_strings(separators: Column, tokens: Column) -> Column:
    """Concatenate two string arrays in alternating order: `separators[0]`, `tokens[0]`, `separators[1]`, and so on."""
    return F.array_join(
        F.zip_with(separators, tokens, lambda sep, token: F.concat_ws("", sep, token)),
        "",
    )
