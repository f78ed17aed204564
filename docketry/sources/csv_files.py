"""Read and write CSV files (RFC 4180, UTF-8, with a header) so that strings round-trip losslessly."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.storage import Location

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: Location) -> None:
    """Write CSV to a folder that must not exist yet. Nulls become empty fields, and empty strings become `""`."""
    df.write.options(**_CSV_OPTIONS).csv(os.fspath(folder))


def read_csv(spark: SparkSession, folder: Location, schema: str) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    # Spark reads empty fields and values equal to `nullValue` as null. Use a random sentinel, as the default matches `""`.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(os.fspath(folder))
