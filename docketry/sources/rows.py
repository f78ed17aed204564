"""Helpers for streaming each partition's rows through Python to perform per-file I/O."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Row = dict[str, Any]

_BATCH_ROWS = 4_096
_BATCH_BYTES = 16 * 2**20
_MIN_FILES_PER_TASK = 100
_MAX_FILES_PER_TASK = 50_000


def estimate_file_task_count(df: DataFrame, n_files: int) -> int:
    """Estimate the task count for rows that each reference a photo. Spark would only consider the small row size.

    Starting a task costs as much as opening thousands of files, so tasks are large and scheduled in full waves.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_files / (parallelism * _MAX_FILES_PER_TASK))
    return max(min(n_waves * parallelism, n_files // _MIN_FILES_PER_TASK), 1)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[Row]], Iterator[Row]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `transform` to each partition's rows, emitting Arrow batches bounded by row count and photo bytes."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffered_rows.append(row)
            buffered_bytes += sum(
                len(photo or b"")
                for photo in (row.get("content"), *(row.get("pages") or ()))
            )
            if len(buffered_rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)
