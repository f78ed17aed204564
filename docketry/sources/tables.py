"""Readers that load Parquet inputs with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry import schemas
from docketry.sources.storage import Location

_FILE_COUNT_THRESHOLD = 2_000


def read_rows(spark: SparkSession, table: str, path: Location) -> DataFrame:
    """Read a Parquet file or directory with the schema `schemas.TABLES[table]`."""
    return spark.read.schema(schemas.TABLES[table]).parquet(os.fspath(path))


def read_table(spark: SparkSession, data_dir: Location, table: str) -> DataFrame:
    """Read the table at `<data_dir>/<table>.parquet`."""
    return read_rows(spark, table, f"{os.fspath(data_dir)}/{table}.parquet")


def read_tables(
    spark: SparkSession, data_dir: Location, *tables: str
) -> list[DataFrame]:
    """Read multiple tables from `data_dir`, in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_rows(
    spark: SparkSession, table: str, input_dir: Location, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in `input_dir` with the schema `schemas.TABLES[table]`."""
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(os.fspath(input_dir))


def prune_files_by_key(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Prune a Parquet scan to the files containing a key in `keys_df`, found by reading only the key column.

    For selective lookups, this avoids reading photos from the other files. If the
    keys span too many files, `df` is returned unchanged.
    """
    file_path = F.col("_metadata.file_path")
    matching_files = (
        df.select(join_key, file_path)
        .join(keys_df, join_key, "left_semi")
        .select("file_path")
        .distinct()
    )
    paths = [row.file_path for row in matching_files.head(_FILE_COUNT_THRESHOLD)]
    return (
        df.filter(file_path.isin(paths)) if len(paths) < _FILE_COUNT_THRESHOLD else df
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive per-row work.

    Large inputs already have enough parallelism and are returned unchanged, so
    this never shuffles more than two splits per core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        df.rdd.getNumPartitions() <= 2 * parallelism
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small_scan else df
