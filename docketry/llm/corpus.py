"""Corpus table helpers and the edge-case handling shared by all operators in this package.

- Null text is treated as empty. Texts are always processed in full.
- Rows with a null id cannot be referenced and are dropped.
- Rows are deduplicated by id, keeping the row whose text sorts first.
- Other columns are never read, regardless of their names or values.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.sources.scratch import materialize
from docketry.sources.storage import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: Location, table: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{os.fspath(data_dir)}/{table}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id, keeping all columns. Texts are shuffled only if there are duplicate ids."""
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    ranked = df.select(
        id_col,
        row_struct.alias("row"),
        F.struct(text_col, F.to_json(row_struct)).alias("rank"),
    )
    return (
        ranked.groupBy(id_col).agg(F.min_by("row", "rank").alias("row")).select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return a unique `doc_id` and a non-null `text` for each document."""
    columns = F.col("doc_id").cast("long"), F.coalesce(
        F.col("text").cast("string"), F.lit("")
    ).alias("text")
    return deduplicate_by_id(docs.select(*columns))


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files immediately instead of waiting for garbage collection.

    Each step shuffles roughly the size of the corpus, so this limits a job's disk usage to that of its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def hint_document_join(annotations: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint for joining document or line annotations to their texts.

    Annotations grow with the corpus, so they are never broadcast. They are far smaller than the texts, so each task
    builds a hash table from its partition, which avoids sorting the texts.
    """
    return annotations.hint("shuffle_hash")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
