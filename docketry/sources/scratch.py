"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A session without that setting keeps them below its warehouse folder, which executors share too.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docketry.sources.storage import open_filesystem, qualify_uri

# The folders created in each active scope, outermost first.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scratch scopes", default=())
_folder_of_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/docketry-scratch"
    )


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder URI that all executors can access, without creating the folder."""
    folder = qualify_uri(
        spark, f"{_get_scratch_root(spark)}/docketry-{purpose}-{uuid.uuid4().hex}"
    )
    if scopes := _scopes.get():
        scopes[-1].append(folder)
    return folder


def _remove_folder(folder: str) -> None:
    filesystem, path = open_filesystem(folder)
    with suppress(OSError):
        filesystem.delete_dir(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit.

    Use this around work whose results are written elsewhere. Outside a scope,
    folders persist like Spark checkpoints, as lazy results may still read them.
    """
    created_folders: list[str] = []
    token = _scopes.set((*_scopes.get(), created_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in created_folders:
            _remove_folder(folder)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, using `spark` if given.

    This truncates lineage and survives executor loss. It also makes joins safe:
    Spark knows the table's actual size, so it broadcasts the table only if it
    is small. Otherwise it shuffles both sides in a way that lets adaptive query
    execution split skewed partitions, which it cannot do right after an aggregation.
    """
    spark = spark or df.sparkSession
    folder = new_scratch_folder(spark, "table")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder
    )
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _folder_of_table[materialized_df] = folder
    return materialized_df


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("n_rows")))
    return materialized_df, observation.get["n_rows"]


def retain_scratch_folders(df: DataFrame) -> DataFrame:
    """Exclude the folders that `df` reads from this scope's cleanup, transferring them to the parent scope if any."""
    *outer_scopes, current_scope = _scopes.get()
    input_paths = _get_input_paths(df._jdf.queryExecution().analyzed())
    if outer_scopes:
        outer_scopes[-1].extend(
            folder for folder in current_scope if folder in input_paths
        )
    current_scope[:] = [folder for folder in current_scope if folder not in input_paths]
    return df


def _get_input_paths(plan: Any) -> str:
    leaves = plan.collectLeaves()
    subqueries = plan.subqueriesAll()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    file_relations = (
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
    subquery_paths = (
        _get_input_paths(subqueries.apply(i)) for i in range(subqueries.size())
    )
    return " ".join(
        [
            *(
                relation.location().rootPaths().mkString(" ")
                for relation in file_relations
            ),
            *subquery_paths,
        ]
    )


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to delete its scratch tables, except those that its result still reads."""

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope():
            return retain_scratch_folders(operator(*args, **kwargs))

    return wrapper


def discard(*dfs: DataFrame) -> None:
    """Delete the scratch tables of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folder_of_table.pop(df, None):
            _remove_folder(folder)
