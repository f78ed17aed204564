"""Skew-tolerant running aggregates and row numbers.

A window function processes each group in a single task, which does not scale to
a hot key such as a shared terminal with a third of all clicks. Large groups are
detected by sampling and range-partitioned into slices of consecutive rows. The
window runs within each slice, and the totals of the group's preceding slices are
joined in. All other groups use a regular window. Sampling affects only the
execution strategy, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docketry.sources.scratch import materialize

# Groups with an estimated row count at or above this threshold are split into slices.
LARGE_GROUP_ROWS = 20_000
# Only the N largest groups are sliced; any other group holds less than 1/N of the rows.
_MAX_LARGE_GROUPS = 2_000
_SAMPLES_PER_LARGE_GROUP = 40
# Target rows per slice. Slices grow larger if their count would exceed _MAX_SLICES.
_SLICE_ROWS = 1_000_000
_MAX_SLICES = 50_000


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of non-null values, which is null for an empty window frame."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of non-null values, which is null for an empty window frame."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame, group: Sequence[str], order: Column, **aggs: RunningAggregate
) -> DataFrame:
    """Add columns that aggregate the preceding rows in each group, excluding the current row.

    `order` sorts ascending and should have no ties. The input is scanned several
    times, so pass a materialized table rather than an expensive plan.
    """
    if not group:
        partitioned = df.withColumn("_all", F.lit(0)).repartitionByRange(order)
        return _aggregate_by_slice(partitioned, ["_all"], order, aggs).drop("_all")
    large_groups = _find_large_groups(df, group)
    if not large_groups:
        return _aggregate_single_window(df, group, order, aggs)
    is_large = F.xxhash64(*group).isin(list(large_groups))
    n_slices = max(
        sum(large_groups.values()) // _SLICE_ROWS,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = df.filter(is_large).repartitionByRange(
        min(n_slices, _MAX_SLICES), *group, order
    )
    small_group_results = _aggregate_single_window(
        df.filter(~is_large), group, order, aggs
    )
    return small_group_results.unionByName(
        _aggregate_by_slice(partitioned, group, order, aggs)
    )


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Column, name: str, start: int = 1
) -> DataFrame:
    """Add a consecutive bigint row number within each group, or across the whole table if `group` is empty."""
    return with_running_aggregates(
        df, group, order, **{name: total(F.lit(1))}
    ).withColumn(name, F.col(name) + start)


def _find_large_groups(df: DataFrame, group: Sequence[str]) -> dict[int, int]:
    """Return the estimated row counts of the largest groups, keyed by group key hash."""
    fraction = min(1.0, _SAMPLES_PER_LARGE_GROUP / LARGE_GROUP_ROWS)
    sample = df.select(*group).sample(fraction, seed=0)
    sizes = sample.groupBy(F.xxhash64(*group)).agg(
        F.ceil(F.count("*") / fraction).alias("n_rows")
    )
    return dict(
        sizes.filter(F.col("n_rows") >= LARGE_GROUP_ROWS)
        .orderBy(F.desc("n_rows"))
        .head(_MAX_LARGE_GROUPS)
    )


def _preceding_window(
    partition_columns: Sequence[str], order: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_single_window(
    df: DataFrame,
    group: Sequence[str],
    order: Column,
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_window(group, order)
    null_value = F.lit(None)
    return df.withColumns(
        {
            name: agg.merge(agg.aggregate(agg.value).over(window), null_value)
            for name, agg in aggs.items()
        }
    )


def _aggregate_by_slice(
    partitioned: DataFrame,
    group: Sequence[str],
    order: Column,
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates within each slice and merge in the totals of preceding slices.

    `partitioned` must be range-partitioned by `group` and `order`; each partition is a slice.
    """
    # Range boundaries are non-deterministic across evaluations, so materialize to keep slice assignments stable.
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    n_slices = max(len(sliced.inputFiles()), 1)
    partials = _aggregate_single_window(
        sliced.repartitionById(n_slices, "_slice"), [*group, "_slice"], order, aggs
    )

    # Groups are contiguous, so this has fewer than n_slices + _MAX_LARGE_GROUPS rows.
    slice_totals = sliced.groupBy(*group, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    preceding_totals = slice_totals.select(
        F.struct(*group, "_slice").alias("_place"),
        *(
            agg.aggregate(F.col(name))
            .over(_preceding_window(group, "_slice"))
            .alias(f"_{name}")
            for name, agg in aggs.items()
        ),
    )
    merged_columns = (
        agg.merge(F.col(name), F.col(f"_{name}")).alias(name)
        for name, agg in aggs.items()
    )
    keyed = partials.withColumn("_place", F.struct(*group, "_slice"))
    return keyed.join(F.broadcast(preceding_totals), "_place", "left").select(
        *partitioned.columns, *merged_columns
    )
