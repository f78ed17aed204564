import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docketry.operators.running import (
    running_max,
    running_min,
    with_row_number,
    total,
    with_running_aggregates,
)
from tests.support import collect_multiset, frame, collect_rows


@pytest.fixture
def many_slices(settings, slice_small_groups):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_aggregates_match_sequential_reference(spark, many_slices):
    rng = random.Random(3)
    keys = ["hot", "hot", None, "warm"]
    rows = [
        (
            rng.choice([*keys, f"k{i % 40}"]),
            i,
            rng.choice([None] * 9 + [rng.randint(-99, 99)]),
        )
        for i in range(600)
    ]
    values_by_key = defaultdict(list)
    expected = Counter()
    for key, position, value in rows:
        preceding = values_by_key[key]
        expected[
            key,
            position,
            value,
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        ] += 1
        preceding += [] if value is None else [value]

    df = frame(
        spark, "key string, position int, value int", rng.sample(rows, len(rows))
    )
    value = F.col("value")
    result = with_running_aggregates(
        df,
        ["key"],
        F.col("position"),
        sum=total(value),
        min=running_min(value),
        max=running_max(value),
    )
    assert collect_multiset(result) == expected


def test_large_group_is_split_across_partitions(spark, slice_small_groups):
    df = spark.range(4000).withColumn("key", F.lit("everything"))
    numbered = with_row_number(df, ["key"], F.col("id"), "n").withColumn(
        "task", F.spark_partition_id()
    )
    result = collect_rows(numbered, "id", "n", "task")
    assert all(row_number == row_id + 1 for row_id, row_number, _ in result)
    assert max(Counter(partition_id for _, _, partition_id in result).values()) < 1000


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_global_row_numbers_are_contiguous(spark, many_slices, n_rows):
    numbered = with_row_number(spark.range(n_rows), [], -F.col("id"), "n", start=0)
    assert sorted(collect_rows(numbered)) == [
        (i, n_rows - 1 - i) for i in range(n_rows)
    ]
