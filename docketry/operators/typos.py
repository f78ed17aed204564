"""Find all name pairs within edit distance 2 without comparing non-matching pairs.

Two names are at most two edits apart if and only if both can be written as

    prefix + gap + middle + gap + suffix

with the same prefix, middle and suffix, where each gap is zero or one character.
These three parts form a blocking key (the `stencil` columns) used to join names.
All names that share a key are true matches, so the cost scales with the output
size instead of quadratically with a block of unverified candidates.

Each name needs few blocking keys, regardless of its length. The gaps can be placed
at the first and last positions where two names differ, so they only occur at branch
points: positions where another name with the same prefix (or suffix) diverges. If
the differences touch or overlap, the two gaps are adjacent.

The input is scanned several times, so pass a materialized table rather than an expensive plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.sources.scratch import frees_scratch, materialize
from docketry.sources.tables import repartition_small_scan

MAX_EDITS = 2
_LONG_NAME_LENGTH = 64

# Two hashes of the prefix, middle and suffix.
_BLOCKING_KEY_COLUMNS = ["stencil", "stencil_check"]


def find_typo_pairs(names: DataFrame) -> DataFrame:
    """Return `a`, `b` and `distance` for all pairs of the distinct `name` values at edit distance 1 or 2; a < b."""
    shared_keys = _find_shared_blocking_keys(names)
    is_single_edit = F.bool_or(F.col("a.single_gap") & F.col("b.single_gap"))
    return (
        shared_keys.alias("a")
        .join(shared_keys.alias("b"), _BLOCKING_KEY_COLUMNS)
        .filter("a.name < b.name")
        .groupBy(F.col("a.name").alias("a"), F.col("b.name").alias("b"))
        .agg(F.when(is_single_edit, 1).otherwise(2).alias("distance"))
    )


def build_typo_edges(names: DataFrame) -> DataFrame:
    """Build a sparse edge list (`a`, `b`) that preserves connectivity by linking each block's names to its minimum."""
    shared_keys = _find_shared_blocking_keys(names)
    min_names = materialize(
        shared_keys.groupBy(*_BLOCKING_KEY_COLUMNS).agg(F.min("name").alias("a"))
    )
    return (
        shared_keys.join(min_names, _BLOCKING_KEY_COLUMNS)
        .selectExpr("a", "name AS b")
        .filter("a < b")
    )


def find_best_neighbor_rank(names: DataFrame, letters_per_edit: int = 0) -> DataFrame:
    """For each distinct `name` with neighbors within two edits, return the lowest `rank` among it and its neighbors.

    `near_rank` is the equivalent within one edit. Null ranks are ignored. A name is allowed one edit for every
    `letters_per_edit` characters of its length.
    """
    n_edits = F.when(F.col("single_gap"), 1).otherwise(MAX_EDITS)
    shared_keys = _find_shared_blocking_keys(names).filter(
        F.length("name") >= letters_per_edit * n_edits
    )

    def min_rank_aggs(near_rank_column: str) -> list[Column]:
        return [
            F.min("rank").alias("rank"),
            F.min(F.when(F.col("single_gap"), F.col(near_rank_column))).alias(
                "near_rank"
            ),
        ]

    block_ranks = materialize(
        shared_keys.join(names, "name")
        .groupBy(*_BLOCKING_KEY_COLUMNS)
        .agg(*min_rank_aggs("rank"))
    )
    return (
        shared_keys.join(block_ranks, _BLOCKING_KEY_COLUMNS)
        .groupBy("name")
        .agg(*min_rank_aggs("near_rank"))
    )


@frees_scratch
def _find_shared_blocking_keys(names: DataFrame) -> DataFrame:
    """Return each name with the blocking keys it shares with at least one other name.

    Names in a block differ in at most two characters, so block size is bounded by the alphabet.
    """
    names = names.select("name", F.xxhash64("name").alias("name_key"))
    blocking_keys = _generate_blocking_keys(
        repartition_small_scan(
            materialize(_with_branch_points(repartition_small_scan(names)))
        )
    )
    window = Window.partitionBy("stencil")
    shared_keys = blocking_keys.withColumn(
        "shared", F.min("name_key").over(window) < F.max("name_key").over(window)
    ).filter("shared")
    return materialize(
        shared_keys.distinct()
        .join(names, "name_key")
        .select("name", "single_gap", *_BLOCKING_KEY_COLUMNS)
    )


def _with_branch_points(names: DataFrame) -> DataFrame:
    """Add `heads` and `tails`: the prefix and suffix lengths at which another name diverges.

    Long names are only compared with names of similar length; otherwise, the many
    truncations of one pasted remark would create a branch point at every character.
    Long prefixes are identified by their length and trailing characters, which keeps
    the cost linear and may add extra branch points but never misses one.
    """
    band_bounds = [
        F.floor(
            F.greatest(F.length("text") + offset, F.lit(_LONG_NAME_LENGTH)) / MAX_EDITS
        )
        for offset in (0, MAX_EDITS)
    ]
    prefixes = (
        names.select(
            "name_key",
            F.posexplode(F.array("name", F.reverse("name"))).alias("side", "text"),
        )
        .withColumn("band", F.explode(F.sequence(*band_bounds)))
        .selectExpr("*", "length(text) AS size", "encode(text, 'UTF-32') AS letters")
        .withColumn("depth", F.explode(F.sequence(F.lit(0), "size")))
        .withColumn("span", F.least("depth", F.lit(_LONG_NAME_LENGTH)))
        .selectExpr(
            "name_key",
            "side",
            "depth",
            "xxhash64(side, band, depth, substr(letters, 4 * (depth - span) + 1, 4 * span)) AS stem",
            "xxhash64(substr(letters, 4 * depth + 1, 4)) AS next",
        )
    )
    branch_points = (
        prefixes.groupBy("stem")
        .agg((F.min("next") < F.max("next")).alias("forks"))
        .filter("forks")
    )
    prefix_lengths, suffix_lengths = (
        F.collect_set(F.when(F.col("side") == side, F.col("depth"))) for side in (0, 1)
    )
    branches_by_name = prefixes.join(
        materialize(branch_points), "stem", "left_semi"
    ).groupBy("name_key")
    return names.join(
        branches_by_name.agg(
            prefix_lengths.alias("heads"), suffix_lengths.alias("tails")
        ),
        "name_key",
    )


def _generate_blocking_keys(names_with_branch_points: DataFrame) -> DataFrame:
    """Return `name_key` and the hashes of each blocking key, whose middle spans the offsets [`start`, `stop`).

    `single_gap` is true if at most one character lies between the prefix and suffix.
    Two names that share a key and both have this flag are one edit apart.
    """
    adjacent_gaps = F.array(
        *(F.col("size") - F.col("n_head") - width for width in range(MAX_EDITS + 1))
    )
    return (
        names_with_branch_points.withColumn("size", F.length("name"))
        .withColumn("n_head", F.explode("heads"))
        .withColumn("head", F.expr("xxhash64(left(name, n_head))"))
        .withColumn("n_tail", F.explode(F.array_union("tails", adjacent_gaps)))
        .withColumn("tail", F.expr("xxhash64(right(name, n_tail))"))
        .withColumn("start", F.expr("explode(array(n_head, n_head + 1))"))
        .withColumn("stop", F.expr("explode(array(size - n_tail, size - n_tail - 1))"))
        .filter("n_tail >= 0 AND start <= stop")
        .withColumn("middle", F.expr("xxhash64(substr(name, start + 1, stop - start))"))
        .selectExpr(
            "name_key",
            "size - n_head - n_tail <= 1 AS single_gap",
            "xxhash64(head, middle, tail) AS stencil",
            "xxhash64(0, tail, middle, head) AS stencil_check",
        )
    )
