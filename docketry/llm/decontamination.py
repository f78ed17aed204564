"""Finding benchmark passages in training documents, even with some words replaced. Built-in functions only.

A spaced seed is the hash of the words under the ones of a fixed mask, so it ignores those under the zeros. Test and
training seeds are joined, and the words around each hit are compared. The masks are lossless: however the allowed
substitutions fall within a window, one of them fits between (Burkhardt and Kärkkäinen, 2003).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.corpus import materialize_and_clean_shuffle, select_document_texts
from docketry.llm.expressions import let
from docketry.sources.scratch import discard


def _mask_positions(mask: str) -> list[int]:
    return [place for place, sign in enumerate(mask) if sign == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is `window` aligned words of which at most `substitutions` differ. `masks` must catch every one."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        placements = [
            {start + place for place in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks would miss a window with substitutions at {changed}"
                )

    @property
    def reach(self) -> int:
        """How many words before a seed a window that holds it can begin."""
        return self.window - min(map(len, self.masks))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    seeds_per_pass: int = 10_000_000,
) -> DataFrame:
    """`doc_id`, `contaminated`, the `item_ids` that it overlaps and `n_overlap_words`, for each document.

    Words are runs of letters and digits, in lower case. An item shorter than the window counts where it occurs whole
    and unchanged; one shorter than every mask, or null, is no evidence and never counts. Every row of `benchmark` is
    an item, even if its `item_id` is null or repeats. A null or empty text is clean, as is everything if the benchmark
    is empty. See `corpus` for other odd input.

    Only hashes are broadcast, about `seeds_per_pass` at a time; a benchmark with more takes several scans of
    the corpus, which itself is never shuffled.
    """
    docs = select_document_texts(docs)
    items = _extract_seeds(
        benchmark.select("item_id", F.col("text").cast("string")), "item_id", seeds
    )
    length = F.least(F.lit(seeds.window), F.size("words") - seeds.reach).alias("length")
    test = materialize_and_clean_shuffle(
        items.select(
            "seed", "item_id", length, _seed_context_words(seeds).alias("test_words")
        ).distinct()
    )

    n_passes = max(math.ceil(test.count() / seeds_per_pass), 1)
    parts = []
    for number in range(n_passes):
        wanted = test.filter(F.pmod("seed", F.lit(n_passes)) == number).select("seed")
        hits = _extract_seeds(docs, "doc_id", seeds).join(
            F.broadcast(wanted), "seed", "left_semi"
        )
        parts.append(
            materialize_and_clean_shuffle(
                hits.select(
                    "seed",
                    "doc_id",
                    "position",
                    _seed_context_words(seeds).alias("training_words"),
                )
            )
        )

    hits = reduce(DataFrame.unionByName, parts).join(test, "seed")
    covered = hits.select(
        "doc_id", "item_id", F.explode(_verified_positions(seeds)).alias("position")
    )
    found = materialize_and_clean_shuffle(
        covered.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.size(F.collect_set("position")).cast("long").alias("n_overlap_words"),
        )
    )
    discard(test, *parts)
    return (
        docs.select("doc_id")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_overlap_words").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("n_overlap_words", F.lit(0)).alias("n_overlap_words"),
        )
    )


def _extract_seeds(rows: DataFrame, key: str, seeds: SpacedSeeds) -> DataFrame:
    """A `seed` for each mask at each word `position`. `words` starts with `reach` nulls, so slices of it line up."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    words = F.concat(
        F.array_repeat(F.lit(None).cast("string"), seeds.reach), found
    ).alias("words")
    last = F.size("words") - seeds.window
    positions = F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias(
        "position"
    )
    hashes = (
        F.xxhash64(
            F.lit(number),
            *(
                F.get("words", F.col("position") + (seeds.reach + place))
                for place in _mask_positions(mask)
            ),
        )
        for number, mask in enumerate(seeds.masks)
    )
    fitting = (
        F.when(F.col("position") + (seeds.reach + len(mask)) <= F.size("words"), seed)
        for mask, seed in zip(seeds.masks, hashes)
    )
    return (
        rows.select(key, words)
        .select("*", positions)
        .select("*", F.explode(F.array(*fitting)).alias("seed"))
    )


def _seed_context_words(seeds: SpacedSeeds) -> Column:
    """The words of all windows that hold the seed."""
    return F.slice("words", F.col("position") + 1, seeds.reach + seeds.window)


def _verified_positions(seeds: SpacedSeeds) -> Column:
    """The document's word positions in those windows around a hit that are overlaps."""
    length = F.col("length")
    allowed = F.when(length == seeds.window, seeds.substitutions).otherwise(0)
    # A place outside either text rules a window out.
    outside = F.lit(seeds.window)
    costs = F.zip_with(
        "training_words",
        "test_words",
        lambda a, b: F.coalesce((a != b).cast("int"), outside),
    )

    def overlap_starts(cost: Column) -> Column:
        def is_overlap(start: Column) -> Column:
            total = F.aggregate(
                F.slice(cost, start + 1, length), F.lit(0), lambda a, b: a + b
            )
            return (start + length <= F.size(cost)) & (total <= allowed)

        return F.filter(F.sequence(F.lit(0), F.lit(seeds.reach)), is_overlap)

    starts = F.transform(
        let(costs, overlap_starts),
        lambda start: F.col("position") - seeds.reach + start,
    )
    return F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + length - 1))
        )
    )
