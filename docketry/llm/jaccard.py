"""An exact Jaccard self-join on word shingles, returning connected components of linked (similar) documents.

1. Count shingles across the corpus. Shingles that occur once add to a set's size but never to an overlap, so drop
   them, along with any document that has too few shared shingles to reach the threshold.
2. Deduplicate identical sets.
3. Apply prefix filtering: two similar sets must share a shingle in their prefixes (their rarest few shingles). Each
   shingle's leader is the smallest id with that shingle in its prefix. Assign each set to the neighbourhood of each
   of its prefix shingles' leaders, so any two similar sets have a neighbourhood in common.
4. Index each neighbourhood within a task and run the T-occurrence search from `divide_skip` for each of its sets.
   Split large neighbourhoods into bounded blocks, and process each pair of blocks (a tile) independently.
5. Instead of pairs, emit only each set's link count and the smallest id reachable from it within the tile.

Counting links requires comparing every pair of blocks; finding components does not. Without link counts, a
neighbourhood with many blocks first compares each block only with itself and adjacent blocks, which connects nearly
all of a near-duplicate group. Then only the sets outside its largest component are searched against the whole
neighbourhood, since links within a component are redundant (Sutton, Ben-Nun and Barak, 2018).

Shingles are compared as 64-bit hashes; for two sets of 10,000 shingles, the collision probability is 5e-12.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import (
    Batches,
    flatten_list_column,
    unpack_binary_column,
    rebatch_by_group,
)
from docketry.llm.corpus import materialize_and_clean_shuffle, select_document_texts
from docketry.llm.divide_skip import InvertedIndex
from docketry.llm.shared_keys import find_shared_keys
from docketry.llm.shingles import shingle_hashes
from docketry.operators.graph import connected_components
from docketry.sources.scratch import discard

# When sizing blocks, a set counts as one extra member per this many shingles.
_SHINGLES_PER_MEMBER = 2048
# Up to this many blocks in a neighbourhood, searching all block pairs is cheaper than a second pass.
_SMALL_BLOCK_COUNT = 8


def jaccard_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Each document is represented by its distinct shingles of `width` words, after lowercasing A-Z and splitting on
    ASCII whitespace; a shorter text yields one shingle. Two documents are linked if their Jaccard similarity is at
    least `threshold`. `n_links` is the number of other documents linked to a document, including duplicates, and
    `component_id` is the smallest id in its connected component. Null, empty and blank texts have no shingles or
    links. See `corpus` for other edge cases. A task holds about twice `block_size` sets in memory at a time;
    `block_size` does not affect the result.

    If `count_links` is false, `n_links` is omitted. The components are the same, but the cost of a group of mutually
    linked near-duplicates is linear in its size instead of quadratic.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    share = Fraction(threshold).limit_denominator(10**6)
    doc_sets = materialize_and_clean_shuffle(
        _build_shingle_sets(
            find_shared_keys(
                select_document_texts(docs), partial(shingle_hashes, width=width)
            ),
            share,
        )
    )
    shingle_aggs = [
        F.first(column).alias(column) for column in ("n_shingles", "shingles")
    ]
    groups = doc_sets.filter("set_id IS NOT NULL").groupBy("set_id")
    sets = materialize_and_clean_shuffle(
        groups.agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n_copies"), *shingle_aggs
        )
    )

    links = _search_neighbourhoods(sets.drop("set_id"), share, block_size, count_links)
    components = _find_components(links)
    min_nodes = materialize_and_clean_shuffle(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = materialize_and_clean_shuffle(
        components.join(min_nodes, "component").join(link_counts, "node")
    )
    set_components = materialize_and_clean_shuffle(
        sets.join(linked_nodes, "node", "left").selectExpr(
            "set_id",
            "coalesce(smallest, node) AS component_id",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        )
    )
    discard(sets, links, components, min_nodes, linked_nodes)
    # Handle documents without a set id separately: their null join keys would all be shuffled to one task.
    singletons = doc_sets.filter("set_id IS NULL")
    singletons = singletons.selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
    )
    result = singletons.unionByName(
        doc_sets.join(set_components, "set_id").select(*singletons.columns)
    )
    return result if count_links else result.drop("n_links")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "reaches AS b"))


def _prefix_size(size_col: str, shingles_col: str, share: Fraction) -> Column:
    """Return the prefix length for the Jaccard threshold `share`, or zero or less if no similar set can exist.

    The prefix consists of the set's rarest shared shingles, and any similar set contains at least one of them.
    """
    min_overlap = f"({size_col} * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"
    return F.expr(
        f"CAST(length({shingles_col}) DIV 8 - greatest({min_overlap}, 1) + 1 AS int)"
    )


def _build_shingle_sets(shared_shingles: DataFrame, share: Fraction) -> DataFrame:
    """Return each document's shingle count, plus its shared `shingles` and a `set_id` if it can have a link.

    Identical sets get the same `set_id`.
    """
    is_candidate = _prefix_size("n_keys", "keys", share) > 0
    is_all_shared = F.length("keys") == 8 * F.col("n_keys")
    set_id = F.when(is_all_shared, F.sha2("keys", 256)).otherwise(
        F.col("doc_id").cast("string")
    )
    return shared_shingles.select(
        "doc_id",
        F.col("n_keys").alias("n_shingles"),
        F.when(is_candidate, set_id).alias("set_id"),
        F.when(is_candidate, F.col("keys")).alias("shingles"),
    )


def _search_neighbourhoods(
    sets: DataFrame, share: Fraction, block_size: int, count_links: bool
) -> DataFrame:
    """Return rows of a `node`, a partial link count (`n_links`) and a node reachable from it (`reaches`).

    With `count_links`, each link is counted once per endpoint. Otherwise, links within a component may be skipped.
    """
    prefix_positions = F.explode(
        F.sequence(F.lit(0), _prefix_size("n_shingles", "shingles", share) - 1)
    ).alias("place")
    weight_expr = f"1 + n_shingles DIV {_SHINGLES_PER_MEMBER} AS weight"
    prefixes = sets.select("*", prefix_positions).selectExpr(
        "node", weight_expr, "substring(shingles, 8 * place + 1, 8) AS shingle"
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_sets")
    )
    leaders = materialize_and_clean_shuffle(
        shingle_stats.filter("n_sets > 1").drop("n_sets")
    )
    leaders_by_node = prefixes.join(leaders, "shingle").groupBy("node", "weight")
    members = materialize_and_clean_shuffle(
        leaders_by_node.agg(F.collect_set("leader").alias("leaders"))
    )

    memberships = members.select("*", F.explode("leaders").alias("leader"))
    n_blocks = F.ceil(F.sum("weight") / block_size).alias("n_blocks")
    large_neighbourhoods = materialize_and_clean_shuffle(
        memberships.groupBy("leader").agg(n_blocks).filter("n_blocks > 1")
    )
    assignments = memberships.join(large_neighbourhoods, "leader", "left").fillna(
        {"n_blocks": 1}
    )
    assignments = assignments.selectExpr("*", "pmod(xxhash64(node), n_blocks) AS block")
    is_exhaustive = "true" if count_links else f"n_blocks <= {_SMALL_BLOCK_COUNT}"
    adjacent_blocks = "sequence(greatest(block - 1, 0), least(block + 1, n_blocks - 1))"
    links = _search_blocks(
        assignments,
        f"IF({is_exhaustive}, sequence(0L, n_blocks - 1), {adjacent_blocks})",
        sets,
        share,
    )
    if not (
        partially_searched := large_neighbourhoods.filter(f"NOT ({is_exhaustive})")
    ).isEmpty():
        links = _add_remaining_links(
            links,
            memberships.join(partially_searched, "leader", "left_semi"),
            sets,
            share,
            block_size,
        )
    discard(leaders, members, large_neighbourhoods)
    return links


def _add_remaining_links(
    links: DataFrame,
    memberships: DataFrame,
    sets: DataFrame,
    share: Fraction,
    block_size: int,
) -> DataFrame:
    """Extend `links` with the links of every set that is still outside its neighbourhood's largest component."""
    components = _find_components(links)
    labelled = materialize_and_clean_shuffle(
        memberships.join(components, "node", "left")
    )
    component_weights = labelled.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    neighbourhood_weights = component_weights.groupBy("leader").agg(
        F.sum("weight").alias("total"),
        F.expr("max(struct(nvl2(component, weight, 0) AS weight, component)) AS main"),
    )
    # Sets outside the largest component go in the first `n_open` blocks; the largest component fills the rest.
    block_counts = materialize_and_clean_shuffle(
        neighbourhood_weights.filter("total > main.weight").selectExpr(
            "leader",
            "main.component AS main",
            f"ceil((total - main.weight) / {block_size}) AS n_open",
            f"ceil(main.weight / {block_size}) AS n_settled",
        )
    )
    block_expr = "IF(component = main, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open)) AS block"
    assignments = labelled.join(block_counts, "leader").selectExpr("*", block_expr)
    remaining_links = _search_blocks(
        assignments,
        "sequence(0L, n_open - 1 + IF(block < n_open, n_settled, 0))",
        sets,
        share,
    )
    all_links = materialize_and_clean_shuffle(links.union(remaining_links))
    discard(links, components, labelled, block_counts, remaining_links)
    return all_links


def _search_blocks(
    placed: DataFrame, other_blocks: str, sets: DataFrame, share: Fraction
) -> DataFrame:
    """Search each `block` of a neighbourhood against its `other_blocks`. The block pairing must be symmetric."""
    earlier_leaders = "filter(leaders, other -> other < leader) AS earlier_leaders"
    placed = placed.selectExpr(
        "node", "leader", "block", earlier_leaders, f"{other_blocks} AS other_blocks"
    )
    tiles = (
        placed.join(sets, "node")
        .withColumn("other_block", F.explode("other_blocks"))
        .drop("other_blocks")
    )
    tiles = tiles.selectExpr(
        "*",
        "xxhash64(leader, least(block, other_block), greatest(block, other_block)) AS tile",
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "block", "n_shingles"
    )
    return materialize_and_clean_shuffle(
        sorted_tiles.mapInArrow(
            partial(_search_tiles, share=share), "node long, n_links long, reaches long"
        )
    )


def _search_tiles(batches: Batches, share: Fraction) -> Batches:
    for tile in rebatch_by_group(batches, "tile", size=1):
        nodes = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        labels = nodes.copy()
        for row, matches in _find_tile_links(tile, share):
            n_links[row] += n_copies[matches].sum()
            n_links[matches] += n_copies[row]
            labels_to_merge = np.unique(np.append(labels[matches], labels[row]))
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge[0]
        if n_links.any():
            yield pa.record_batch(
                {"node": nodes, "n_links": n_links, "reaches": labels}
            ).filter(n_links > 0)


def _find_tile_links(
    tile: pa.RecordBatch, share: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each linked row index in the higher block with the earlier rows it matches in the lower block."""
    block = tile["block"].to_numpy()
    other_block = tile["other_block"].to_numpy()
    n_indexed = np.count_nonzero(block <= other_block)
    if not n_indexed:
        return
    sizes, (shingles, offsets) = tile["n_shingles"].to_numpy(), unpack_binary_column(
        tile["shingles"], np.uint64
    )
    index = InvertedIndex(shingles[: offsets[n_indexed]], offsets[: n_indexed + 1])
    leaders, leader_offsets = flatten_list_column(tile["earlier_leaders"])
    member_rows = np.repeat(np.arange(len(tile)), np.diff(leader_offsets))

    for row in np.flatnonzero(block >= other_block).tolist():
        size = int(sizes[row])
        earlier_sizes = sizes[: min(row, n_indexed)]
        candidate_rows = range(
            *np.searchsorted(
                earlier_sizes, [ceil(size * share), floor(size / share) + 1]
            )
        )
        if not candidate_rows:
            continue
        min_overlap = ceil(
            (size + int(sizes[candidate_rows.start])) * share / (1 + share)
        )
        matches, overlaps = index.search(
            shingles[offsets[row] : offsets[row + 1]], min_overlap, candidate_rows
        )
        matches = matches[
            overlaps * share.denominator
            >= (size + sizes[matches] - overlaps) * share.numerator
        ]
        # To avoid double counting, count a pair only in the first neighbourhood that contains both sets.
        if len(row_leaders := leaders[leader_offsets[row] : leader_offsets[row + 1]]):
            matches = np.setdiff1d(matches, member_rows[np.isin(leaders, row_leaders)])
        if len(matches):
            yield row, matches
