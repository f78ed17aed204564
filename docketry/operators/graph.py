"""Graph algorithms for paths of any length, with an iteration count logarithmic in that length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.sources.scratch import discard, materialize, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another by an edge (`a`, `b`).

    `component` is a representative node. Each iteration contracts every node
    into the neighbour with the lowest hash, which shrinks the graph by a
    constant factor even if it is one long path (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Nothing is collected per
    node or per component, so high-degree nodes and giant components cause no skew.
    The result is a scratch table; all intermediate scratch tables are discarded.
    """
    edges, n_edges = materialize_and_count(_deduplicate_links(edges))
    mappings = []
    while not mappings or n_edges:
        mapping = materialize(_merge_into_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        remaining_edges, n_edges = materialize_and_count(
            _deduplicate_links(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        )
        discard(edges)
        edges = remaining_edges
    discard(edges)
    if len(mappings) == 1:
        return mappings[0]

    # Compose the mappings in reverse so each join is only as large as the graph was in that iteration.
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        composed = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = composed.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    components = materialize(components)
    discard(*mappings)
    return components


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow the edges (`node`, `next`), one per node, to their terminal nodes. Returns `node`, `final` and `hops`.

    `final` is the first node on the path with no outgoing edge. It and `hops` are
    null if the path enters a cycle. Pointer jumping doubles the distance covered in
    each iteration. A terminating path has a node at every distance from its end, so
    once an iteration resolves no new nodes, all remaining paths lead into cycles.
    """
    non_terminals = edges.select(
        F.col("node").alias("next"), F.lit(True).alias("continues")
    )
    paths = materialize(
        edges.join(non_terminals, "next", "left").selectExpr(
            "node", "next", "1L AS hops", "continues IS NULL AS ended"
        )
    )
    max_hops, prev_max_hops = 1, 0
    while _should_continue(paths, prev_max_hops):
        next_paths = paths.toDF("next", "onward_next", "onward_hops", "onward_ended")
        extended_paths = (
            paths.filter("NOT ended")
            .join(next_paths, "next")
            .selectExpr(
                "node",
                "onward_next AS next",
                "hops + onward_hops AS hops",
                "onward_ended AS ended",
            )
        )
        paths, prev_paths = (
            materialize(paths.filter("ended").unionByName(extended_paths)),
            paths,
        )
        discard(prev_paths)
        max_hops, prev_max_hops = 2 * max_hops, max_hops
    return paths.selectExpr(
        "node",
        "IF(ended, next, NULL) AS final",
        "CAST(IF(ended, hops, NULL) AS int) AS hops",
    )


def _should_continue(paths: DataFrame, prev_max_hops: int) -> bool:
    newly_resolved = F.col("ended") & (F.col("hops") > prev_max_hops)
    return all(paths.agg(F.bool_or(newly_resolved), F.bool_or(~F.col("ended"))).first())
