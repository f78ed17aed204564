"""Entity resolution for free-text supplier names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.terms import contains_term
from docketry.functions.text import fold, normalized_words
from docketry.operators.graph import connected_components
from docketry.operators.typos import (
    find_best_neighbor_rank,
    build_typo_edges,
    find_typo_pairs,
)
from docketry.sources.scratch import frees_scratch, materialize

# Below this length, two edits are more likely to indicate a different supplier than a typo.
MIN_TYPO_LENGTH = 8
# Suggestions use a looser threshold: one edit requires at least three characters, and two edits require six.
LETTERS_PER_EDIT = 3


def count_notes_by_name(notes: DataFrame, name: Column) -> DataFrame:
    """Return each distinct non-null `name` with its note count, `n_notes`."""
    return (
        notes.groupBy(name.alias("name"))
        .agg(F.count("*").alias("n_notes"))
        .filter(F.col("name").isNotNull())
    )


def merge_name_counts(counts: DataFrame, extra_names: DataFrame) -> DataFrame:
    """Sum `n_notes` per non-null `name`, with each name in `extra_names` contributing a count of zero."""
    combined = counts.select("name", "n_notes").union(
        extra_names.selectExpr("name", "0L")
    )
    return (
        combined.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.sum("n_notes").alias("n_notes"))
    )


def filter_by_min_length(
    names: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return the names that are long enough for typo detection."""
    return names.filter(F.length("name") >= min_length)


def standing(name_column: str = "name") -> Column:
    """Return a sort key that orders by descending note count, then by name."""
    return F.struct(
        (-F.col("n_notes")).alias("fewer_notes"), F.col(name_column).alias("name")
    )


def _most_frequent_name() -> Column:
    return F.min(standing())["name"]


def get_spelling_changes(notes: DataFrame) -> DataFrame:
    """Return `note_id`, `old_name` and `new_name` for notes that do not use their supplier's most frequent spelling.

    Spellings belong to the same supplier if they differ only in case, accents, spacing or punctuation.
    """
    names = materialize(
        count_notes_by_name(notes, F.col("supplier_name")).withColumn(
            "fold", fold("name")
        )
    )
    canonical_names = (
        names.filter(F.col("fold") != "")
        .groupBy("fold")
        .agg(_most_frequent_name().alias("new_name"))
    )
    corrections = names.join(materialize(canonical_names), "fold").filter(
        "name != new_name"
    )
    changes = notes.join(corrections, F.col("supplier_name") == F.col("name"))
    return changes.select("note_id", F.col("name").alias("old_name"), "new_name")


def find_similar_names(
    notes: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return pairs of lowercased supplier names at edit distance 1 or 2, with the note count of each."""
    names = materialize(
        filter_by_min_length(
            count_notes_by_name(notes, F.lower("supplier_name")), min_length
        )
    )
    return (
        find_typo_pairs(names)
        .join(names.toDF("a", "notes_a"), "a")
        .join(names.toDF("b", "notes_b"), "b")
        .selectExpr("a AS name_a", "b AS name_b", "distance", "notes_a", "notes_b")
    )


@frees_scratch
def cluster_names(notes: DataFrame, min_length: int = MIN_TYPO_LENGTH) -> DataFrame:
    """Assign each lowercased supplier name to a cluster: its connected component in the graph of typo pairs.

    `cluster_name` is the cluster's most frequent name; `cluster_size` and
    `cluster_notes` are its name count and note count.
    """
    names = materialize(count_notes_by_name(notes, F.lower("supplier_name")))
    components = connected_components(
        build_typo_edges(filter_by_min_length(names, min_length))
    ).toDF("name", "cluster")
    members = materialize(
        names.join(components, "name", "left").withColumn(
            "cluster", F.coalesce("cluster", "name")
        )
    )
    clusters = members.groupBy("cluster").agg(
        _most_frequent_name().alias("cluster_name"),
        F.count("*").alias("cluster_size"),
        F.sum("n_notes").alias("cluster_notes"),
    )
    return members.join(materialize(clusters), "cluster").drop("cluster")


def find_notes_across_spellings(
    notes: DataFrame, clusters: DataFrame, term: str
) -> DataFrame:
    """Return the notes of every supplier with a spelling that matches the term. `clusters` comes from `cluster_names`.

    Adds `cluster_name` and `is_direct`, which flags notes that a regular search would also match.
    """
    matched_clusters = materialize(
        clusters.filter(contains_term("name", term)).select("cluster_name").distinct()
    )
    spellings = materialize(
        clusters.join(matched_clusters, "cluster_name").select("name", "cluster_name")
    )
    matches = notes.join(spellings, F.lower("supplier_name") == F.col("name"))
    return matches.select(
        *notes.columns,
        "cluster_name",
        contains_term("supplier_name", term).alias("is_direct"),
    )


def with_most_frequent_match(names: DataFrame) -> DataFrame:
    """Add each name's most frequent fuzzy match as `lookalike`, and that match's note count as `lookalike_notes`.

    Expects distinct `name` values with their `n_notes`. Names match if they are
    within two edits after normalizing case, accents and spacing. They also match
    if one contains all the words of the other, as when a legal form is omitted or
    a remark is pasted in. A name with no higher-ranked match maps to itself.
    """
    ranked = names.select(
        "name",
        "n_notes",
        standing().alias("rank"),
        normalized_words("name").alias("words"),
    )
    ranked = materialize(ranked.withColumn("fold", F.array_join("words", "")))
    candidates = ranked.unionByName(_match_by_edit_distance(ranked)).unionByName(
        _match_by_shared_words(ranked)
    )
    best_matches = candidates.groupBy("name", "n_notes").agg(
        F.min("rank").alias("rank")
    )
    return best_matches.selectExpr(
        "name",
        "n_notes",
        "rank.name AS lookalike",
        "-rank.fewer_notes AS lookalike_notes",
    )


def _match_by_edit_distance(ranked: DataFrame) -> DataFrame:
    normalized_ranks = materialize(
        ranked.filter("fold != ''").groupBy("fold").agg(F.min("rank").alias("rank"))
    )
    neighbor_ranks = find_best_neighbor_rank(
        normalized_ranks.toDF("name", "rank"), LETTERS_PER_EDIT
    ).selectExpr("name AS fold", "rank")
    return ranked.drop("rank").join(
        normalized_ranks.unionByName(neighbor_ranks), "fold"
    )


def _match_by_shared_words(ranked: DataFrame) -> DataFrame:
    """Match names where one contains all the words of the other.

    The only candidate for each word is the most frequent name containing it, so a
    common word such as "société" does not cause a pairwise join explosion.
    """
    name_words = ranked.withColumn("word", F.explode(F.array_distinct("words")))
    top_names = materialize(
        name_words.groupBy("word").agg(F.min(F.struct("rank", "words")).alias("leader"))
    )
    is_subset = "size(array_except(words, leader.words)) = 0 OR size(array_except(leader.words, words)) = 0"
    return (
        name_words.join(top_names, "word")
        .filter(is_subset)
        .withColumn("rank", F.col("leader.rank"))
        .select(ranked.columns)
    )


@frees_scratch
def closest_known(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Return `name`, `lookalike` and `lookalike_notes` for the names in `texts` that fuzzy-match a `known` name.

    `known` must have `name` and `n_notes`. Matches are ranked by lowest edit distance,
    ignoring case, accents and spacing, and then by highest note count.
    """
    rank = F.when(F.col("n_notes") > 0, standing()).alias("rank")
    names = materialize(
        merge_name_counts(known, texts)
        .select("name", rank, fold("name").alias("fold"))
        .filter("fold != ''")
    )
    normalized_ranks = materialize(
        names.groupBy("fold").agg(F.min("rank").alias("own_rank"))
    )
    neighbor_ranks = find_best_neighbor_rank(
        normalized_ranks.toDF("name", "rank"), LETTERS_PER_EDIT
    ).withColumnRenamed("name", "fold")
    candidates = (
        names.drop("rank")
        .join(texts, "name", "left_semi")
        .join(normalized_ranks, "fold")
        .join(neighbor_ranks, "fold", "left")
    )
    best_matches = candidates.select(
        "name", F.coalesce("own_rank", "near_rank", "rank").alias("best")
    ).filter("best IS NOT NULL")
    return materialize(
        best_matches.selectExpr(
            "name", "best.name AS lookalike", "-best.fewer_notes AS lookalike_notes"
        )
    )
