"""Apply and audit requests to change a note's supplier name.

Requests for a note are ordered by `seq`, not by device timestamps. Blank names,
unknown notes and duplicate rows have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import strip
from docketry.operators.graph import resolve_chains
from docketry.operators.running import (
    running_max,
    with_row_number,
    with_running_aggregates,
)
from docketry.sources.scratch import materialize


def filter_valid_requests(renames: DataFrame) -> DataFrame:
    """Trim `new_name` and drop requests where it is blank."""
    return renames.withColumn("new_name", strip("new_name")).filter(
        F.col("new_name") != ""
    )


def get_latest_requests(renames: DataFrame) -> DataFrame:
    """Return `note_id`, `seq` and `new_name` of the latest valid request for each note."""
    return (
        filter_valid_requests(renames)
        .groupBy("note_id")
        .agg(F.max("seq").alias("seq"), F.max_by("new_name", "seq").alias("new_name"))
    )


def _with_last_seq(notes: DataFrame) -> DataFrame:
    return (
        notes
        if "last_seq" in notes.columns
        else notes.withColumn("last_seq", F.lit(None).cast("bigint"))
    )


def _supersedes() -> Column:
    return F.col("seq").isNotNull() & (
        F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
    )


def get_effective_requests(notes: DataFrame, renames: DataFrame) -> DataFrame:
    """Return `note_id`, `seq`, `old_name` and `new_name` of each note's latest request, if it supersedes `last_seq`."""
    pending_requests = (
        _with_last_seq(notes)
        .join(get_latest_requests(renames), "note_id")
        .filter(_supersedes())
    )
    return pending_requests.select(
        "note_id", "seq", F.col("supplier_name").alias("old_name"), "new_name"
    )


def get_effective_renames(notes: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the effective requests that change a name. A rename that was later reverted produces no row."""
    return get_effective_requests(notes, renames).filter(
        ~F.col("new_name").eqNullSafe(F.col("old_name"))
    )


def rename_suppliers(notes: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply each note's effective request and record its `seq` in `last_seq`."""
    notes = _with_last_seq(notes)
    updates = {
        "supplier_name": F.when(_supersedes(), F.col("new_name")).otherwise(
            F.col("supplier_name")
        ),
        "last_seq": F.greatest("seq", "last_seq"),
    }
    return (
        notes.join(get_latest_requests(renames), "note_id", "left")
        .withColumns(updates)
        .select(notes.columns)
    )


def with_final_name(notes: DataFrame, renames: DataFrame) -> DataFrame:
    """Add `final_name` (the name after all requests) and `was_corrected` (whether it differs from the stored name)."""
    final_name = F.coalesce("new_name", "supplier_name")
    return notes.join(get_latest_requests(renames), "note_id", "left").select(
        *notes.columns,
        final_name.alias("final_name"),
        (~final_name.eqNullSafe(F.col("supplier_name"))).alias("was_corrected"),
    )


def get_rename_outcomes(notes: DataFrame, renames: DataFrame) -> DataFrame:
    """Replay the requests in order and return an audit trail of their outcomes.

    Columns: `seq`, `note_id`, `name_before`, `new_name`, `outcome` (unknown_note,
    blank, unchanged or applied) and `requested_at`. Every valid request overwrites
    the name, so the only state the replay needs is the previous valid request.
    """
    requests = renames.select(
        "seq", "note_id", strip("new_name").alias("new_name"), "requested_at"
    ).distinct()
    stored_names = notes.select("note_id", "supplier_name", F.lit(True).alias("known"))
    new_name = F.col("new_name")
    replayed = with_running_aggregates(
        materialize(requests.join(stored_names, "note_id", "left")),
        ["note_id"],
        F.col("seq"),
        previous=running_max(F.when(new_name != "", F.struct("seq", "new_name"))),
    )
    name_before = F.when(
        F.col("known"), F.coalesce("previous.new_name", "supplier_name")
    )
    outcome = (
        F.when(F.col("known").isNull(), "unknown_note")
        .when(new_name == "", "blank")
        .when(new_name == name_before, "unchanged")
        .otherwise("applied")
    )
    return replayed.select(
        "seq",
        "note_id",
        name_before.alias("name_before"),
        "new_name",
        outcome.alias("outcome"),
        "requested_at",
    )


def _get_applied_renames(notes: DataFrame, renames: DataFrame) -> DataFrame:
    return get_rename_outcomes(notes, renames).filter(F.col("outcome") == "applied")


def build_supplier_name_history(notes: DataFrame, renames: DataFrame) -> DataFrame:
    """Build each note's SCD Type 2 name history, with a 0-based `version`, `valid_from`, `valid_to` and `is_current`.

    Device clock skew is not corrected, so `valid_to` can precede `valid_from`.
    """
    changes = with_row_number(
        materialize(_get_applied_renames(notes, renames)),
        ["note_id"],
        F.col("seq"),
        "version",
    )
    versions = notes.selectExpr(
        "note_id", "0L AS version", "supplier_name", "entered_at AS valid_from"
    ).unionByName(
        changes.selectExpr(
            "note_id",
            "version",
            "new_name AS supplier_name",
            "requested_at AS valid_from",
        )
    )
    end_times = changes.selectExpr(
        "note_id",
        "version - 1 AS version",
        "requested_at AS valid_to",
        "false AS is_current",
    )
    history = versions.join(end_times, ["note_id", "version"], "left").fillna(
        True, "is_current"
    )
    return history.withColumn("version", F.col("version").cast("int"))


def build_correction_aliases(notes: DataFrame, renames: DataFrame) -> DataFrame:
    """Build an alias table that maps each obsolete spelling to its final name.

    A name is obsolete if the corrections that replaced it outnumber the notes that
    still use it. `next_name` is its most frequent replacement. `final_name` is the
    first non-obsolete name in the `next_name` chain, reached after `hops` steps;
    both are null if the chain ends in a cycle.
    """
    replacements = (
        _get_applied_renames(notes, renames)
        .filter(F.col("name_before").isNotNull())
        .groupBy(F.col("name_before").alias("name"), "new_name")
        .count()
        .groupBy("name")
        .agg(
            F.sum("count").alias("n_corrections"),
            F.min_by("new_name", F.struct(-F.col("count"), "new_name")).alias(
                "next_name"
            ),
        )
    )
    usage_counts = (
        rename_suppliers(notes, renames)
        .groupBy(F.col("supplier_name").alias("name"))
        .count()
    )
    obsolete = materialize(
        replacements.join(usage_counts, "name", "left").filter(
            F.col("n_corrections") > F.coalesce("count", F.lit(0))
        )
    )
    chains = resolve_chains(
        obsolete.selectExpr("name AS node", "next_name AS next")
    ).toDF("name", "final_name", "hops")
    return obsolete.join(chains, "name").select(
        "name", "n_corrections", "next_name", "final_name", "hops"
    )
