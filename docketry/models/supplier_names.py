"""Detect mistyped supplier names and suggest replacements based on past corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.models.logistic import fit_logistic
from docketry.operators.renames import with_final_name
from docketry.operators.suppliers import (
    with_most_frequent_match,
    count_notes_by_name,
    standing,
    merge_name_counts,
)
from docketry.sources.scratch import materialize

# Suggest a fuzzy match only if its note count exceeds this multiple of the typed name's count.
_DOMINANCE_RATIO = 2


def suggest_corrections(
    notes: DataFrame, renames: DataFrame, train_before: datetime
) -> DataFrame:
    """Return `typed_name` and `suggested_name` for notes with a supplier name entered at or after `train_before`.

    If most earlier notes with the same typed name were corrected to one name,
    suggest that name. Otherwise, use a substantially more frequent fuzzy match
    among the earlier notes' final names, falling back to the typed name itself.
    """
    history = with_final_name(notes.filter(F.col("entered_at") < train_before), renames)
    outcome_counts = materialize(
        history.groupBy("supplier_name", "final_name").agg(
            F.count("*").alias("n_notes")
        )
    )
    new_notes = notes.filter(
        (F.col("entered_at") >= train_before) & F.col("supplier_name").isNotNull()
    ).select("note_id", F.col("supplier_name").alias("name"))
    name_counts = merge_name_counts(
        outcome_counts.selectExpr("final_name AS name", "n_notes"), new_notes
    )
    majority_corrections = (
        outcome_counts.groupBy(F.col("supplier_name").alias("name"))
        .agg(
            F.min(standing("final_name"))["name"].alias("precedent"),
            (2 * F.max("n_notes") > F.sum("n_notes")).alias("usual"),
        )
        .filter("usual AND precedent != name")
    )
    fuzzy_match = F.when(
        F.col("lookalike_notes") > _DOMINANCE_RATIO * F.col("n_notes"),
        F.col("lookalike"),
    )
    suggestions = (
        with_most_frequent_match(name_counts)
        .join(majority_corrections, "name", "left")
        .select(
            "name", F.coalesce("precedent", fuzzy_match, "name").alias("suggested_name")
        )
    )
    return new_notes.join(materialize(suggestions), "name").selectExpr(
        "note_id", "name AS typed_name", "suggested_name"
    )


def score_notes_to_correct(
    notes: DataFrame, renames: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the probability (`score`) of a name correction for each note entered at or after `train_before`.

    Features include the name's rarity, its frequency relative to a fuzzy match,
    and its historical correction rate. The returned `was_corrected` is the
    ground-truth label and does not affect the score.
    """
    labelled_notes = materialize(
        with_final_name(notes, renames).select(
            "note_id",
            F.coalesce("supplier_name", F.lit("")).alias("name"),
            (F.col("entered_at") < train_before).alias("is_training"),
            "was_corrected",
        )
    )
    is_training = F.col("is_training")
    is_training_positive = F.col("is_training") & F.col("was_corrected")
    correction_counts = labelled_notes.groupBy("name").agg(
        F.count_if(is_training).alias("n_seen"),
        F.count_if(is_training_positive).alias("n_corrected"),
    )
    name_stats = materialize(
        with_most_frequent_match(
            count_notes_by_name(labelled_notes, F.col("name"))
        ).join(correction_counts, "name")
    )

    # Leave-one-out: exclude each training note from its own name's counts to avoid target leakage.
    n_other_notes = F.col("n_seen") - is_training.cast("int")
    n_other_corrected = F.col("n_corrected") - is_training_positive.cast("int")
    features = F.array(
        1 / F.col("n_notes"),
        F.col("n_notes") / F.col("lookalike_notes"),
        (F.col("lookalike") != F.col("name")).cast("double"),
        (~F.col("name").rlike(r"\p{L}{3}")).cast("double"),
        n_other_corrected / (n_other_notes + 2),
    )
    examples = labelled_notes.join(name_stats, "name").withColumn("features", features)
    model = fit_logistic(
        examples.filter(is_training).withColumnRenamed("was_corrected", "label"),
        regularization=0.001,
    )
    return examples.filter(~is_training).select(
        "note_id", model.probability().alias("score"), "was_corrected"
    )
