"""Predict a note's supplier from its note number.

Each supplier has a number pattern, such as BL-2025-004711, and a serial that
increases over time. Features are extracted at several granularities, from the
pattern alone to the pattern with a narrow serial range. Each feature maps to its
most frequent supplier, weighted by recency, and the most confident one is used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.sources.scratch import materialize

# Serials are binned on a log scale, with this many bins per factor of e.
_RESOLUTIONS = (2, 8, 32)
_HALF_LIFE_DAYS = 90
# Weight of a note before time decay. Integer weights keep the sums independent of summation order.
_FULL_WEIGHT = 1_000_000
# Prior weight for other suppliers, which prevents overconfidence on features with few notes.
_CONFIDENCE_SMOOTHING = _FULL_WEIGHT


def _number_features() -> Column:
    number = F.lower("note_number")
    pattern = F.regexp_replace(number, "[0-9]+", "#")
    serial = F.reverse(F.regexp_extract(F.reverse(number), "[0-9]+", 0))
    is_zero_padded = serial.startswith("0")
    log_serial = F.log1p(F.least(serial.try_cast("double"), F.lit(1e18)))
    return F.array(
        F.xxhash64(F.lit("layout"), pattern),
        F.xxhash64(
            F.lit("widths"), F.regexp_replace(number, "[0-9]", "#"), is_zero_padded
        ),
        *(
            F.xxhash64(F.lit(bins), pattern, is_zero_padded, F.floor(log_serial * bins))
            for bins in _RESOLUTIONS
        ),
    )


def _top_supplier_per_group(weighted_notes: DataFrame, *keys: str) -> DataFrame:
    """Return each group's highest-weighted supplier as a `guess` struct that sorts most confident first."""
    totals = weighted_notes.groupBy(*keys, "supplier_name").agg(
        F.sum("weight").alias("weight")
    )
    uncertainty = 1 - F.max("weight") / (F.sum("weight") + _CONFIDENCE_SMOOTHING)
    supplier = F.min_by("supplier_name", F.struct(-F.col("weight"), "supplier_name"))
    return totals.groupBy(*keys).agg(
        F.struct(uncertainty.alias("doubt"), supplier.alias("supplier")).alias("guess")
    )


def predict_suppliers(notes: DataFrame, train_before: datetime) -> DataFrame:
    """Return `predicted_supplier` and `confidence` for numbered notes entered at or after `train_before`.

    Numbers with an unseen pattern fall back to the most frequent supplier, with confidence 0.
    """
    age_days = (
        F.unix_seconds(F.lit(train_before)) - F.unix_seconds("entered_at")
    ) / 86_400
    weight = F.greatest(
        F.ceil(_FULL_WEIGHT * F.pow(F.lit(0.5), age_days / _HALF_LIFE_DAYS)), F.lit(1)
    )
    numbered_notes = notes.filter(F.col("note_number").isNotNull())
    history = numbered_notes.filter(
        (F.col("entered_at") < train_before) & F.col("supplier_name").isNotNull()
    )
    history = history.withColumn("weight", weight)
    supplier_lookup = materialize(
        _top_supplier_per_group(
            history.withColumn("description", F.explode(_number_features())),
            "description",
        )
    )
    fallback = _top_supplier_per_group(history).select("guess.supplier").scalar()
    return (
        numbered_notes.filter(F.col("entered_at") >= train_before)
        .select(
            "note_id", "note_number", F.explode(_number_features()).alias("description")
        )
        .join(supplier_lookup, "description", "left")
        .groupBy("note_id", "note_number")
        .agg(F.min("guess").alias("guess"))
        .select(
            "note_id",
            "note_number",
            F.coalesce("guess.supplier", fallback).alias("predicted_supplier"),
            F.coalesce(1 - F.col("guess.doubt"), F.lit(0.0)).alias("confidence"),
        )
    )
