"""Forecast daily note counts per supplier.

Daily counts for a single supplier are too noisy to extrapolate, so the forecast
is the product of recent weekly volume across all suppliers, the supplier's share
of that volume, and the supplier's day-of-week share. The forecast is zero for
dates on which the docks have always been closed, such as 25 December.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.times import utc_date
from docketry.sources.scratch import materialize

_RECENT_DAYS = 84
_SHARE_HALF_LIFE_DAYS = 180
# Pseudo-count that smooths a supplier's weekday distribution toward the global distribution.
_WEEKDAY_PRIOR = 30
# A calendar date is treated as closed if it has never had a note but at least this many were expected a year ago.
_CLOSURE_EVIDENCE_THRESHOLD = 7


def forecast_daily_notes(
    notes: DataFrame, start_date: date, n_days: int = 28, min_notes: int = 10
) -> DataFrame:
    """Return `expected_notes` per supplier and `forecast_day`, trained on the UTC days before `start_date`.

    Includes suppliers with at least `min_notes` training notes. `actual_notes` is the observed count, for evaluation.
    """
    entries = notes.select(
        "supplier_name", utc_date("entered_at").alias("day")
    ).dropna()
    daily_counts = materialize(entries.groupBy("supplier_name", "day").count())
    history = daily_counts.filter(F.col("day") < start_date).withColumn(
        "age", F.datediff(F.lit(start_date), "day")
    )

    suppliers = (
        history.groupBy("supplier_name")
        .agg(_record().alias("own"))
        .filter(F.col("own.n_notes") >= min_notes)
    )
    forecast_days = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=n_days - 1))
    )
    forecast = (
        suppliers.withColumn("day", F.explode(forecast_days))
        .withColumn("docks", history.agg(_record()).scalar())
        .select(
            "supplier_name",
            "day",
            F.when(_is_closed(), 0.0)
            .otherwise(_baseline_note_count())
            .alias("expected_notes"),
        )
    )
    with_actuals = forecast.join(
        daily_counts.filter(F.col("day") >= start_date),
        ["supplier_name", "day"],
        "left",
    )
    return with_actuals.selectExpr(
        "supplier_name",
        "day AS forecast_day",
        "expected_notes",
        "coalesce(count, 0) AS actual_notes",
    )


def _record() -> Column:
    """Aggregate per-supplier or global history into a struct of the statistics used by the forecast."""
    count, age = F.col("count"), F.col("age")

    def count_notes_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    # Integer weights keep the sums independent of summation order.
    recency_weight = F.floor(1_000 * F.pow(F.lit(0.5), age / _SHARE_HALF_LIFE_DAYS)) + 1
    return F.struct(
        F.sum(count).alias("n_notes"),
        F.sum(count * recency_weight).alias("weight"),
        F.max(age).alias("n_days"),
        count_notes_where(age <= _RECENT_DAYS).alias("n_recent"),
        F.array(
            *(count_notes_where(F.weekday("day") == weekday) for weekday in range(7))
        ).alias("by_weekday"),
        F.collect_set(F.date_format("day", "MM-dd")).alias("open_dates"),
    )


def _weekday_value(stats_column: str, day: Column | str = "day") -> Column:
    return F.get(f"{stats_column}.by_weekday", F.weekday(day))


def _baseline_note_count() -> Column:
    weekly_volume = (
        7 * F.col("docks.n_recent") / F.least("docks.n_days", F.lit(_RECENT_DAYS))
    )
    supplier_share = F.col("own.weight") / F.col("docks.weight")
    pseudo_count = _WEEKDAY_PRIOR * _weekday_value("docks") / F.col("docks.n_notes")
    weekday_share = (_weekday_value("own") + pseudo_count) / (
        F.col("own.n_notes") + _WEEKDAY_PRIOR
    )
    return weekly_volume * supplier_share * weekday_share


def _is_closed() -> Column:
    expected_last_year = (
        7 * _weekday_value("docks", F.add_months("day", -12)) / F.col("docks.n_days")
    )
    was_ever_open = F.array_contains("docks.open_dates", F.date_format("day", "MM-dd"))
    return (
        (F.col("docks.n_days") > 366)
        & (expected_last_year >= _CLOSURE_EVIDENCE_THRESHOLD)
        & ~was_ever_open
    )
