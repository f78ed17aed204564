"""Exact aggregate metrics for deliveries and note entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.times import utc_date
from docketry.operators.submissions import (
    MISSING_FIELDS,
    NO_PAGES,
    OK,
    validate_submissions,
)
from docketry.sources.scratch import materialize


def _sum_columns(*columns: str) -> list[Column]:
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def aggregate_monthly_deliveries(
    notes: DataFrame, attachments: DataFrame, files: DataFrame
) -> DataFrame:
    """Roll up note, page and stored byte counts at each `level`: supplier and month received, supplier, and total.

    `files` must have `storage_path` and `n_bytes`. Null names and dates form their own groups.
    """
    note_totals = (
        attachments.join(
            files.select("storage_path", "n_bytes"), "storage_path", "left"
        )
        .groupBy("note_id")
        .agg(F.count("*").alias("n_pages"), F.sum("n_bytes").alias("n_bytes"))
    )
    metrics = notes.join(note_totals, "note_id", "left").select(
        "supplier_name",
        F.trunc("received_on", "month").alias("received_month"),
        F.lit(1).alias("n_notes"),
        F.col("n_pages").isNull().cast("int").alias("n_without_pages"),
        "n_pages",
        "n_bytes",
    )
    # A rollup of empty input returns no rows; a zero-count placeholder guarantees a grand total row.
    placeholder = notes.sparkSession.sql("SELECT 0 AS n_notes")
    level = F.when(F.grouping("supplier_name") == 1, "total").when(
        F.grouping("received_month") == 1, "supplier"
    )
    count_columns = ["n_notes", "n_without_pages", "n_pages", "n_bytes"]
    return (
        metrics.unionByName(placeholder, allowMissingColumns=True)
        .rollup("supplier_name", "received_month")
        .agg(level.otherwise("month").alias("level"), *_sum_columns(*count_columns))
        .select("level", "supplier_name", "received_month", *count_columns)
        .filter("n_notes > 0 OR level = 'total'")
    )


def aggregate_daily_intake(submissions: DataFrame) -> DataFrame:
    """Count accepted and rejected submissions per UTC day, with a rolling 7-day rejection rate.

    Every day from the first submission to the last is included.
    """
    forms = (
        validate_submissions(submissions)
        .select(
            "submission_id", utc_date("submitted_at").alias("day"), "status", "n_pages"
        )
        .distinct()
    )
    status = F.col("status")
    status_columns = {
        "n_ok": OK,
        "n_missing_fields": MISSING_FIELDS,
        "n_no_pages": NO_PAGES,
    }
    daily_counts = materialize(
        forms.groupBy("day").agg(
            *(
                F.count_if(status == outcome).alias(name)
                for name, outcome in status_columns.items()
            ),
            F.sum(F.when(status == OK, F.col("n_pages"))).alias("n_pages"),
            F.count("*").alias("n_all"),
        )
    )
    date_range = daily_counts.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    calendar = date_range.select(F.explode(F.sequence("first", "last")).alias("day"))
    rolling_rates = (
        daily_counts.withColumn(
            "day", F.explode(F.sequence("day", F.date_add("day", 6)))
        )
        .groupBy("day")
        .agg(
            (F.sum(F.col("n_all") - F.col("n_ok")) / F.sum("n_all")).alias(
                "refusal_rate_7d"
            )
        )
    )
    report = (
        calendar.join(daily_counts, "day", "left")
        .join(rolling_rates, "day", "left")
        .fillna(0, [*status_columns, "n_pages"])
    )
    return report.select(
        F.col("day").alias("intake_day"), *status_columns, "n_pages", "refusal_rate_7d"
    )


def aggregate_entry_delays(notes: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum days from delivery to entry per supplier.

    Notes dated after their entry are counted in `n_future` and excluded from the
    delay statistics. Percentiles come from a histogram with one row per delay in
    days, so its size is bounded by the date range, not the supplier's note count.
    """
    days, count = F.col("days"), F.col("count")
    histogram = (
        notes.select(
            "supplier_name",
            F.datediff(utc_date("entered_at"), "received_on").alias("days"),
        )
        .dropna()
        .groupBy("supplier_name", "days")
        .count()
        .withColumn("waited", F.when(days >= 0, count))
    )
    supplier_window = Window.partitionBy("supplier_name")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("waited").over(supplier_window.orderBy("days")),
            "overall": F.sum("waited").over(supplier_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("overall") * percent, days))

    return cumulative.groupBy("supplier_name").agg(
        F.sum(count).alias("n_notes"),
        F.sum(F.when(days < 0, count).otherwise(0)).alias("n_future"),
        (F.sum(days * F.col("waited")) / F.sum("waited")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        percentile(100).alias("max_days"),
    )
