"""Exact and approximate metrics for deliveries, intake and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.photos import n_bytes
from docketry.operators import estimates, reports
from docketry.operators.renames import rename_suppliers
from docketry.plans.common import CORRECTED_NOTES_SQL, FORMS_SQL, utc_sql
from docketry.sources.tables import read_table, read_tables


def supplier_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up notes, pages and bytes by corrected supplier and month received, with subtotals and a grand total."""
    notes = rename_suppliers(*read_tables(spark, data_dir, "notes", "renames"))
    files = read_table(spark, data_dir, "page_files").select("storage_path", n_bytes())
    return reports.aggregate_monthly_deliveries(
        notes, read_table(spark, data_dir, "attachments"), files
    )


SUPPLIER_MONTHLY_DELIVERIES_SQL = f"""
SELECT ['month', 'supplier', NULL, 'total'][1 + grouping(supplier_name, received_month)] AS level,
       supplier_name, received_month, count(DISTINCT note_id) AS n_notes,
       count(*) FILTER (photo_id IS NULL) AS n_without_pages, count(photo_id) AS n_pages,
       CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS n_bytes
FROM (SELECT *, CAST(date_trunc('month', received_on) AS DATE) AS received_month FROM {CORRECTED_NOTES_SQL})
LEFT JOIN attachments USING (note_id) LEFT JOIN page_files USING (storage_path)
GROUP BY ROLLUP (supplier_name, received_month)
"""


def daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected submissions per day, with a rolling seven-day rejection rate."""
    return reports.aggregate_daily_intake(read_table(spark, data_dir, "submissions"))


DAILY_INTAKE_SQL = f"""
WITH forms AS (SELECT CAST({utc_sql("submitted_at")} AS DATE) AS intake_day, status, n_pages FROM {FORMS_SQL}),
calendar AS (
    SELECT CAST(unnest(generate_series(min(intake_day), max(intake_day), INTERVAL 1 DAY)) AS DATE) AS intake_day
    FROM forms),
days AS (
    SELECT intake_day, count(*) FILTER (status = 'ok') AS n_ok,
           count(*) FILTER (status = 'missing_fields') AS n_missing_fields,
           count(*) FILTER (status = 'no_pages') AS n_no_pages,
           CAST(coalesce(sum(n_pages) FILTER (status = 'ok'), 0) AS BIGINT) AS n_pages
    FROM calendar LEFT JOIN forms USING (intake_day) GROUP BY intake_day)
SELECT *, sum(n_missing_fields + n_no_pages) OVER week / nullif(sum(n_ok + n_missing_fields + n_no_pages) OVER week, 0)
          AS refusal_rate_7d
FROM days WINDOW week AS (ORDER BY intake_day ROWS 6 PRECEDING)
"""


def entry_delay_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay in days between delivery and note entry for each supplier."""
    return reports.aggregate_entry_delays(read_table(spark, data_dir, "notes"))


ENTRY_DELAY_BY_SUPPLIER_SQL = f"""
SELECT supplier_name, n_notes, n_future, list_avg(waits) AS mean_days, waits[(len(waits) + 1) // 2] AS median_days,
       waits[(9 * len(waits) + 9) // 10] AS p90_days, waits[-1] AS max_days
FROM (SELECT supplier_name, count(*) AS n_notes, count(*) FILTER (days < 0) AS n_future,
             list(days ORDER BY days) FILTER (days >= 0) AS waits
      FROM (SELECT supplier_name, CAST(CAST({utc_sql("entered_at")} AS DATE) - received_on AS INTEGER) AS days
            FROM notes)
      WHERE supplier_name IS NOT NULL AND days IS NOT NULL GROUP BY supplier_name)
"""


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct session, photo and supplier counts in the capture events, per month and overall."""
    return estimates.estimate_monthly_distinct_counts(
        read_table(spark, data_dir, "capture_events")
    )


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly photo size quantiles for storage capacity planning."""
    return estimates.estimate_page_size_quantiles(
        read_table(spark, data_dir, "page_files").select("modified_at", n_bytes())
    )


def approx_frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 1% of the terms entered in either search field."""
    return estimates.find_frequent_search_terms(
        read_table(spark, data_dir, "search_requests")
    )
