"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per task regardless of input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import strip
from docketry.functions.times import utc_date


def estimate_monthly_distinct_counts(
    events: DataFrame, precision: int = 15
) -> DataFrame:
    """Estimate distinct sessions, photos and supplier names in the click log, per UTC month and overall (period `all`).

    Uses HyperLogLog with 2^`precision` registers; the default has a standard error of about 0.6%.
    """
    action = F.col("action")
    supplier = F.lower(strip("supplier_name"))
    metrics = {
        "n_sessions": F.col("session_id"),
        "n_photos": F.when(
            (action == "add") & (F.octet_length("content") > 0), F.xxhash64("content")
        ),
        "n_suppliers": F.when(
            (action == "save") & (supplier != ""), F.xxhash64(supplier)
        ),
    }
    sketches = events.groupBy(F.trunc(utc_date("ts"), "month").alias("month")).agg(
        *(
            F.hll_sketch_agg(value, precision).alias(name)
            for name, value in metrics.items()
        )
    )
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    )
    default_total_row = events.sparkSession.sql("SELECT 'all' AS period")
    return (
        periods.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in metrics
            )
        )
    )


def estimate_page_size_quantiles(
    files: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return the exact file count and total `n_bytes`, plus approximate size quantiles, per UTC month of `modified_at`."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "n_bytes",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    return files.groupBy(
        F.trunc(utc_date("modified_at"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        *(
            quantiles[i].alias(f"p{percentile}_bytes")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_search_terms(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Return `box`, `term` and `n_requests` for terms with at least `share` of their search field's non-blank requests.

    The frequent-items sketch is sized for an error below a tenth of `share`,
    so a term with less than half of `share` is never returned.
    """
    terms = (
        requests.select(
            *(
                F.lower(strip(f"{field}_term")).alias(field)
                for field in ("supplier", "number")
            )
        )
        .unpivot([], None, "box", "term")
        .filter(F.col("term") != "")
    )
    cutoff = 0.75 * share
    top_k = F.call_function(
        "approx_top_k",
        F.col("term"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(40 / share)),
    )
    return (
        terms.groupBy("box")
        .agg(top_k.alias("top"), F.count("*").alias("n_all"))
        .select("box", "n_all", F.inline("top").alias("term", "n_requests"))
        .filter(F.col("n_requests") >= cutoff * F.col("n_all"))
        .drop("n_all")
    )
