from collections import Counter

import pytest

from docketry.operators import estimates
from docketry.plans import reports
from docketry.plans.common import stripped_sql
from tests.support import connect_duckdb, frame, collect_rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""
        SELECT coalesce(month, 'all'), count(DISTINCT session_id),
               count(DISTINCT content) FILTER (action = 'add' AND octet_length(content) > 0),
               count(DISTINCT nullif(lower({stripped_sql("supplier_name")}), '')) FILTER (action = 'save')
        FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM capture_events) GROUP BY ROLLUP (month)"""
    )
    expected = {
        period: pytest.approx(counts, rel=0.05) for period, *counts in exact.fetchall()
    }
    estimated = collect_rows(reports.approx_monthly_distincts(spark, data_dir))
    assert {period: counts for period, *counts in estimated} == expected


def test_empty_log_has_zero_distinct_counts(spark):
    assert collect_rows(
        estimates.estimate_monthly_distinct_counts(frame(spark, "capture_events", []))
    ) == [("all", 0, 0, 0)]


def test_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    monthly_sizes_sql = "SELECT date_trunc('month', modified_at)::DATE, list(octet_length(content)) FROM page_files GROUP BY 1"
    sizes_by_month = dict(connect_duckdb(data_dir).sql(monthly_sizes_sql).fetchall())
    for month, n_files, n_bytes, *quantiles in collect_rows(
        reports.approx_page_size_quantiles(spark, data_dir)
    ):
        sizes = sizes_by_month.pop(month)
        assert (n_files, n_bytes) == (len(sizes), sum(sizes))
        for q, size in zip((0.5, 0.9, 0.99), quantiles):
            assert size in sizes
            assert sum(other < size for other in sizes) <= (q + 0.005) * n_files
            assert sum(other <= size for other in sizes) >= (q - 0.005) * n_files
    assert not sizes_by_month


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    requests = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, concat(' Term ', floor(1 / rand(1))), concat('rare ', id)) AS supplier_term",
        "IF(id % 3 = 0, ' ', IF(id % 3 = 1, NULL, string(id % 97))) AS number_term",
    )
    estimated = {
        (field, term): n
        for field, term, n in collect_rows(
            estimates.find_frequent_search_terms(requests)
        )
    }
    for field in ("supplier", "number"):
        counts = Counter(
            filter(
                None,
                (
                    (term or "").strip().lower()
                    for (term,) in collect_rows(requests, f"{field}_term")
                ),
            )
        )
        n_total = counts.total()
        assert all(
            (field, term) in estimated
            for term, n in counts.items()
            if n >= 0.01 * n_total
        )
        for term, estimate in (
            (term, n)
            for (term_field, term), n in estimated.items()
            if term_field == field
        ):
            assert counts[term] >= 0.005 * n_total
            assert abs(estimate - counts[term]) <= 0.001 * n_total
