"""Test physical plan properties that only matter at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from docketry.jobs import ingest, maintenance
from docketry.operators import bulk_search
from docketry.operators.duplicates import find_already_stored_submissions
from docketry.operators.pages import fetch_pages
from docketry.sources.page_folder import read_page_files, write_page_files
from docketry.sources.tables import prune_files_by_key, read_rows, read_table
from tests.support import (
    at,
    collect_multiset,
    frame,
    get_executed_plan,
    collect_rows,
    write_parquet,
)
from tests.test_ingest import SUBMISSIONS, assert_ingest_complete, get_store_path


def test_prunes_files_without_requested_keys(spark, tmp_path):
    for name in "abc":
        rows = [(f"/pages/{name}{i}", at(), b"") for i in (1, 2)]
        write_parquet(tmp_path / f"{name} file.parquet", "page_files", rows)
    requested_paths = frame(
        spark, "storage_path string", [("/pages/b1",), ("/pages/gone",), (None,)]
    )
    pruned = prune_files_by_key(
        read_rows(spark, "page_files", tmp_path), requested_paths, "storage_path"
    )
    assert collect_rows(pruned, "storage_path") == [("/pages/b1",), ("/pages/b2",)]


@pytest.fixture
def hot_rows(spark, settings):
    """Lower the AQE skew threshold to 20 KB and return a DataFrame where a third of the rows share one `key`."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    return spark.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS id", "string(id * sign(id % 3)) AS key"
    )


def test_fetch_pages_uses_skew_join_for_hot_path(hot_rows):
    attachments = hot_rows.toDF("photo_id", "storage_path")
    files = hot_rows.select(
        F.col("id").alias("storage_path"), F.lit(b"x").alias("content")
    )
    assert "skew=true" in get_executed_plan(fetch_pages(attachments, files))


def test_duplicate_submission_lookup_uses_skew_join_for_hot_key(hot_rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents = hot_rows.selectExpr(
        "*",
        "key AS note_number",
        "'Acme' AS supplier_name",
        "date(NULL) AS received_on",
    )
    submissions = documents.selectExpr(
        "*", "id AS submission_id", "array(x'00') AS pages"
    )
    notes = documents.selectExpr("*", "id AS note_id", "timestamp(NULL) AS entered_at")
    assert "skew=true" in get_executed_plan(
        find_already_stored_submissions(submissions, notes)
    )


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


def test_overlapping_batch_and_capture_ingests_do_not_shuffle_photos(
    spark, store, tmp_path, awkward_dir, settings, written
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ingest.ingest_submissions(frame(spark, "submissions", SUBMISSIONS[2:]), store)
    written.clear()
    write_parquet(tmp_path / "load.parquet", "submissions", SUBMISSIONS)
    ingest.ingest_submissions(
        read_rows(spark, "submissions", tmp_path / "load.parquet"), store
    )
    assert_ingest_complete(store)
    ingest.ingest_captures(read_table(spark, awkward_dir, "capture_events"), store)

    explain = spark._jvm.PythonSQLUtils.explainString
    plans = "".join(explain(df._jdf.queryExecution(), "formatted") for df in written)
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plans)
    assert exchange_inputs and not [
        columns
        for columns in exchange_inputs
        if re.search(r"\b(content|pages)#", columns)
    ]


def test_bulk_search_intermediate_rows_scale_linearly(spark, written):
    name = "".join(map(chr, range(0x4E00, 0x4E00 + 200)))

    def count_intermediate_rows(n):
        notes = frame(
            spark, "notes", [(f"n{i}", f"BL-{i}", name) for i in range(10 * n)]
        )
        requests = frame(
            spark,
            "search_requests",
            [(i, at(), name[i : i + 3], "bl-") for i in range(n)],
        )
        written.clear()
        matches = bulk_search._match_searches(
            bulk_search._with_patterns(requests), notes, bulk_search._sum_note_counts
        )
        assert collect_multiset(matches, "n_notes") == {(10 * n,): n}
        return sum(df.count() for df in written)

    assert count_intermediate_rows(100) <= 2.1 * count_intermediate_rows(50)


def test_relocation_distributes_file_names_without_single_task_sort(
    spark, store, written
):
    files = frame(
        spark, "page_files", [(f"/pages/{n}.jpg", at(), b"x") for n in range(400)]
    )
    maintenance.import_tables(store, page_files=files)
    written.clear()
    maintenance.relocate_page_folder(store)
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in written
    )
    assert "MapInArrow" in plans and "RoundRobinPartitioning" not in plans
    assert len(list(get_store_path(store).glob("photos/unknown/*"))) == 400


def test_page_file_metadata_and_content_are_read_in_one_pass(spark, tmp_path):
    write_page_files(
        frame(
            spark,
            "page_files",
            [("/pages/a.jpg", at(), b"xy"), ("/pages/b.jpg", at(), b"")],
        ),
        tmp_path,
    )
    files = read_page_files(spark, tmp_path)
    assert get_executed_plan(files).count("MapInArrow") == 1
    assert collect_rows(
        files.filter("modified_at IS NOT NULL").drop("modified_at")
    ) == [("/pages/a.jpg", 2, b"xy")]
