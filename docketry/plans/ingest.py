"""Submission validation and ingestion."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.photos import (
    content_sha256,
    n_bytes,
    coalesce_to_empty_bytes,
    require_whole_jpeg,
)
from docketry.jobs import corrections, ingest
from docketry.operators import submissions
from docketry.operators.pages import with_page_count
from docketry.operators.search import filter_by_supplier
from docketry.plans.common import (
    CORRECTED_NOTES_SQL,
    NOTES_WITH_PAGE_COUNTS_SQL,
    FORMS_SQL,
    RUN_DATE,
    RUN_TIME,
    SUBMITTED_PAGES_SQL,
    create_scratch_store,
)
from docketry.sources.page_folder import load_page_files, stat_page_files
from docketry.sources.store import Store
from docketry.sources.tables import read_table, repartition_small_scan

_FORM_COLUMNS = ["note_number", "supplier_name", "received_on"]
_FORM_COLUMNS_SQL = ", ".join(_FORM_COLUMNS)


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's form values with whitespace trimmed and missing dates filled in."""
    normalized = submissions.normalize_submissions(
        read_table(spark, data_dir, "submissions"), RUN_DATE
    )
    return normalized.select("submission_id", *_FORM_COLUMNS).distinct()


NORMALIZE_SUBMISSIONS_SQL = (
    f"SELECT submission_id, {_FORM_COLUMNS_SQL} FROM {FORMS_SQL}"
)


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's validation status (accepted or a rejection reason) without storing anything."""
    forms = submissions.prepare_submissions(
        read_table(spark, data_dir, "submissions"), RUN_DATE
    )
    return forms.select(
        "submission_id", *_FORM_COLUMNS, "n_pages", "n_copies", "status"
    )


VALIDATE_SUBMISSIONS_SQL = f"SELECT submission_id, {_FORM_COLUMNS_SQL}, n_pages, n_copies, status FROM {FORMS_SQL}"


def stamp_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a note with an id and entry timestamp for each accepted submission."""
    forms = submissions.prepare_submissions(
        read_table(spark, data_dir, "submissions"), RUN_DATE
    )
    notes = submissions.with_note_metadata(submissions.filter_accepted(forms), RUN_TIME)
    return notes.select("submission_id", "note_id", *_FORM_COLUMNS, "entered_at")


STAMP_NOTES_SQL = f"""
SELECT submission_id, note_id, {_FORM_COLUMNS_SQL}, TIMESTAMPTZ '{RUN_TIME}' AS entered_at FROM {FORMS_SQL} WHERE status = 'ok'
"""


def explode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per submitted photo, with its page index and size."""
    pages = submissions.explode_pages(read_table(spark, data_dir, "submissions"))
    return pages.select(
        "submission_id", "page_index", n_bytes(coalesce_to_empty_bytes())
    ).distinct()


EXPLODE_PAGES_SQL = f"SELECT submission_id, page_index, octet_length(content) AS n_bytes FROM {SUBMITTED_PAGES_SQL}"


def assign_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an upload manifest for accepted submissions, with each photo's stable ids, path, size and checksum."""
    accepted = submissions.filter_accepted(
        submissions.validate_submissions(read_table(spark, data_dir, "submissions"))
    )
    photos = submissions.explode_pages(accepted).select(
        "submission_id",
        "page_index",
        n_bytes(coalesce_to_empty_bytes()),
        content_sha256(coalesce_to_empty_bytes()),
    )
    return submissions.assign_page_paths(photos.distinct()).select(
        "submission_id",
        "page_index",
        "note_id",
        "photo_id",
        "storage_path",
        "n_bytes",
        "content_sha256",
    )


ASSIGN_PAGE_PATHS_SQL = f"""
SELECT submission_id, page_index, note_id, photo_id, storage_path,
       octet_length(content) AS n_bytes, sha256(content) AS content_sha256
FROM {SUBMITTED_PAGES_SQL} WHERE status = 'ok'
"""


def build_ingest_report(store: Store, file_stats: DataFrame) -> DataFrame:
    """Return each submission's status, left-joined to its stored note and the per-note `file_stats`."""
    stored_notes = store.notes().join(file_stats, "note_id", "left")
    return store.receipts().drop("note_id").join(stored_notes, "submission_id", "left")


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all submissions into an empty store and report the outcome of each."""
    store = create_scratch_store(spark, data_dir)
    ingest.ingest_submissions(
        read_table(spark, data_dir, "submissions"), store, today=RUN_DATE
    )
    files = stat_page_files(
        repartition_small_scan(store.attachments().select("note_id", "storage_path")),
        store.root,
    )
    file_stats = files.groupBy("note_id").agg(
        F.count("*").alias("n_pages"), F.sum("n_bytes").alias("n_bytes")
    )
    report = build_ingest_report(store, file_stats)
    return report.select(
        "submission_id",
        "status",
        "note_id",
        *_FORM_COLUMNS,
        "entered_at",
        "n_pages",
        "n_bytes",
    )


def ingest_with_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a photo checker and return each receipt with its warnings and stored page count."""
    store = create_scratch_store(spark, data_dir)
    raw_submissions = read_table(spark, data_dir, "submissions")
    ingest.ingest_submissions(
        raw_submissions, store, today=RUN_DATE, checker=require_whole_jpeg
    )
    receipts = store.receipts_with_warnings()
    accepted = with_page_count(
        submissions.filter_accepted(receipts), store.attachments()
    )
    rejected = receipts.filter(F.col("status") != submissions.OK).withColumn(
        "n_pages", F.lit(0)
    )
    return accepted.unionByName(rejected).select(
        "submission_id", "page_no", "warning", "status", "n_pages"
    )


INGEST_WITH_WARNINGS_SQL = f"""
SELECT submission_id, coalesce(page_index + 1, 0) AS page_no, warning, status, if(status = 'ok', n_pages, 0) AS n_pages
FROM {FORMS_SQL}
LEFT JOIN (SELECT submission_id, page_index,
                  CASE WHEN octet_length(content) = 0 THEN 'empty'
                       WHEN NOT starts_with(hex(content), 'FFD8FF') THEN 'not a JPEG'
                       WHEN NOT regexp_matches(hex(content), 'FFD9(00)*$') THEN 'cut short' END AS warning
           FROM {SUBMITTED_PAGES_SQL} WHERE warning IS NOT NULL) USING (submission_id)
"""


def _provenance_columns() -> list[Column]:
    origin = F.when(F.col("submission_id").isNull(), "existing").otherwise("new")
    return [
        origin.alias("origin"),
        F.coalesce("submission_id", "note_id").alias("source_id"),
    ]


def ingest_into_existing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two batches that overlap by a month into a populated store and return all its notes."""
    store = create_scratch_store(spark, data_dir, "notes", "attachments")
    raw_submissions = read_table(spark, data_dir, "submissions")
    submitted_at = F.col("submitted_at")
    january_start, february_start = (
        datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 2)
    )
    for batch_filter in (submitted_at < february_start, submitted_at >= january_start):
        ingest.ingest_submissions(
            raw_submissions.filter(batch_filter), store, today=RUN_DATE
        )
    return with_page_count(store.notes(), store.attachments()).select(
        *_provenance_columns(), *_FORM_COLUMNS, "n_pages"
    )


INGEST_INTO_EXISTING_STORE_SQL = f"""
SELECT 'existing' AS origin, note_id AS source_id, {_FORM_COLUMNS_SQL}, n_pages FROM {NOTES_WITH_PAGE_COUNTS_SQL}
UNION ALL
SELECT 'new', submission_id, {_FORM_COLUMNS_SQL}, n_pages FROM {FORMS_SQL} WHERE status = 'ok'
"""


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest four times (stop after notes, stop after files, complete, replay) and return the stored pages."""
    root = create_scratch_store(spark, data_dir).root
    for stop_after in (ingest.IngestStep.NOTES, ingest.IngestStep.FILES, None, None):
        df = read_table(spark, data_dir, "submissions")
        ingest.ingest_submissions(
            df, Store(spark, root), today=RUN_DATE, stop_after=stop_after
        )
    store = Store(spark, root)
    df = store.attachments().select("page_index", "note_id", "photo_id", "storage_path")
    pages = load_page_files(repartition_small_scan(df), root).select(
        *df.columns, content_sha256()
    )
    stored_pages = pages.join(store.notes(), "note_id")
    id_columns = ["submission_id", "page_index", "note_id", "photo_id"]
    return stored_pages.select(
        *id_columns, "note_number", "supplier_name", "storage_path", "content_sha256"
    )


INGEST_RESUME_AFTER_STOP_SQL = f"""
SELECT submission_id, page_index, note_id, photo_id, note_number, supplier_name, storage_path,
       sha256(content) AS content_sha256
FROM {SUBMITTED_PAGES_SQL} WHERE status = 'ok'
"""


def ingest_correct_search(
    spark: SparkSession, data_dir: str, supplier: str = "éts vorlanquet"
) -> DataFrame:
    """Ingest submissions, apply renames and search the same store, so results reflect new notes and new names."""
    store = create_scratch_store(spark, data_dir, "notes", "attachments")
    ingest.ingest_submissions(
        read_table(spark, data_dir, "submissions"), store, today=RUN_DATE
    )
    corrections.rename_suppliers(read_table(spark, data_dir, "renames"), store)
    matches = with_page_count(
        filter_by_supplier(store.notes(), supplier), store.attachments()
    )
    return matches.select(
        *_provenance_columns(), "note_number", "supplier_name", "n_pages"
    )


INGEST_CORRECT_SEARCH_SQL = f"""
FROM (SELECT 'existing' AS origin, note_id AS source_id, note_number, supplier_name, n_pages
      FROM {CORRECTED_NOTES_SQL} JOIN (SELECT note_id, n_pages FROM {NOTES_WITH_PAGE_COUNTS_SQL}) USING (note_id)
      UNION ALL
      SELECT 'new', submission_id, note_number, supplier_name, n_pages FROM {FORMS_SQL} WHERE status = 'ok')
WHERE contains(lower(supplier_name), 'éts vorlanquet')
"""


def append_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the notes twice to simulate a retry and read them back. The append is idempotent."""
    store = create_scratch_store(spark, data_dir, "notes")
    notes = read_table(spark, data_dir, "notes")
    store.append_notes(notes)
    return store.notes().select(notes.columns)


APPEND_NOTES_SQL = "SELECT * FROM notes"


def append_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the attachments twice to simulate a retry and read them back. The append is idempotent."""
    store = create_scratch_store(spark, data_dir, "attachments")
    attachments = read_table(spark, data_dir, "attachments")
    store.append_attachments(attachments)
    return store.attachments().select(attachments.columns)


APPEND_ATTACHMENTS_SQL = "SELECT * FROM attachments"
