"""Shared plan utilities: the run date, scratch stores and DuckDB SQL fragments."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from docketry.jobs.maintenance import import_tables
from docketry.sources.scratch import new_scratch_folder
from docketry.sources.store import Store
from docketry.sources.tables import read_table

# Plans use a fixed run timestamp so that their results are reproducible and can be compared.
RUN_DATE = date(2026, 1, 1)
RUN_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a store in a new scratch folder with a copy of the given tables (notes, attachments, page_files)."""
    store = Store(spark, new_scratch_folder(spark, "store"))
    import_tables(
        store, **{table: read_table(spark, data_dir, table) for table in tables}
    )
    return store


def stripped_sql(text_expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace and converts null to an empty string."""
    whitespace = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"coalesce(regexp_replace({text_expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def utc_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to UTC wall-clock time, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def name_part_sql(group_index: int) -> str:
    """Return SQL that extracts the note id (1), page index (2) or photo id (3) from a well-formed file name."""
    return rf"nullif(regexp_extract(storage_path, '/([^_/]+)_([0-9]{{1,9}})_([^_/]+)\.jpg$', {group_index}), '')"


PAGE_INDEX_SQL = r"try_cast(regexp_extract(storage_path, '_([0-9]{1,9})_[^_/]+\.jpg$', 1) AS INTEGER)"
PAGE_ORDER_SQL = f"{PAGE_INDEX_SQL} NULLS LAST, storage_path, photo_id"
NEWEST_FIRST_SQL = "entered_at DESC NULLS LAST, note_id"
LABEL_SQL = "concat('📄 BL n° ', note_number, ' — ', supplier_name, ' (', n_pages, ' photo(s))')"

NOTES_WITH_PAGE_COUNTS_SQL = """(
    SELECT notes.*, (SELECT count(*) FROM attachments a WHERE a.note_id = notes.note_id) AS n_pages FROM notes)"""

NUMBERED_PAGES_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY note_id ORDER BY {PAGE_ORDER_SQL}) AS page_no FROM attachments)"""

AVAILABLE_FILES_SQL = """(
    SELECT storage_path, octet_length(content) AS n_bytes, sha256(content) AS content_sha256
    FROM page_files WHERE octet_length(content) > 0)"""

FORMS_SQL = f"""(
    SELECT *, CASE WHEN note_number = '' OR supplier_name = '' THEN 'missing_fields'
                   WHEN n_pages = 0 THEN 'no_pages' ELSE 'ok' END AS status
    FROM (SELECT submission_id, left(sha256('note:' || submission_id), 32) AS note_id,
                 {stripped_sql("note_number")} AS note_number, {stripped_sql("supplier_name")} AS supplier_name,
                 coalesce(received_on, DATE '{RUN_DATE}') AS received_on, coalesce(len(pages), 0) AS n_pages,
                 pages, submitted_at, n_copies
          FROM (SELECT *, count(*) AS n_copies FROM submissions GROUP BY ALL)))"""

SUBMITTED_PAGES_SQL = f"""(
    SELECT *, '/pages/' || note_id || '_' || page_index || '_' || photo_id || '.jpg' AS storage_path
    FROM (SELECT *, left(sha256('photo:' || note_id || ':' || page_index), 32) AS photo_id,
                 coalesce(photo, ''::BLOB) AS content
          FROM (SELECT * EXCLUDE (pages), unnest(pages) AS photo, CAST(unnest(range(n_pages)) AS INTEGER) AS page_index
                FROM {FORMS_SQL})))"""

VALID_REQUESTS_SQL = f"""(
    FROM (SELECT DISTINCT seq, note_id, {stripped_sql("new_name")} AS new_name, requested_at FROM renames)
    WHERE new_name <> '')"""

CORRECTED_NOTES_SQL = f"""(
    SELECT note_id, note_number, coalesce(new_name, n.supplier_name) AS supplier_name, received_on, entered_at,
           n.supplier_name AS stored_name, last_seq
    FROM notes n
    LEFT JOIN (SELECT note_id, max(seq) AS last_seq, arg_max(new_name, seq) AS new_name
               FROM {VALID_REQUESTS_SQL} GROUP BY note_id) USING (note_id))"""
