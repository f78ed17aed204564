"""Queries, validation and exports for attachments and page files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.photos import content_sha256, measure_jpeg, n_bytes
from docketry.jobs import exports
from docketry.operators import checks, pages
from docketry.operators.search import filter_by_supplier
from docketry.operators.submissions import explode_pages
from docketry.plans.common import (
    AVAILABLE_FILES_SQL,
    NOTES_WITH_PAGE_COUNTS_SQL,
    NUMBERED_PAGES_SQL,
    PAGE_INDEX_SQL,
    PAGE_ORDER_SQL,
    SUBMITTED_PAGES_SQL,
    create_scratch_store,
)
from docketry.sources.page_folder import (
    list_page_files,
    load_page_files,
    write_page_files,
)
from docketry.sources.scratch import discard, new_scratch_folder
from docketry.sources.tables import read_table, read_tables, repartition_small_scan


def scan_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the note id and storage path of every attachment."""
    return read_table(spark, data_dir, "attachments").select("note_id", "storage_path")


SCAN_ATTACHMENTS_SQL = "SELECT note_id, storage_path FROM attachments"


def attachments_for_notes(
    spark: SparkSession, data_dir: str, supplier: str = "éts"
) -> DataFrame:
    """Return the attachments of all notes whose supplier matches the search term."""
    matching_notes = filter_by_supplier(read_table(spark, data_dir, "notes"), supplier)
    return pages.attachments_for_notes(
        read_table(spark, data_dir, "attachments"), matching_notes
    )


ATTACHMENTS_FOR_NOTES_SQL = """
SELECT * FROM attachments WHERE note_id IN (SELECT note_id FROM notes WHERE contains(lower(supplier_name), 'éts'))
"""


def paths_per_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comma-separated paths in page order for each note id, including orphaned attachments."""
    note_paths = pages.collect_paths_per_note(
        read_table(spark, data_dir, "attachments")
    )
    return note_paths.withColumn("paths", F.array_join("paths", ","))


PATHS_PER_NOTE_SQL = f"""
SELECT note_id, string_agg(storage_path, ',' ORDER BY {PAGE_ORDER_SQL}) AS paths FROM attachments GROUP BY note_id
"""


def notes_with_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every note with its comma-separated paths in page order."""
    notes = read_table(spark, data_dir, "notes").drop("entered_at")
    enriched = pages.attach_paths(
        notes, pages.collect_paths_per_note(read_table(spark, data_dir, "attachments"))
    )
    return enriched.select(
        *notes.columns, "n_pages", F.array_join("paths", ",").alias("paths")
    )


NOTES_WITH_PATHS_SQL = f"""
SELECT note_id, note_number, supplier_name, received_on, n_pages, coalesce(paths, '') AS paths
FROM {NOTES_WITH_PAGE_COUNTS_SQL} LEFT JOIN ({PATHS_PER_NOTE_SQL}) USING (note_id)
"""


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each note's pages and classify the count as `none`, `single` or `multi`."""
    return pages.page_counts(*read_tables(spark, data_dir, "notes", "attachments"))


PAGE_COUNTS_SQL = f"""
SELECT note_id, n_pages, CASE n_pages WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'multi' END AS page_class
FROM {NOTES_WITH_PAGE_COUNTS_SQL}
"""


def number_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attachment with its page number and label."""
    return pages.number_pages(read_table(spark, data_dir, "attachments"))


NUMBER_PAGES_SQL = (
    f"SELECT *, 'Page ' || page_no AS page_label FROM {NUMBERED_PAGES_SQL}"
)


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attachment with its photo's size and checksum, or a `missing` status."""
    attachments, files = read_tables(spark, data_dir, "attachments", "page_files")
    return pages.fetch_pages(attachments, files, n_bytes(), content_sha256())


FETCH_PAGES_SQL = f"""
SELECT photo_id, note_id, storage_path, if(n_bytes IS NULL, 'missing', 'ok') AS file_status, n_bytes, content_sha256
FROM attachments LEFT JOIN {AVAILABLE_FILES_SQL} USING (storage_path)
"""


def backfill_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store attachments with `page_index` parsed from the file name and flag whether each name matches its row."""
    attachments = create_scratch_store(spark, data_dir, "attachments").attachments()
    return attachments.select(
        "photo_id", "note_id", "storage_path", "page_index", pages.name_agrees()
    )


BACKFILL_PAGE_INDEX_SQL = f"""
SELECT *, split_part(storage_path, '/', -1)
          IS NOT DISTINCT FROM note_id || '_' || page_index || '_' || photo_id || '.jpg' AS name_agrees
FROM (SELECT *, {PAGE_INDEX_SQL} AS page_index FROM attachments)
"""


def check_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every submitted photo for a JPEG signature, including photos from invalid submissions."""
    check_results = checks.check_pages(
        explode_pages(read_table(spark, data_dir, "submissions"))
    )
    return check_results.select(
        "submission_id", "page_index", "check_ok", "check_warning", content_sha256()
    ).distinct()


CHECK_PAGES_SQL = f"""
SELECT submission_id, page_index, starts_with(hex(content), 'FFD8FF') AS check_ok,
       CASE WHEN NOT check_ok THEN 'no JPEG signature' END AS check_warning, sha256(photo) AS content_sha256
FROM {SUBMITTED_PAGES_SQL}
"""


def check_pages_with_checker(
    spark: SparkSession, data_dir: str, checker: checks.Checker = measure_jpeg
) -> DataFrame:
    """Extract the dimensions of all stored pages with `checker`, reporting its errors as warnings."""
    files = repartition_small_scan(read_table(spark, data_dir, "page_files"))
    check_results = checks.check_pages(files, checker, findings="width int, height int")
    return check_results.select(
        "storage_path", "check_ok", "check_warning", "width", "height", content_sha256()
    )


def write_page_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the page folder from `page_files` and return the path, size and checksum of each file read back."""
    root = new_scratch_folder(spark, "folder")
    discard(
        write_page_files(
            repartition_small_scan(
                read_table(spark, data_dir, "page_files").drop("modified_at")
            ),
            root,
        )
    )
    return load_page_files(list_page_files(spark, root), root).select(
        "storage_path", n_bytes(), content_sha256()
    )


WRITE_PAGE_FOLDER_SQL = """
SELECT storage_path, octet_length(content) AS n_bytes, sha256(content) AS content_sha256 FROM page_files
"""


def export_supplier_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the photos as one ZIP archive per supplier and year received, and read back the entries."""
    output_dir = new_scratch_folder(spark, "dossiers")
    exports.export_dossiers(
        *read_tables(spark, data_dir, "notes", "attachments", "page_files"), output_dir
    )
    return exports.read_dossiers(spark, output_dir, content_sha256())


EXPORT_SUPPLIER_DOSSIERS_SQL = f"""
SELECT note_id || '/' || page_no || '.jpg' AS entry_name, supplier_name,
       CAST(year(received_on) AS INTEGER) AS received_year,
       concat_ws('_', 'dossier',
                 left(regexp_replace(lower(coalesce(supplier_name, 'unknown')), '[^a-z0-9]+', '-', 'g'), 40),
                 coalesce(CAST(received_year AS VARCHAR), 'undated'),
                 left(sha256(concat_ws(':', 'supplier', supplier_name)), 32)) || '.zip' AS archive,
       content_sha256
FROM {NUMBERED_PAGES_SQL} JOIN notes USING (note_id) JOIN {AVAILABLE_FILES_SQL} USING (storage_path)
"""
