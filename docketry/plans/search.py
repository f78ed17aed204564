"""Searching and listing notes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.photos import content_sha256, n_bytes
from docketry.functions.terms import contains_term
from docketry.jobs import exports
from docketry.operators import bulk_search, search, suppliers
from docketry.operators.pages import with_page_count
from docketry.plans.common import (
    AVAILABLE_FILES_SQL,
    NOTES_WITH_PAGE_COUNTS_SQL,
    LABEL_SQL,
    NEWEST_FIRST_SQL,
    NUMBERED_PAGES_SQL,
    PAGE_ORDER_SQL,
    VALID_REQUESTS_SQL,
    stripped_sql,
    utc_sql,
)
from docketry.sources.scratch import new_scratch_folder
from docketry.sources.tables import prune_files_by_key, read_table, read_tables

_DISPLAY_COLUMNS = ["note_id", "note_number", "supplier_name", "received_on"]
_DISPLAY_COLUMNS_SQL = ", ".join(_DISPLAY_COLUMNS)
_HIT_NO_SQL = f"row_number() OVER (ORDER BY {NEWEST_FIRST_SQL}) AS hit_no"


def scan_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every note with the columns displayed in search results."""
    return read_table(spark, data_dir, "notes").select(_DISPLAY_COLUMNS)


SCAN_NOTES_SQL = f"SELECT {_DISPLAY_COLUMNS_SQL} FROM notes"


def search_notes(
    spark: SparkSession,
    data_dir: str,
    supplier: str = " ÉTS ",
    number: str = "bl-20",
    limit: int = search.RESULT_LIMIT,
) -> DataFrame:
    """Return the latest notes matching the supplier and number terms, with comma-separated page paths."""
    notes, attachments = read_tables(spark, data_dir, "notes", "attachments")
    hits = search.search_notes(notes, attachments, supplier, number, limit)
    return hits.select(
        "hit_no",
        *_DISPLAY_COLUMNS,
        "n_pages",
        F.array_join("paths", ",").alias("paths"),
        "n_results",
    )


SEARCH_NOTES_SQL = f"""
WITH hits AS (
    SELECT {_HIT_NO_SQL}, * FROM {NOTES_WITH_PAGE_COUNTS_SQL}
    WHERE contains(lower(supplier_name), 'éts') AND contains(lower(note_number), 'bl-20')
    QUALIFY hit_no <= 50)
SELECT hit_no, {_DISPLAY_COLUMNS_SQL}, n_pages, coalesce(paths, '') AS paths, count(*) OVER () AS n_results
FROM hits
LEFT JOIN (SELECT note_id, string_agg(storage_path, ',' ORDER BY {PAGE_ORDER_SQL}) AS paths
           FROM attachments GROUP BY note_id) USING (note_id)
"""


def browse_latest_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default listing (a search with both terms blank): the latest notes and their labels."""
    notes, attachments = read_tables(spark, data_dir, "notes", "attachments")
    hits = search.list_notes(notes, attachments, supplier="", number="  ")
    return hits.select("hit_no", "note_id", "label", "received_text", "n_pages")


BROWSE_LATEST_NOTES_SQL = f"""
SELECT {_HIT_NO_SQL}, note_id, {LABEL_SQL} AS label, CAST(received_on AS VARCHAR) AS received_text, n_pages
FROM {NOTES_WITH_PAGE_COUNTS_SQL} QUALIFY hit_no <= 50
"""


def search_and_load_pages(
    spark: SparkSession, data_dir: str, supplier: str = "vorlanquet"
) -> DataFrame:
    """Return the pages of a supplier's latest notes, with the size and checksum of each available photo."""
    notes, attachments, files = read_tables(
        spark, data_dir, "notes", "attachments", "page_files"
    )
    pages = search.search_pages(notes, attachments, supplier)
    pruned_files = prune_files_by_key(files, pages, "storage_path")
    return search.load_result_pages(pages, pruned_files, n_bytes(), content_sha256())


SEARCH_AND_LOAD_PAGES_SQL = f"""
WITH hits AS (
    SELECT {_HIT_NO_SQL}, note_id FROM notes WHERE contains(lower(supplier_name), 'vorlanquet') QUALIFY hit_no <= 50)
SELECT hit_no, note_id, coalesce(page_no, 0) AS page_no, photo_id, storage_path,
       CASE WHEN photo_id IS NULL THEN 'no_pages' WHEN n_bytes IS NULL THEN 'missing' ELSE 'ok' END AS file_status,
       n_bytes, content_sha256
FROM hits LEFT JOIN {NUMBERED_PAGES_SQL} USING (note_id) LEFT JOIN {AVAILABLE_FILES_SQL} USING (storage_path)
"""


def _match_terms(notes: DataFrame, column: str, terms: Sequence[str]) -> DataFrame:
    """Return one row per term and matching note, using a single scan."""
    matches = F.array(
        *(
            F.when(contains_term(column, term), term_no)
            for term_no, term in enumerate(terms, start=1)
        )
    )
    return notes.select(F.explode(matches).alias("term_no"), *_DISPLAY_COLUMNS).filter(
        F.col("term_no").isNotNull()
    )


def _match_terms_sql(column: str, patterns: str) -> str:
    return rf"""
    SELECT CAST(term_no AS INTEGER) AS term_no, {_DISPLAY_COLUMNS_SQL}
    FROM notes JOIN unnest([{patterns}]) WITH ORDINALITY terms(pattern, term_no)
    ON lower({column}) LIKE pattern ESCAPE '\'
    """


def filter_by_supplier(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = (" SOCIÉTÉ ", "societe", "l'a%é", r"100\%"),
) -> DataFrame:
    """Return the notes matching each supplier term, with the term's 1-based position in `term_no`."""
    return _match_terms(read_table(spark, data_dir, "notes"), "supplier_name", terms)


FILTER_BY_SUPPLIER_SQL = _match_terms_sql(
    "supplier_name", r"'%société%', '%societe%', '%l''a%é%', '%100\%%'"
)


def filter_by_number(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("bl_2025", r"BL\_2025", " /25/%7 ", "25."),
) -> DataFrame:
    """Return the notes matching each number term, with the term's 1-based position in `term_no`."""
    return _match_terms(read_table(spark, data_dir, "notes"), "note_number", terms)


FILTER_BY_NUMBER_SQL = _match_terms_sql(
    "note_number", r"'%bl_2025%', '%bl\_2025%', '%/25/%7%', '%25.%'"
)


def filter_notes(
    spark: SparkSession,
    data_dir: str,
    supplier: str = " Société ",
    number: str = "2025",
) -> DataFrame:
    """Return all notes matching both the supplier and number terms."""
    return search.filter_notes(
        read_table(spark, data_dir, "notes"), supplier, number
    ).select(_DISPLAY_COLUMNS)


FILTER_NOTES_SQL = f"""
SELECT {_DISPLAY_COLUMNS_SQL} FROM notes WHERE contains(lower(supplier_name), 'société') AND contains(note_number, '2025')
"""


def latest_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently entered notes, regardless of the date received."""
    return search.get_latest_notes(read_table(spark, data_dir, "notes"))


LATEST_NOTES_SQL = f"SELECT {_HIT_NO_SQL}, * FROM notes QUALIFY hit_no <= 50"


def result_count(
    spark: SparkSession, data_dir: str, supplier: str = "frères"
) -> DataFrame:
    """Count search results after applying the result limit."""
    matches = search.filter_by_supplier(read_table(spark, data_dir, "notes"), supplier)
    return search.count_results(search.get_latest_notes(matches))


RESULT_COUNT_SQL = "SELECT least(count(*), 50) AS n_results FROM notes WHERE contains(lower(supplier_name), 'frères')"


def summarize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label and formatted date of every note."""
    notes_with_counts = with_page_count(
        *read_tables(spark, data_dir, "notes", "attachments")
    )
    return search.summarize_notes(notes_with_counts).select(
        "note_id", "label", "received_text"
    )


SUMMARIZE_NOTES_SQL = f"""
SELECT note_id, {LABEL_SQL} AS label, CAST(received_on AS VARCHAR) AS received_text FROM {NOTES_WITH_PAGE_COUNTS_SQL}
"""


def latest_notes_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest notes for each exact supplier name."""
    notes = read_table(spark, data_dir, "notes").filter(
        F.col("supplier_name").isNotNull()
    )
    hits = with_page_count(
        search.get_latest_notes_by_group(notes, ["supplier_name"]),
        read_table(spark, data_dir, "attachments"),
    )
    return hits.select(
        "supplier_name", "hit_no", "note_id", "note_number", "received_on", "n_pages"
    )


LATEST_NOTES_PER_SUPPLIER_SQL = f"""
SELECT supplier_name, row_number() OVER (PARTITION BY supplier_name ORDER BY {NEWEST_FIRST_SQL}) AS hit_no,
       note_id, note_number, received_on, n_pages
FROM {NOTES_WITH_PAGE_COUNTS_SQL} WHERE supplier_name IS NOT NULL QUALIFY hit_no <= 50
"""


def search_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc),
    supplier: str = "société",
) -> DataFrame:
    """Run a point-in-time supplier search, returning each hit's historical and current supplier name."""
    notes, renames = read_tables(spark, data_dir, "notes", "renames")
    return search.search_as_of(notes, renames, as_of, supplier)


SEARCH_AS_OF_SQL = f"""
WITH names AS (
    SELECT note_id, arg_max(new_name, seq) AS latest,
           arg_max(new_name, seq) FILTER ({utc_sql("requested_at")} < TIMESTAMP '2025-07-01') AS latest_then
    FROM {VALID_REQUESTS_SQL} GROUP BY note_id)
SELECT {_HIT_NO_SQL}, note_id, note_number,
       coalesce(latest_then, supplier_name) AS name_then, coalesce(latest, supplier_name) AS name_now
FROM notes LEFT JOIN names USING (note_id)
WHERE {utc_sql("entered_at")} < TIMESTAMP '2025-07-01' AND contains(lower(name_then), 'société')
QUALIFY hit_no <= 50
"""


def _request_matches_sql() -> str:
    terms_sql = ", ".join(
        f"lower({stripped_sql(f'{field}_term')}) AS {field}"
        for field in ("supplier", "number")
    )
    is_valid_sql = " AND ".join(
        rf"regexp_full_match({field} || '%', '([^\\]|\\[\\%_])*')"
        for field in ("supplier", "number")
    )
    return rf"""
    WITH requests AS (SELECT *, {is_valid_sql} AS valid FROM (SELECT request_id, {terms_sql} FROM search_requests)),
    answerable AS MATERIALIZED (FROM requests WHERE valid),
    matches AS (
        SELECT request_id, note_id, entered_at FROM answerable JOIN notes
        ON (supplier = '' OR lower(supplier_name) LIKE '%' || supplier || '%' ESCAPE '\')
        AND (number = '' OR lower(note_number) LIKE '%' || number || '%' ESCAPE '\'))
    """


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged searches in bulk and return the latest matches for each."""
    tables = read_tables(spark, data_dir, "search_requests", "notes", "attachments")
    return bulk_search.answer_searches(*tables)


ANSWER_SEARCH_REQUESTS_SQL = f"""{_request_matches_sql()}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {NEWEST_FIRST_SQL}) AS hit_no, note_id, n_pages
FROM matches JOIN (SELECT note_id, n_pages FROM {NOTES_WITH_PAGE_COUNTS_SQL}) USING (note_id) QUALIFY hit_no <= 50
"""


def search_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching and displayed notes for each logged search, or flag the search as invalid."""
    requests, notes = read_tables(spark, data_dir, "search_requests", "notes")
    return bulk_search.count_search_results(requests, notes)


SEARCH_RESULT_COUNTS_SQL = f"""{_request_matches_sql()}
SELECT request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN n = 0 THEN 'no_match' WHEN n <= 50 THEN 'complete'
            ELSE 'truncated' END AS outcome,
       CASE WHEN valid THEN n END AS n_matches, CASE WHEN valid THEN least(n, 50) END AS n_shown
FROM (SELECT request_id, valid, count(note_id) AS n FROM requests LEFT JOIN matches USING (request_id) GROUP BY ALL)
"""


def suggest_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely intended name or word for each logged supplier term with no matches."""
    requests, notes = read_tables(spark, data_dir, "search_requests", "notes")
    return bulk_search.suggest_supplier_terms(requests, notes)


def search_across_spellings(
    spark: SparkSession, data_dir: str, supplier: str = "vorlanquet"
) -> DataFrame:
    """Return all notes for suppliers matching the term, including notes with misspelled supplier names."""
    notes = read_table(spark, data_dir, "notes").select(_DISPLAY_COLUMNS)
    return suppliers.find_notes_across_spellings(
        notes, suppliers.cluster_names(notes), supplier
    )


def export_search_results(
    spark: SparkSession, data_dir: str, supplier: str = "", number: str = "bl"
) -> DataFrame:
    """Export all search matches to CSV and read them back."""
    notes, attachments = read_tables(spark, data_dir, "notes", "attachments")
    output_dir = new_scratch_folder(spark, "export")
    exports.export_search_results(notes, attachments, output_dir, supplier, number)
    return exports.read_search_results(spark, output_dir)


EXPORT_SEARCH_RESULTS_SQL = f"""
SELECT {_HIT_NO_SQL}, {_DISPLAY_COLUMNS_SQL}, n_pages, {LABEL_SQL} AS label
FROM {NOTES_WITH_PAGE_COUNTS_SQL} WHERE contains(lower(note_number), 'bl')
"""
