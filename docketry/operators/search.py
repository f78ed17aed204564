"""Search notes by supplier and number. See `functions.terms` for the term matching rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.ordering import newest_first
from docketry.functions.terms import contains_term
from docketry.operators import pages
from docketry.operators.renames import filter_valid_requests
from docketry.operators.running import with_row_number
from docketry.sources.scratch import materialize

# Default maximum number of notes returned by a search.
RESULT_LIMIT = 50
# Display label for a note: number, supplier and page count.
LABEL_FORMAT = "📄 BL n° %s — %s (%s photo(s))"

# Results up to this limit are processed in a single partition; larger ones stay distributed.
_MAX_SMALL_LIMIT = 1_000


def filter_by_supplier(notes: DataFrame, term: str | None) -> DataFrame:
    """Return the notes whose supplier matches the term."""
    return notes.filter(contains_term("supplier_name", term))


def filter_by_number(notes: DataFrame, term: str | None) -> DataFrame:
    """Return the notes whose number matches the term."""
    return notes.filter(contains_term("note_number", term))


def filter_notes(
    notes: DataFrame, supplier: str | None = "", number: str | None = ""
) -> DataFrame:
    """Return the notes that match both terms. Two blank terms match every note, including those with null fields."""
    return filter_by_number(filter_by_supplier(notes, supplier), number)


def _is_small_limit(limit: int | None) -> bool:
    return limit is not None and limit <= _MAX_SMALL_LIMIT


def get_latest_notes(notes: DataFrame, limit: int | None = RESULT_LIMIT) -> DataFrame:
    """Return the most recently entered notes with a 1-based `hit_no`. If `limit` is None, rank all notes."""
    if _is_small_limit(limit):
        hit = F.struct(newest_first().alias("order"), F.struct("*").alias("note"))
        ranked = (
            notes.orderBy(newest_first())
            .limit(limit)
            .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
        )
        return ranked.select(F.posexplode("hits")).selectExpr(
            "pos + 1L AS hit_no", "col.note.*"
        )
    numbered = with_row_number(notes, [], newest_first(), "hit_no").select(
        "hit_no", *notes.columns
    )
    return numbered if limit is None else numbered.filter(F.col("hit_no") <= limit)


def get_latest_notes_by_group(
    notes: DataFrame, group: Sequence[str], limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return the latest notes in each group, ranked as in `get_latest_notes`.

    Spark pushes a limit of up to 1,000 below the shuffle, so even a skewed group
    with a third of all notes shuffles only `limit` rows per task.
    """
    hit_no = F.row_number().over(Window.partitionBy(*group).orderBy(newest_first()))
    ranked = notes.withColumn("hit_no", hit_no).filter(F.col("hit_no") <= limit)
    return ranked.withColumn("hit_no", F.col("hit_no").cast("bigint"))


def _find_hits_and_attachments(
    notes: DataFrame,
    attachments: DataFrame,
    supplier: str | None,
    number: str | None,
    limit: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the search hits and their attachment rows, scanning the notes only once.

    For a small result, the note ids are pushed down as a filter on the attachments,
    which lets the Parquet reader skip nearly all of a compacted store.
    """
    hits = get_latest_notes(filter_notes(notes, supplier, number), limit)
    if _is_small_limit(limit):
        arrow_hits = hits.toArrow()
        hit_attachments = pages.attachments_for_notes(
            attachments, arrow_hits["note_id"].to_pylist()
        )
        return (
            notes.sparkSession.createDataFrame(arrow_hits, hits.schema).coalesce(1),
            hit_attachments,
        )
    hits = materialize(hits)
    return hits, pages.attachments_for_notes(attachments, hits)


def search_notes(
    notes: DataFrame,
    attachments: DataFrame,
    supplier: str | None = "",
    number: str | None = "",
    limit: int | None = RESULT_LIMIT,
) -> DataFrame:
    """Return the latest matching notes, newest first, with `hit_no`, `paths`, `n_pages` and `n_results`."""
    hits, hit_attachments = _find_hits_and_attachments(
        notes, attachments, supplier, number, limit
    )
    results = pages.attach_paths(hits, pages.collect_paths_per_note(hit_attachments))
    return results.withColumn("n_results", count_results(hits).scalar()).orderBy(
        "hit_no"
    )


def list_notes(
    notes: DataFrame,
    attachments: DataFrame,
    supplier: str | None = "",
    number: str | None = "",
    limit: int | None = RESULT_LIMIT,
) -> DataFrame:
    """Return the latest matching notes with `hit_no`, `n_pages`, `label` and `received_text`, but no paths."""
    return summarize_notes(
        pages.with_page_count(
            *_find_hits_and_attachments(notes, attachments, supplier, number, limit)
        )
    )


def search_pages(
    notes: DataFrame,
    attachments: DataFrame,
    supplier: str | None = "",
    number: str | None = "",
    limit: int | None = RESULT_LIMIT,
) -> DataFrame:
    """Return the pages of the latest matching notes: `hit_no`, `note_id`, `page_no`, `photo_id` and `storage_path`.

    A note without pages produces one row with `page_no` 0.
    """
    hits, hit_attachments = _find_hits_and_attachments(
        notes, attachments, supplier, number, limit
    )
    result_pages = hits.join(
        pages.number_pages(materialize(hit_attachments)), "note_id", "left"
    ).fillna(0, "page_no")
    return materialize(
        result_pages.select("hit_no", "note_id", "page_no", "photo_id", "storage_path")
    )


def load_result_pages(
    result_pages: DataFrame, page_files: DataFrame, *columns: Column | str
) -> DataFrame:
    """Run `fetch_pages` on the output of `search_pages`; `file_status` is no_pages for notes without pages.

    The files are first semi-joined on the requested paths, so other photos are filtered out at the scan.
    """
    fetched = pages.fetch_pages(
        result_pages,
        page_files.join(result_pages, "storage_path", "left_semi"),
        *columns,
    )
    return fetched.withColumn(
        "file_status",
        F.when(F.col("page_no") == 0, "no_pages").otherwise(F.col("file_status")),
    )


def count_results(hits: DataFrame) -> DataFrame:
    """Return one row with `n_results`. Only returned hits are counted, so it never exceeds the search limit."""
    return hits.agg(F.count("*").alias("n_results"))


def summarize_notes(hits: DataFrame) -> DataFrame:
    """Add the display columns `label` and `received_text`. Requires `n_pages`; null label fields render as empty."""
    number, supplier = (
        F.coalesce(column, F.lit("")) for column in ("note_number", "supplier_name")
    )
    return hits.withColumns(
        {
            "label": F.format_string(LABEL_FORMAT, number, supplier, "n_pages"),
            "received_text": F.col("received_on").cast("string"),
        }
    )


def search_as_of(
    notes: DataFrame,
    renames: DataFrame,
    as_of: datetime,
    supplier: str | None = "",
    number: str | None = "",
    limit: int | None = RESULT_LIMIT,
) -> DataFrame:
    """Run a point-in-time search. `notes` must hold the notes as originally stored.

    Matching uses only notes entered and renames requested before `as_of`. Each hit
    includes both its name at that time and its current name.
    """
    is_before_cutoff = F.col("requested_at") < as_of
    names = (
        filter_valid_requests(renames)
        .groupBy("note_id")
        .agg(
            F.max_by("new_name", F.when(is_before_cutoff, F.col("seq"))).alias(
                "name_then"
            ),
            F.max_by("new_name", "seq").alias("name_now"),
        )
    )
    matches = (
        filter_by_number(notes.filter(F.col("entered_at") < as_of), number)
        .join(names, "note_id", "left")
        .withColumns(
            {
                column: F.coalesce(column, "supplier_name")
                for column in ("name_then", "name_now")
            }
        )
        .filter(contains_term("name_then", supplier))
    )
    return get_latest_notes(matches, limit).select(
        "hit_no", "note_id", "note_number", "name_then", "name_now"
    )
