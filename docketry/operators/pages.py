"""Joins between notes, attachment rows and page files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.ordering import page_order
from docketry.functions.paths import file_name, page_file_name, page_index
from docketry.operators.running import with_row_number


def attachments_for_notes(
    attachments: DataFrame, notes: DataFrame | Sequence[str]
) -> DataFrame:
    """Return the attachment rows of the given notes. A list of ids is pushed down to the Parquet scan."""
    if isinstance(notes, DataFrame):
        return attachments.join(notes.select("note_id"), "note_id", "left_semi").select(
            attachments.columns
        )
    return attachments.filter(F.col("note_id").isin(list(notes)))


def collect_paths_per_note(attachments: DataFrame) -> DataFrame:
    """Return `note_id` and `paths`, an array of the note's storage paths in page order, including duplicates.

    Each array must fit in a single row. `number_pages` produces the same
    order with one row per page and has no such limit.
    """
    sorted_pages = F.sort_array(F.collect_list(page_order()))
    return attachments.groupBy("note_id").agg(
        sorted_pages["storage_path"].alias("paths")
    )


def attach_paths(notes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add `paths` from `collect_paths_per_note`, and `n_pages`. A note without pages gets an empty array."""
    with_paths = notes.join(paths, "note_id", "left").withColumn(
        "paths", F.coalesce("paths", F.array())
    )
    return with_paths.withColumn("n_pages", F.size("paths").cast("bigint"))


def with_page_count(notes: DataFrame, attachments: DataFrame) -> DataFrame:
    """Add `n_pages`, the number of attachment rows of each note, 0 if none."""
    counts = attachments.groupBy("note_id").agg(F.count("*").alias("n_pages"))
    return notes.join(counts, "note_id", "left").fillna(0, "n_pages")


def page_counts(notes: DataFrame, attachments: DataFrame) -> DataFrame:
    """Return `note_id`, `n_pages` and `page_class` (none, single or multi) for each note."""
    page_class = (
        F.when(F.col("n_pages") == 0, "none")
        .when(F.col("n_pages") == 1, "single")
        .otherwise("multi")
    )
    return with_page_count(notes.select("note_id"), attachments).withColumn(
        "page_class", page_class
    )


def number_pages(attachments: DataFrame) -> DataFrame:
    """Add `page_no`, a gapless 1-based row number within each note in page order, and `page_label`."""
    numbered = with_row_number(attachments, ["note_id"], page_order(), "page_no")
    return numbered.withColumn("page_label", F.concat(F.lit("Page "), "page_no"))


def fetch_pages(
    attachments: DataFrame, page_files: DataFrame, *content_exprs: Column | str
) -> DataFrame:
    """Add each row's `content` and a `file_status`: ok, or missing if its file is absent or empty.

    `content_exprs` replaces `content` with expressions over it, such as a checksum.
    They are evaluated before the join to avoid shuffling the photos.
    """
    available = page_files.filter(F.octet_length("content") > 0).select(
        "storage_path",
        F.lit("ok").alias("file_status"),
        *(content_exprs or ["content"]),
    )
    fetched = attachments.join(available, "storage_path", "left").fillna(
        "missing", "file_status"
    )
    return fetched.select(*attachments.columns, *available.columns[1:])


def with_page_index(attachments: DataFrame) -> DataFrame:
    """Add `page_index`, the capture position, which older tables store only in the file name."""
    return attachments.withColumn("page_index", page_index())


def name_agrees() -> Column:
    """Return whether the row's file name matches the name derived from its ids and `page_index`."""
    return file_name().eqNullSafe(page_file_name()).alias("name_agrees")
