"""Validate submitted forms and transform them into notes and pages."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.paths import PAGE_FOLDER, page_file_name, stable_id
from docketry.functions.text import strip
from docketry.functions.times import utc_date

OK = "ok"
MISSING_FIELDS = "missing_fields"
NO_PAGES = "no_pages"


def has_required_fields() -> Column:
    """Check that the note number and supplier name are both non-blank."""
    return (strip("note_number") != "") & (strip("supplier_name") != "")


def _page_count() -> Column:
    return F.coalesce(F.array_size("pages"), F.lit(0)).cast("bigint")


def normalize_submissions(
    submissions: DataFrame, today: date | None = None
) -> DataFrame:
    """Trim number and supplier, preserving case and inner spaces, and default `received_on` to `today` (in UTC)."""
    default_date = F.lit(today) if today else utc_date(F.current_timestamp())
    return submissions.withColumns(
        {
            "note_number": strip("note_number"),
            "supplier_name": strip("supplier_name"),
            "received_on": F.coalesce("received_on", default_date),
        }
    )


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Add `n_pages` and `status`, which is the first failed check (missing_fields, then no_pages) or ok."""
    status = (
        F.when(~has_required_fields(), MISSING_FIELDS)
        .when(_page_count() == 0, NO_PAGES)
        .otherwise(OK)
    )
    return submissions.withColumns({"n_pages": _page_count(), "status": status})


def prepare_submissions(submissions: DataFrame, today: date | None = None) -> DataFrame:
    """Validate, normalize and deduplicate to one form per `submission_id`; `n_copies` counts its input rows.

    Rows that share an id must be exact duplicates. Photos are dropped before deduplication.
    """
    forms = normalize_submissions(validate_submissions(submissions), today).drop(
        "pages"
    )
    return forms.groupBy(*forms.columns).agg(F.count("*").alias("n_copies"))


def filter_accepted(forms: DataFrame) -> DataFrame:
    """Return the forms that passed validation and can be stored."""
    return forms.filter(F.col("status") == OK)


def with_note_id(df: DataFrame) -> DataFrame:
    """Add a deterministic `note_id` derived from `submission_id`."""
    return df.withColumn("note_id", stable_id("note", "submission_id"))


def with_note_metadata(forms: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add `note_id` and the `entered_at` timestamp to each form."""
    return with_note_id(forms).withColumn(
        "entered_at", F.lit(now) if now else F.current_timestamp()
    )


def explode_pages(submissions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a row per photo, including nulls: `submission_id`, `extra_columns`, 0-based `page_index` and `content`."""
    return submissions.select(
        "submission_id",
        *extra_columns,
        F.posexplode("pages").alias("page_index", "content"),
    )


def assign_page_paths(pages: DataFrame, folder: str = PAGE_FOLDER) -> DataFrame:
    """Add `note_id`, `photo_id` and `storage_path`, derived deterministically from `submission_id` and `page_index`."""
    return (
        with_note_id(pages)
        .withColumn("photo_id", stable_id("photo", "note_id", "page_index"))
        .withColumn(
            "storage_path", F.concat(F.lit(folder.rstrip("/") + "/"), page_file_name())
        )
    )
