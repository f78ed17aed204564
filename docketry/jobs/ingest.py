"""Jobs that ingest notes from submissions or from the click log.

There is no transaction across tables and files. Instead, writes run in a fixed order
(notes, page files, attachment rows, warnings, receipts), IDs are derived deterministically
from `submission_id`, and each write skips existing data. An attachment row is therefore
never written before its note or file, and a rerun idempotently completes the same notes.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from docketry.operators import captures, submissions
from docketry.operators.checks import Checker, check_pages
from docketry.sources.origins import ORIGIN, fetch, with_origin
from docketry.sources.page_folder import write_page_files
from docketry.sources.scratch import materialize_and_count, scratch_scope
from docketry.sources.store import Store
from docketry.sources.tables import repartition_small_scan

logger = logging.getLogger(__name__)


class IngestStep(Enum):
    """A write step after which ingestion can stop early and be resumed by a later run."""

    NOTES = "notes"
    FILES = "files"


def ingest_submissions(
    rows: DataFrame,
    store: Store,
    *,
    today: date | None = None,
    now: datetime | None = None,
    checker: Checker | None = None,
    stop_after: IngestStep | None = None,
) -> None:
    """Validate submissions, store the accepted ones and record each status in `store.receipts()`.

    `today` is the date for undated forms and `now` is the entry timestamp; they default
    to the current date and time. All photos are checked, including those of rejected forms.
    Failing the `checker` does not prevent a photo from being stored; the warning is recorded
    on its attachment row and in `store.receipts_with_warnings()`.
    """
    with store.writing(), scratch_scope():
        forms, n_forms = materialize_and_count(
            submissions.prepare_submissions(rows, today)
        )
        forms, n_pending = _filter_pending_submissions(forms, n_forms, store)
        if not n_pending:
            return
        if n_pending == n_forms:
            rows = repartition_small_scan(rows)
        else:
            # Fetch the photos after joining with the pending forms to avoid shuffling them.
            pending = with_origin(rows, "pages").join(
                forms, "submission_id", "left_semi"
            )
            rows = fetch(pending, rows.schema["pages"], n_pending)
        pages = submissions.explode_pages(
            submissions.validate_submissions(rows), "status"
        )
        _write_submissions(forms, pages, store, now, checker, stop_after)


def ingest_captures(
    events: DataFrame,
    store: Store,
    *,
    today: date | None = None,
    now: datetime | None = None,
    checker: Checker | None = None,
) -> None:
    """Replay a click log and store each accepted save event as a note with its draft's pages."""
    with scratch_scope():
        saved_pages = captures.assemble_drafts(
            with_origin(events, "content"), carry=ORIGIN
        )
        store_saved_pages(saved_pages, store, today=today, now=now, checker=checker)


def store_saved_pages(
    saved_pages: DataFrame,
    store: Store,
    *,
    today: date | None = None,
    now: datetime | None = None,
    checker: Checker | None = None,
) -> None:
    """Store the output of `captures.saved_pages`, which must include each photo's `ORIGIN` columns.

    Writer tasks read the photos directly from their source locations to avoid shuffling them.
    """
    with store.writing(), scratch_scope():
        pages = saved_pages.select(
            captures.save_submission_id(), F.lit(submissions.OK).alias("status"), "*"
        )
        pages, n_pending = _filter_pending_submissions(
            *materialize_and_count(pages), store
        )
        if n_pending:
            forms = submissions.normalize_submissions(
                pages.filter("page_index = 0"), today
            )
            page_origins = pages.select(
                "submission_id", "status", "page_index", *ORIGIN
            )
            _write_submissions(
                forms,
                fetch(page_origins, StructField("content", BinaryType()), n_pending),
                store,
                now,
                checker,
            )


def _filter_pending_submissions(
    rows: DataFrame, n_rows: int, store: Store
) -> tuple[DataFrame, int]:
    """Return the rows whose submission has no receipt yet, along with their count."""
    if n_rows and store.has_receipts():
        # Semi-join the receipts first so that a small batch scans them without a shuffle.
        processed_ids = (
            store.receipts()
            .select("submission_id")
            .join(rows, "submission_id", "left_semi")
        )
        rows, n_rows = materialize_and_count(
            rows.join(processed_ids, "submission_id", "left_anti")
        )
    if not n_rows:
        logger.info("nothing new for %s", store.root)
    return rows, n_rows


def _write_submissions(
    forms: DataFrame,
    pages: DataFrame,
    store: Store,
    now: datetime | None,
    checker: Checker | None,
    stop_after: IngestStep | None = None,
) -> None:
    """Write `forms` (one validated row per submission) and `pages` (photos with `status`; may contain duplicates)."""
    is_accepted = F.col("status") == submissions.OK
    notes = submissions.with_note_metadata(forms, now)
    store.append_notes(submissions.filter_accepted(notes))
    if stop_after is IngestStep.NOTES:
        return

    page_key_columns = [
        "submission_id",
        "photo_id",
        "note_id",
        "storage_path",
        "page_index",
    ]
    pages_with_paths = submissions.assign_page_paths(pages).withColumn(
        "storage_path", F.when(is_accepted, F.col("storage_path"))
    )
    write_results = write_page_files(
        check_pages(pages_with_paths.select(*page_key_columns, "content"), checker),
        store.root,
        replace=False,
    )
    if stop_after is IngestStep.FILES:
        return

    checked_pages = write_results.groupBy(*page_key_columns).agg(
        F.max("check_warning").alias("check_warning")
    )
    store.append_attachments(checked_pages.filter("storage_path IS NOT NULL"))
    failures_by_page = write_results.filter("NOT check_ok").groupBy(
        "submission_id", (F.col("page_index") + 1).alias("page_no")
    )
    store.append_warnings(failures_by_page.agg(F.max("check_warning").alias("warning")))
    store.append_receipts(
        notes.withColumn("note_id", F.when(is_accepted, F.col("note_id")))
    )
