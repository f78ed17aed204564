"""Streaming ingestion into a store. The batch jobs are idempotent, so replaying a micro-batch has no effect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from docketry.jobs.corrections import merge_renames
from docketry.jobs.ingest import ingest_submissions
from docketry.operators.checks import Checker
from docketry.sources.storage import Location
from docketry.sources.store import Store
from docketry.streaming.batches import for_each_batch


def ingest_submission_stream(
    submissions: DataFrame,
    store: Store,
    folder: Location,
    *,
    today: date | None = None,
    checker: Checker | None = None,
) -> DataStreamWriter:
    """Ingest each submission once. Stored receipts identify duplicates, however late, so no streaming state is needed."""
    return for_each_batch(
        submissions,
        folder,
        lambda batch, _: ingest_submissions(batch, store, today=today, checker=checker),
    )


def merge_rename_stream(
    requests: DataFrame, store: Store, folder: Location
) -> DataStreamWriter:
    """Merge rename requests into the stored notes, applying the latest request regardless of arrival order."""
    return for_each_batch(
        requests,
        folder,
        lambda batch, batch_id: merge_renames(batch, store, f"stream {batch_id}"),
    )
