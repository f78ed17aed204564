"""Jobs that correct supplier names on stored notes.

Each note stores the `seq` of the request that set its supplier name, so applying
requests is idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators import renames, suppliers
from docketry.sources.scratch import materialize
from docketry.sources.series import FolderVersion
from docketry.sources.store import Store

# Number of merge-on-read correction batches that triggers compaction into a new version of the notes table.
MAX_BACKLOG = 30


def rename_suppliers(requests: DataFrame, store: Store) -> None:
    """Publish a new version of the notes with the requests applied. The old version stays readable throughout."""
    with store.writing():
        store.replace_notes(renames.rename_suppliers(store.notes(), requests))


def stage_renames(requests: DataFrame, store: Store, batch_label: str) -> FolderVersion:
    """Stage the changes from a batch of rename requests without making them visible to readers."""
    effective_requests = renames.get_effective_requests(
        store.notes(), requests
    ).withColumn("batch", F.lit(batch_label))
    return store.corrections.stage(
        effective_requests.hint("rebalance"), store.last_correction_step() + 1
    )


def merge_renames(
    requests: DataFrame, store: Store, batch_label: str, max_backlog: int = MAX_BACKLOG
) -> None:
    """Merge a batch of rename requests into the stored notes, writing only the affected notes.

    The batch is published atomically. `batch_label` identifies its rows in `read_name_changes`.
    """
    with store.writing():
        staged = stage_renames(requests, store, batch_label)
        if store.corrections.read(staged).isEmpty():
            store.corrections.discard(lambda version: version == staged)
            return
        store.corrections.publish(staged)
        if store.correction_backlog() >= max_backlog:
            store.replace_notes(store.notes())


def read_name_changes(store: Store) -> DataFrame:
    """Return `batch`, `note_id`, `seq`, `old_name` and `new_name` for every change made by `merge_renames`."""
    return store.corrections.read_all().filter(
        ~F.col("new_name").eqNullSafe(F.col("old_name"))
    )


def merge_spellings(store: Store) -> DataFrame:
    """Publish a new version of the notes using each supplier's most frequent spelling, and return the changes."""
    with store.writing():
        notes = store.notes()
        changes = materialize(suppliers.get_spelling_changes(notes))
        notes_with_changes = notes.join(changes, "note_id", "left")
        store.replace_notes(
            notes_with_changes.withColumn(
                "supplier_name", F.coalesce("new_name", "supplier_name")
            )
        )
    return changes
