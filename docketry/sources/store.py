"""Storage layer: plain Parquet tables and a photo directory under a single root.

    notes/        one directory per table version
    attachments/  one directory per table version
    pages/        one file per photo
    receipts/     ingestion outcome of each submission
    warnings/     photos that failed validation, per submission
    corrections/  one directory per batch of supplier corrections
    replacements/ mapping from each merged note to the note that replaced it

Supports concurrent readers and a single writer; `Store.writing` serializes write jobs.
Old versions are retained.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry import schemas
from docketry.sources.claims import ConcurrentWriteError, sole_writer
from docketry.sources.series import FolderSeries, VersionedTable
from docketry.sources.storage import Location, qualify_uri

# The `entry_month` partition that holds new rows until the store is compacted.
UNSORTED_PARTITION = "unsorted"


class Store:
    """Reads and writes the tables under `root`. A missing root is treated as an empty store.

    If another job holds the write lock, a writer waits up to `patience`, then raises `ConcurrentWriteError`.
    """

    def __init__(
        self, spark: SparkSession, root: Location, patience: timedelta = timedelta(0)
    ):
        self.spark = spark
        self._patience = patience
        self.root = qualify_uri(spark, root)
        self.corrections = FolderSeries(
            spark, f"{self.root}/corrections", schemas.CORRECTIONS
        )
        self._notes = VersionedTable(
            spark, f"{self.root}/notes", schemas.STORED_NOTES, "entry_month"
        )
        self._attachments = VersionedTable(
            spark, f"{self.root}/attachments", schemas.STORED_ATTACHMENTS, "entry_month"
        )
        self._receipts = VersionedTable(
            spark, f"{self.root}/receipts", schemas.RECEIPTS
        )
        self._warnings = VersionedTable(
            spark, f"{self.root}/warnings", schemas.WARNINGS
        )
        self._replacements = VersionedTable(
            spark, f"{self.root}/replacements", schemas.REPLACEMENTS
        )

    def writing(self) -> AbstractContextManager[None]:
        """Return the exclusive write lock. Hold it for the entire read-modify-write cycle."""
        return sole_writer(self.root, self._patience)

    def notes(self) -> DataFrame:
        """Return the notes with all published corrections applied.

        A version's step is the last correction batch it includes.
        Later batches are merged on read, so a batch never rewrites the table.
        """
        version = self._notes.latest()
        notes = self._notes.read(version)
        pending_batches = (
            self.corrections.published(lambda step: step > version.step)
            if version
            else []
        )
        if not pending_batches:
            return notes
        latest_corrections = (
            self.corrections.read(*pending_batches)
            .groupBy("note_id")
            .agg(
                F.max("seq").alias("seq"), F.max_by("new_name", "seq").alias("new_name")
            )
        )
        corrected_columns = {
            "supplier_name": F.coalesce("new_name", "supplier_name"),
            "last_seq": F.coalesce("seq", "last_seq"),
        }
        return (
            notes.join(latest_corrections, "note_id", "left")
            .withColumns(corrected_columns)
            .select(notes.columns)
        )

    def attachments(self) -> DataFrame:
        """Return one row per stored page."""
        return self._attachments.read_latest()

    def receipts(self) -> DataFrame:
        """Return one row per rejected or fully ingested submission."""
        return self._receipts.read_latest()

    def receipts_with_warnings(self) -> DataFrame:
        """Left join receipts to warnings: one row per failed photo, or one row with `page_no` 0 if none failed."""
        return (
            self.receipts()
            .join(self._warnings.read_latest(), "submission_id", "left")
            .fillna(0, "page_no")
        )

    def replacements(self) -> DataFrame:
        """Return the mapping from each merged note (`note_id`) to the note it was merged into (`kept_id`)."""
        return self._replacements.read_latest()

    def has_receipts(self) -> bool:
        """Return whether any ingestion into this store has completed."""
        return self._receipts.latest() is not None

    def append_notes(self, notes: DataFrame) -> None:
        """Append notes whose `note_id` is not already stored."""
        _insert_if_absent(self._notes, _with_unsorted_partition(notes), "note_id")

    def append_attachments(self, attachments: DataFrame) -> None:
        """Append attachments whose `photo_id` is not already stored."""
        _insert_if_absent(
            self._attachments, _with_unsorted_partition(attachments), "photo_id"
        )

    def append_receipts(self, receipts: DataFrame) -> None:
        """Append receipts. The caller must exclude submissions that already have one."""
        self._receipts.append(receipts)

    def append_warnings(self, warnings: DataFrame) -> None:
        """Append warnings that are not already stored."""
        _insert_if_absent(self._warnings, warnings, "submission_id", "page_no")

    def append_replacements(self, replacements: DataFrame) -> None:
        """Append replacements for notes that do not already have one."""
        _insert_if_absent(self._replacements, replacements, "note_id")

    def replace_notes(self, notes: DataFrame) -> None:
        """Publish a new version of the notes table, superseding the previous version and all existing corrections."""
        _require_current_version(self._notes, notes)
        self._notes.write(_ensure_entry_month(notes), self.last_correction_step())

    def replace_attachments(self, attachments: DataFrame) -> None:
        """Publish a new version of the attachments table."""
        _require_current_version(self._attachments, attachments)
        self._attachments.write(_ensure_entry_month(attachments), 0)

    def replace_receipts(self, receipts: DataFrame) -> None:
        """Publish a new version of the receipts table."""
        self._receipts.write(receipts, 0)

    def last_correction_step(self) -> int:
        """Return the 1-based number of the latest correction batch, or 0 if there are none."""
        latest = self.corrections.latest()
        return latest.step if latest else 0

    def correction_backlog(self) -> int:
        """Return the number of correction batches that must be merged on read."""
        version = self._notes.latest()
        return self.last_correction_step() - (version.step if version else 0)


def _with_unsorted_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("entry_month", F.lit(UNSORTED_PARTITION))


def _ensure_entry_month(df: DataFrame) -> DataFrame:
    return df if "entry_month" in df.columns else _with_unsorted_partition(df)


def _require_current_version(table: VersionedTable, updated_df: DataFrame) -> None:
    if table.has_changed_since(updated_df):
        raise ConcurrentWriteError(
            "the table has changed since it was read, so replacing it would lose rows; read it again"
        )


def _insert_if_absent(table: VersionedTable, df: DataFrame, *key_columns: str) -> None:
    # Filter the stored keys with a semi join first, so a small batch scans the table without shuffling it.
    existing_keys = (
        table.read_latest()
        .select(*key_columns)
        .join(df.select(*key_columns), list(key_columns), "left_semi")
    )
    table.append(df.join(existing_keys, list(key_columns), "left_anti"))
