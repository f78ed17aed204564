"""Store import, repair and maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.paths import PAGE_FOLDER, file_name
from docketry.functions.times import utc_month
from docketry.operators import duplicates
from docketry.operators.audit import classify_orphan_files
from docketry.operators.pages import with_page_index
from docketry.sources.page_folder import (
    repartition_by_path,
    list_page_files,
    load_page_files,
    try_load_page_files,
    write_page_files,
)
from docketry.sources.scratch import (
    frees_scratch,
    materialize,
    materialize_and_count,
    scratch_scope,
)
from docketry.sources.storage import Location
from docketry.sources.store import Store
from docketry.sources.tables import repartition_small_scan

UNKNOWN_MONTH = "unknown"


def import_tables(
    store: Store,
    notes: DataFrame | None = None,
    attachments: DataFrame | None = None,
    page_files: DataFrame | None = None,
) -> None:
    """Import rows and files into the store, skipping existing ids and adding `page_index` to attachment rows."""
    with store.writing(), scratch_scope():
        if notes is not None:
            store.append_notes(notes)
        if page_files is not None:
            write_page_files(
                repartition_small_scan(page_files.select("storage_path", "content")),
                store.root,
            )
        if attachments is not None:
            store.append_attachments(with_page_index(attachments))


@frees_scratch
def recover_unlisted_files(files: DataFrame, store: Store) -> DataFrame:
    """Backfill attachment rows missing after interrupted saves, and return the outcome for each orphan file.

    `files` must have `storage_path` and `n_bytes` columns. Files and existing rows are not modified.
    """
    with store.writing():
        decisions = materialize(
            classify_orphan_files(store.notes(), store.attachments(), files)
        )
        recovered = decisions.filter(F.col("outcome") == "attached")
        if not recovered.isEmpty():
            store.append_attachments(recovered)
    return decisions


@frees_scratch
def explain_unavailable_pages(attachments: DataFrame, root: Location) -> DataFrame:
    """Return the attachment rows whose photo is missing, unreadable or empty.

    `reason` is not_found, read_failed or empty, `detail` is the error message, and `n_loaded` counts the rows of
    the same note that loaded successfully. Each file is read once, even if several rows reference it.
    """
    load_results = try_load_page_files(
        repartition_by_path(attachments.select("storage_path").distinct()), root
    )
    page_refs = attachments.select("photo_id", "note_id", "storage_path")
    page_statuses = materialize(
        page_refs.join(materialize(load_results.drop("content")), "storage_path")
    )
    loaded_counts = materialize(
        page_statuses.groupBy("note_id").agg(
            F.count_if(F.col("reason").isNull()).alias("n_loaded")
        )
    )
    unavailable = page_statuses.filter("reason IS NOT NULL").join(
        loaded_counts, "note_id"
    )
    return unavailable.select(*page_refs.columns, "reason", "detail", "n_loaded")


def compact_store(store: Store) -> None:
    """Compact notes and attachments into large files, partitioned by entry month and sorted by note.

    Attachments use their note's entry month. Rows are range-partitioned by month and id,
    so a large month is written by many tasks, and a lookup by id skips most
    files. Each table switches to its new version only after the write completes.
    """
    with store.writing():
        notes = store.notes().withColumn(
            "entry_month", F.coalesce(utc_month("entered_at"), F.lit(UNKNOWN_MONTH))
        )
        store.replace_notes(notes.orderBy("entry_month", "note_id"))

        note_months = store.notes().select("note_id", "entry_month")
        attachments = (
            store.attachments().drop("entry_month").join(note_months, "note_id", "left")
        )
        store.replace_attachments(
            attachments.fillna(UNKNOWN_MONTH, "entry_month").orderBy(
                "entry_month", "note_id", "photo_id"
            )
        )
        if store.has_receipts():
            store.replace_receipts(store.receipts().hint("rebalance"))


def merge_duplicate_notes(store: Store, page_files: DataFrame | None = None) -> None:
    """Merge each group in `duplicate_note_groups` into a canonical note, adding any pages that note is missing.

    Photos are compared using `page_files` if given, or the store's folder otherwise. Files are not modified.
    Merge decisions are written to `store.replacements()` first, so a retry after a failure applies the same ones.
    """
    with store.writing(), scratch_scope():
        notes = store.notes()
        attachments = store.attachments()
        if page_files is None:
            page_files = load_page_files(
                repartition_by_path(attachments.select("storage_path").distinct()),
                store.root,
            )
        digests = materialize(duplicates.compute_photo_digests(page_files))

        def get_pending_replacements() -> tuple[DataFrame, int]:
            return materialize_and_count(
                store.replacements().join(notes, "note_id", "left_semi")
            )

        replacements, n_replacements = get_pending_replacements()
        if not n_replacements:
            groups = duplicates.select_canonical_notes(notes, attachments, digests)
            store.append_replacements(groups.filter("note_id != kept_id"))
            replacements, n_replacements = get_pending_replacements()
        if n_replacements:
            store.replace_attachments(
                duplicates.reassign_pages(attachments, replacements, digests)
            )
            store.replace_notes(notes.join(replacements, "note_id", "left_anti"))


def relocate_page_folder(store: Store, new_folder: str = "/photos") -> None:
    """Copy all files from the flat page folder to `<new_folder>/<month>/`, then update the attachment paths.

    The month is the entry month of the earliest note referencing the file. The old folder is not modified, and rows
    with missing files keep their paths. Previously copied files are skipped, so the job is idempotent.
    """
    if not new_folder.startswith("/") or new_folder.endswith("/"):
        raise ValueError(
            f"the new folder must be given like /photos, not {new_folder!r}"
        )
    spark = store.spark
    old_path = F.concat(F.lit(f"{PAGE_FOLDER}/"), file_name()).alias("storage_path")
    with store.writing(), scratch_scope():
        attachments = store.attachments()
        dated_attachments = attachments.join(
            store.notes().select("note_id", "entered_at"), "note_id"
        )
        file_months = dated_attachments.groupBy("storage_path").agg(
            utc_month(F.min("entered_at")).alias("month")
        )
        copied = list_page_files(spark, store.root, new_folder, depth=1)
        pending = list_page_files(spark, store.root).join(
            copied.select(old_path), "storage_path", "left_anti"
        )
        files = load_page_files(
            repartition_by_path(pending.join(file_months, "storage_path", "left")),
            store.root,
        )
        new_path = F.concat_ws(
            "/",
            F.lit(new_folder),
            F.coalesce("month", F.lit(UNKNOWN_MONTH)),
            file_name(),
        )
        files_to_write = files.filter("content IS NOT NULL").select(
            new_path.alias("storage_path"), "content"
        )
        copied = copied.union(write_page_files(files_to_write, store.root))

        path_mapping = materialize(
            copied.groupBy(old_path).agg(F.min("storage_path").alias("new_path"))
        )
        if not attachments.join(path_mapping, "storage_path", "left_semi").isEmpty():
            with_new_paths = attachments.join(path_mapping, "storage_path", "left")
            store.replace_attachments(
                with_new_paths.withColumn(
                    "storage_path", F.coalesce("new_path", "storage_path")
                )
            )
