import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from docketry.jobs import corrections, ingest, maintenance
from docketry.sources.claims import ConcurrentWriteError
from docketry.sources.scratch import materialize, scratch_scope
from docketry.sources.series import FolderSeries
from docketry.sources.storage import open_filesystem
from docketry.sources.store import Store
from docketry.sources.tables import read_table
from tests.support import at, collect_multiset, frame, collect_rows, write_parquet
from tests.test_ingest import SUBMISSIONS, assert_ingest_complete, get_store_path

NOTES = [
    ("n1", "1", "Acme", None, at()),
    ("n2", "2", "Acme", None, at()),
    ("n3", "3", None, None, None),
]


def names(store):
    return {
        note_id: rest
        for note_id, *rest in collect_rows(
            store.notes(), "note_id", "supplier_name", "last_seq"
        )
    }


@pytest.fixture
def filled(spark, store):
    store.append_notes(frame(spark, "notes", NOTES))
    return store


def test_new_store_is_empty(store):
    assert (
        store.notes().isEmpty()
        and store.attachments().isEmpty()
        and store.receipts().isEmpty()
    )


def test_failed_rewrite_leaves_existing_notes_readable(spark, filled):
    before = names(filled)
    with pytest.raises(Exception, match="disk full"):
        filled.replace_notes(
            filled.notes().withColumn(
                "supplier_name", F.raise_error("disk full").cast("string")
            )
        )
    assert names(filled) == before

    corrections.rename_suppliers(frame(spark, "renames", [(1, "n1", " Bolt ")]), filled)
    assert names(filled) == {**before, "n1": ["Bolt", 1]}


def test_append_ignores_uncommitted_output_of_killed_job(spark, filled):
    # Simulate the output of a finished task whose job never committed.
    new_note = ("n4", "4", "Dyne")
    output_dir = Path(
        open_filesystem(unquote(filled.notes().inputFiles()[0]))[1]
    ).parents[1]
    write_parquet(
        output_dir / "_temporary/0/task_1_m_000000/entry_month=unsorted/part.parquet",
        "notes",
        [new_note],
    )

    filled.append_notes(frame(spark, "notes", [new_note]))
    assert sorted(collect_rows(filled.notes(), "note_id")) == [
        ("n1",),
        ("n2",),
        ("n3",),
        ("n4",),
    ]


@pytest.mark.parametrize("max_backlog", [2, 30])
def test_merge_renames_handles_interrupted_replayed_and_late_batches(
    spark, filled, max_backlog
):
    def merge_batch(batch_label, *requests):
        corrections.merge_renames(
            frame(spark, "renames", requests), filled, batch_label, max_backlog
        )

    corrections.stage_renames(
        frame(spark, "renames", [(5, "n1", "Bolt")]), filled, "first"
    )
    assert names(filled)["n1"] == ["Acme", None]

    merge_batch("first", (5, "n1", "Bolt"))
    merge_batch("second", (9, "n2", "Acme"), (10, "n2", " "), (11, "unknown", "Bolt"))
    merge_batch("first", (5, "n1", "Bolt"))
    merge_batch("late", (4, "n1", "Cog"), (8, "n2", "Cog"), (1, "n3", "Cog"))
    filled.append_notes(frame(spark, "notes", [*NOTES, ("n4", "4", "Dyne")]))

    assert names(filled) == {
        "n1": ["Bolt", 5],
        "n2": ["Acme", 9],
        "n3": ["Cog", 1],
        "n4": ["Dyne", None],
    }
    assert sorted(collect_rows(corrections.read_name_changes(filled))) == [
        ("first", "n1", 5, "Acme", "Bolt"),
        ("late", "n3", 1, None, "Cog"),
    ]
    assert filled.correction_backlog() == 3 % max_backlog


def test_recovery_attaches_each_file_once(spark, store, awkward_dir):
    notes, attachments = (
        read_table(spark, awkward_dir, table) for table in ("notes", "attachments")
    )
    files = read_table(spark, awkward_dir, "page_files").withColumn(
        "n_bytes", F.length("content")
    )
    maintenance.import_tables(store, notes, attachments)

    attached = maintenance.recover_unlisted_files(files, store).filter(
        "outcome = 'attached'"
    )
    expected = collect_multiset(attachments) + collect_multiset(
        attached, *attachments.columns
    )
    assert not attached.isEmpty()
    assert (
        maintenance.recover_unlisted_files(files, store)
        .filter("outcome = 'attached'")
        .isEmpty()
    )
    assert collect_multiset(store.attachments(), *attachments.columns) == expected


def test_compaction_preserves_rows_and_merges_files_by_month(spark, store, awkward_dir):
    notes, attachments = (
        read_table(spark, awkward_dir, table) for table in ("notes", "attachments")
    )
    maintenance.import_tables(store, notes.repartition(30), attachments.repartition(30))
    pre_compaction_notes = store.notes()
    month_by_note = {
        note_id: f"{entered_at:%Y-%m}"
        for note_id, entered_at in collect_rows(notes, "note_id", "entered_at")
        if entered_at
    }

    for _ in range(2):
        maintenance.compact_store(store)
        for stored, original in (
            (store.notes(), notes),
            (store.attachments(), attachments),
        ):
            assert collect_multiset(stored, *original.columns) == collect_multiset(
                original
            )
            assert len(stored.inputFiles()) <= len(set(month_by_note.values())) + 1
            for note_id, month in collect_rows(stored, "note_id", "entry_month"):
                assert month == month_by_note.get(note_id, "unknown")
    assert collect_multiset(pre_compaction_notes, *notes.columns) == collect_multiset(
        notes
    )


def test_folder_series_only_deletes_folders_it_wrote(spark, tmp_path):
    FolderSeries(spark, tmp_path, "id bigint").write(spark.range(1), 0)
    series = FolderSeries(spark, tmp_path, "id bigint")
    for step in (1, 2, 3, 3):
        series.write_once(spark.range(step + 1), step)
    series.discard_superseded()
    assert [folder.step for folder in series.published()] == [0, 2, 3]
    assert series.read_latest().count() == 4


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(outer_df)
        assert len(set(checkpoint_dir.iterdir()) - before) == 1
    assert set(checkpoint_dir.iterdir()) == before
    assert outer_df.count() == 3


def test_rejects_ingest_between_rename_read_and_publish(spark, filled, monkeypatch):
    original_replace_notes = Store.replace_notes

    def ingest_then_publish(store, notes):
        with pytest.raises(ConcurrentWriteError, match="another job is writing"):
            ingest.ingest_submissions(frame(spark, "submissions", SUBMISSIONS), store)
        original_replace_notes(store, notes)

    monkeypatch.setattr(Store, "replace_notes", ingest_then_publish)
    corrections.rename_suppliers(frame(spark, "renames", [(1, "n1", "Bolt")]), filled)
    assert names(filled)["n1"] == ["Bolt", 1] and not filled.has_receipts()


def test_rejects_rewrite_from_stale_read(spark, filled):
    stale_notes = filled.notes()
    filled.append_notes(frame(spark, "notes", [("n4", "4", "Dyne")]))
    with pytest.raises(ConcurrentWriteError, match="changed since"):
        filled.replace_notes(stale_notes)
    assert "n4" in names(filled)


def test_writer_waits_for_active_lock_and_ignores_stale_lock(spark, store):
    store_with_timeout = Store(spark, store.root, patience=timedelta(minutes=1))
    with ThreadPoolExecutor(1) as pool, store.writing():
        stale_lock = get_store_path(store) / "_writers/abandoned"
        stale_lock.touch()
        os.utime(stale_lock, (1, 1))
        ingest_future = pool.submit(
            ingest.ingest_submissions,
            frame(spark, "submissions", SUBMISSIONS),
            store_with_timeout,
        )
        assert store.notes().isEmpty()
    ingest_future.result()
    assert_ingest_complete(store)


def test_duplicate_merge_completes_on_retry_after_partial_failure(
    spark, store, monkeypatch
):
    photos = {
        "k1": b"A",
        "k2": b"B",
        "k3": b"C",
        "k4": b"C",
        "k5": b"D",
        "r1": b"A",
        "r2": b"E",
        "r3": b"E",
        "r4": b"",
    }
    maintenance.import_tables(
        store,
        frame(
            spark,
            "notes",
            [("k", "1", "Acme"), ("r", "2", "Acme"), ("other", "3", "Acme")],
        ),
        frame(
            spark,
            "attachments",
            [(photo_id, photo_id[0], f"/pages/{photo_id}") for photo_id in photos],
        ),
        frame(
            spark,
            "page_files",
            [
                (f"/pages/{photo_id}", None, content)
                for photo_id, content in photos.items()
            ],
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Store, "replace_notes")
        maintenance.merge_duplicate_notes(store)
    maintenance.merge_duplicate_notes(store)
    assert sorted(names(store)) == ["k", "other"] and collect_rows(
        store.replacements()
    ) == [("r", "k")]
    assert dict(
        collect_rows(store.attachments(), "photo_id", "note_id")
    ) == dict.fromkeys(photos.keys() - {"r1", "r3"}, "k")


def test_relocate_page_folder_is_idempotent(spark, filled):
    attachments = [
        ("p1", "n1", "/pages/a b"),
        ("p2", "nobody", "/pages/a b"),
        ("p3", "n1", "/pages/gone"),
    ]
    files = frame(
        spark,
        "page_files",
        [("/pages/a b", None, b"x"), ("/pages/.unlisted", None, b"")],
    )
    maintenance.import_tables(
        filled, attachments=frame(spark, "attachments", attachments), page_files=files
    )
    root, snapshots = get_store_path(filled), []
    for _ in range(2):
        maintenance.relocate_page_folder(filled)
        files = filter(Path.is_file, root.rglob("*"))
        snapshots.append(
            {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}
        )
    assert snapshots[0] == snapshots[1]
    copied_paths = {path for path in snapshots[0] if path.startswith("photos")}
    assert copied_paths == {"photos/2025-03/a b", "photos/unknown/.unlisted"}
    assert collect_multiset(filled.attachments(), "storage_path") == {
        ("/photos/2025-03/a b",): 2,
        ("/pages/gone",): 1,
    }
