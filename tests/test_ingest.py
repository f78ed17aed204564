from datetime import date
from pathlib import Path

import pytest

from docketry.functions.photos import require_whole_jpeg
from docketry.jobs import ingest
from docketry.plans import ingest as plans
from docketry.plans.common import FORMS_SQL, SUBMITTED_PAGES_SQL
from docketry.sources.storage import open_filesystem
from docketry.sources.store import Store
from tests.support import (
    assert_equals_sql,
    at,
    collect_multiset,
    frame,
    make_jpeg,
    collect_rows,
)

TODAY = date(2026, 1, 1)
SUBMISSIONS = [
    ("a", "\t BL  1 ", "Acme\n", None, [make_jpeg(), b"junk", None]),
    ("a", "\t BL  1 ", "Acme\n", None, [make_jpeg(), b"junk", None]),
    ("same form", "BL  1", "Acme", date(2025, 1, 2), [make_jpeg()]),
    ("blank and empty", "BL 2", " ", None, []),
    ("no photos", "BL 3", "Acme", None, None),
]


def get_store_path(store):
    return Path(open_filesystem(store.root)[1])


def read_stored_pages(store):
    pages = store.attachments().join(store.notes(), "note_id")
    return sorted(
        (
            submission_id,
            page_index,
            (get_store_path(store) / path.lstrip("/")).read_bytes(),
        )
        for submission_id, page_index, path in collect_rows(
            pages, "submission_id", "page_index", "storage_path"
        )
    )


def assert_ingest_complete(store):
    assert read_stored_pages(store) == [
        ("a", 0, make_jpeg()),
        ("a", 1, b"junk"),
        ("a", 2, b""),
        ("same form", 0, make_jpeg()),
    ]
    assert store.notes().count() == 2
    assert len(list((get_store_path(store) / "pages").iterdir())) == 4
    assert sorted(collect_rows(store.receipts(), "submission_id", "status")) == [
        ("a", "ok"),
        ("blank and empty", "missing_fields"),
        ("no photos", "no_pages"),
        ("same form", "ok"),
    ]


def test_ingest_stores_accepted_submissions_and_is_idempotent(spark, store):
    ingest.ingest_submissions(
        frame(spark, "submissions", SUBMISSIONS), store, today=TODAY, now=at()
    )
    assert_ingest_complete(store)
    assert sorted(
        collect_rows(
            store.notes(), "note_number", "supplier_name", "received_on", "entered_at"
        )
    ) == [
        ("BL  1", "Acme", date(2025, 1, 2), at()),
        ("BL  1", "Acme", TODAY, at()),
    ]
    assert collect_multiset(store.attachments(), "check_warning") == {
        (None,): 2,
        ("no JPEG signature",): 2,
    }

    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in get_store_path(store).rglob("*")
            if path.name != "_writers"
        }

    original_mtimes = get_mtimes()
    ingest.ingest_submissions(frame(spark, "submissions", SUBMISSIONS), store)
    assert get_mtimes() == original_mtimes


def test_retry_recovers_from_failure_at_any_write(spark, store, monkeypatch):
    submissions_df = frame(spark, "submissions", SUBMISSIONS)

    def raise_storage_error(*args, **kwargs):
        raise OSError("storage went away")

    failure_points = [
        (ingest, "write_page_files", 0),
        (Store, "append_attachments", 0),
        (Store, "append_receipts", 4),
    ]
    for attempt, (target, attr_name, n_attachments) in enumerate(failure_points):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
            patch.setattr(target, attr_name, raise_storage_error)
            ingest.ingest_submissions(
                submissions_df, Store(spark, store.root), now=at(attempt)
            )
        assert (
            len(read_stored_pages(store))
            == store.attachments().count()
            == n_attachments
        )

    ingest.ingest_submissions(submissions_df, store)
    assert_ingest_complete(store)
    assert collect_multiset(store.notes(), "entered_at") == {(at(0),): 2}


def test_checker_error_is_recorded_as_warning(spark, store):
    def raise_connection_error(photo):
        raise ConnectionError("no route")

    ingest.ingest_submissions(
        frame(spark, "submissions", SUBMISSIONS), store, checker=raise_connection_error
    )
    assert_ingest_complete(store)
    assert collect_multiset(store.attachments(), "check_warning") == {("no route",): 4}


def test_incremental_capture_ingest_adds_only_new_saves(spark, store):
    events = [
        (1, 1, at(), "add", 1, b"cleared"),
        (1, 2, at(), "clear"),
        (1, 3, at(), "add", 2, b"first"),
        (1, 4, at(), "save", None, None, "BL 1", " "),
        (1, 5, at(), "add", 3, b"second"),
        (1, 6, at(), "save", None, None, "BL 1", "Acme"),
        (1, 7, at(), "save", None, None, "BL 1", "Acme"),
        (1, 8, at(), "add", 3, b"added twice"),
        (1, 9, at(), "add", 4, b"saved later"),
    ]
    ingest.ingest_captures(frame(spark, "capture_events", events), store)
    first_note_pages = [("capture:1:6", 0, b"first"), ("capture:1:6", 1, b"second")]
    assert read_stored_pages(store) == first_note_pages

    events.append((1, 10, at(), "save", None, None, "BL 2", "Acme"))
    ingest.ingest_captures(frame(spark, "capture_events", events), store)
    assert read_stored_pages(store) == [
        ("capture:1:10", 0, b"saved later"),
        *first_note_pages,
    ]


def test_ingest_report_matches_reference_sql_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report = plans.ingest_submissions(spark, data_dir)
    assert report.filter("(status = 'ok') = (entered_at IS NULL)").isEmpty()
    expected_sql = f"""
        FROM (SELECT submission_id, status FROM {FORMS_SQL})
        LEFT JOIN (SELECT submission_id, note_id, note_number, supplier_name, received_on, count(*) AS n_pages,
                          CAST(sum(octet_length(content)) AS BIGINT) AS n_bytes
                   FROM {SUBMITTED_PAGES_SQL} WHERE status = 'ok' GROUP BY ALL) USING (submission_id)"""
    assert_equals_sql(report.drop("entered_at"), expected_sql, data_dir)


def test_receipts_report_invalid_photos_for_accepted_and_rejected_submissions(
    spark, store
):
    # The corrupt photos are synthetic test data.
    submissions = [
        ("good", "1", "Acme", None, [make_jpeg()]),
        ("mixed", "2", "Acme", None, [make_jpeg()[:-1], make_jpeg(), None]),
    ]
    submissions += [("refused", " ", "Acme", None, [b"junk"])] * 2
    for batch in (submissions[1:], submissions):
        ingest.ingest_submissions(
            frame(spark, "submissions", batch), store, checker=require_whole_jpeg
        )
    assert sorted(
        collect_rows(
            store.receipts_with_warnings(),
            "submission_id",
            "status",
            "page_no",
            "warning",
        )
    ) == [
        ("good", "ok", 0, None),
        ("mixed", "ok", 1, "cut short"),
        ("mixed", "ok", 3, "empty"),
        ("refused", "missing_fields", 1, "not a JPEG"),
    ]
    assert (
        len(read_stored_pages(store))
        == len(list((get_store_path(store) / "pages").iterdir()))
        == 4
    )
