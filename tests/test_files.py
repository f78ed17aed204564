import hashlib
import os
import random
import zipfile
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from docketry.jobs import exports, maintenance
from docketry.plans.pages import check_pages_with_checker
from docketry.sources import archives, page_folder
from docketry.sources.csv_files import read_csv, write_csv
from docketry.sources.rows import estimate_file_task_count
from docketry.sources.storage import staging_area
from tests.support import (
    collect_multiset,
    connect_duckdb,
    frame,
    make_jpeg,
    collect_rows,
)
from tests.test_ingest import get_store_path

FILES = "storage_path string, content binary"
SPECIAL_CHAR_FILENAMES = [
    "a b (2).jpg",
    "a%20b.jpg",
    "a+b #?.jpg",
    "é[1]{a}*.jpg",
    "scan 10:42.jpg",
]


def test_page_files_round_trip_and_overwrite_existing_files(spark, tmp_path):
    root = tmp_path / "a root"
    contents = {name: name.encode() for name in SPECIAL_CHAR_FILENAMES}
    contents |= {"empty.jpg": b"", "x.gz": b"1", "X.JPG": b"2", "_a=b.jpg": b"3"}
    rows = [(f"/pages/{name}", content) for name, content in contents.items()]
    page_folder.write_page_files(
        frame(spark, FILES, [(path, b"9") for path, _ in rows]), root
    )
    page_folder.write_page_files(frame(spark, FILES, rows), root)

    assert [entry.name for entry in root.iterdir()] == ["pages"]
    assert {
        file.name: file.read_bytes() for file in (root / "pages").iterdir()
    } == contents
    files_df = page_folder.read_page_files(spark, root)
    assert collect_multiset(files_df, "storage_path", "content") == Counter(
        rows[: len(SPECIAL_CHAR_FILENAMES)]
    )
    assert collect_multiset(page_folder.list_page_files(spark, root)) == Counter(
        row[:1] for row in rows
    )

    unavailable = [
        ("/pages/gone.jpg", None),
        ("/pages", None),
        ("/../a root/pages/x.gz", None),
        (None, None),
    ]
    paths_df = frame(spark, FILES, rows + unavailable).drop("content")
    assert collect_multiset(page_folder.load_page_files(paths_df, root)) == Counter(
        rows + unavailable
    )


def test_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a path below the root"):
        page_folder.write_page_files(
            frame(spark, FILES, [("/pages/../../outside", b"x")]), tmp_path / "root"
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["root"]


def test_photo_check_preserves_sample_content(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    checked_df = check_pages_with_checker(spark, data_dir)
    expected_hashes = (
        connect_duckdb(data_dir)
        .sql("SELECT storage_path, sha256(content) FROM page_files")
        .fetchall()
    )
    assert collect_multiset(checked_df, "storage_path", "content_sha256") == Counter(
        expected_hashes
    )
    assert (
        0.9
        < checked_df.filter("check_ok AND width > 0").count() / len(expected_hashes)
        < 1
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "🚚",
        "null",
        "\x00",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(2000)),
    ]
    rows = [(i, text, rng.choice(texts[:9]), text) for i, text in enumerate(texts)]
    schema = "id int, a string, b string, c string"
    write_csv(frame(spark, schema, rows), tmp_path / "export")
    assert sorted(collect_rows(read_csv(spark, tmp_path / "export", schema))) == rows


def test_csv_export_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), tmp_path)


@pytest.mark.parametrize(
    ("part_bytes", "in_place"),
    [(archives.PART_BYTES, True), (100_000, True), (100_000, False)],
)
def test_dossiers_are_standard_zip_files(
    spark, tmp_path, monkeypatch, part_bytes, in_place
):
    monkeypatch.setattr(archives, "_can_write_in_place", lambda uri: in_place)
    supplier_dates = [
        ("../../a/b", date(2025, 1, 1)),
        ("../../a/b", None),
        ("../../A/B", None),
    ]
    supplier_dates += [("物" * 999, None), (None, None)]
    notes = [
        (f"n{i}", "1", *supplier_date) for i, supplier_date in enumerate(supplier_dates)
    ]
    pages = [
        (f"{note[0]}p{i}", note[0], f"/pages/x_{i}_y.jpg")
        for note in notes
        for i in range(4)
    ]
    photos = {i: bytes([i]) * 50_000 for i in (0, 2, 3)}
    files = [(f"/pages/x_{i}_y.jpg", None, photo) for i, photo in photos.items()]
    tables = (
        frame(spark, "notes", notes),
        frame(spark, "attachments", pages),
        frame(spark, "page_files", files),
    )
    skipped_df = exports.export_dossiers(*tables, tmp_path, part_bytes)
    assert sorted(collect_rows(skipped_df, "entry_name", "reason")) == [
        (f"{note[0]}/2.jpg", "not_found") for note in notes
    ]

    expected = {
        f"{note[0]}/{i + 1}.jpg": photo for note in notes for i, photo in photos.items()
    }
    zip_files = [zipfile.ZipFile(path) for path in tmp_path.glob("*.zip")]
    assert len(zip_files) == 5
    assert {
        name: archive.read(name) for archive in zip_files for name in archive.namelist()
    } == expected
    entries_df = exports.read_dossiers(spark, tmp_path)
    assert dict(collect_rows(entries_df, "entry_name", "content")) == expected
    assert (
        len(collect_multiset(entries_df, "archive"))
        == len(
            collect_multiset(entries_df, "archive", "supplier_name", "received_year")
        )
        == 5
    )


def test_note_checksum_concatenates_files_in_capture_order(spark, tmp_path):
    pages = [(f"/pages/{i}.jpg", bytes([i]), "n", i) for i in (10, 2, 1)]
    written_df = page_folder.write_page_files(
        frame(spark, f"{FILES}, note_id string, page_index int", pages), tmp_path
    )
    checksum = hashlib.sha256(bytes([1, 2, 10])).hexdigest()
    assert collect_rows(page_folder.checksum_notes(written_df, tmp_path)) == [
        ("n", 3, checksum)
    ]


def test_dossier_with_66000_pages_exports_to_single_archive(spark, tmp_path):
    pages = spark.range(66_000).selectExpr(
        "string(id) AS photo_id", "'n' AS note_id", "'/pages/a' AS storage_path"
    )
    files = frame(spark, "page_files", [("/pages/a", None, b"photo")])
    exports.export_dossiers(
        frame(spark, "notes", [("n", "1", "Acme")]), pages, files, tmp_path
    )
    (archive,) = map(zipfile.ZipFile, tmp_path.glob("*.zip"))
    assert sorted(archive.namelist()) == sorted(
        f"n/{page_no}.jpg" for page_no in range(1, 66_001)
    )
    assert archive.testzip() is None


@pytest.fixture
def troubled(spark, store):
    """Return a store with one note and four pages: valid, empty, missing and unreadable."""
    pages = [
        (name, "n", f"/pages/{name}")
        for name in ("a-good", "b-empty", "c-lost", "d-refused")
    ]
    files = frame(
        spark, FILES, [("/pages/a-good", make_jpeg()), ("/pages/b-empty", b"")]
    )
    notes = frame(spark, "notes", [("n", "1", "Acme")])
    maintenance.import_tables(store, notes, frame(spark, "attachments", pages), files)
    (get_store_path(store) / "pages/d-refused").symlink_to("d-refused")
    return store


def test_distinguishes_missing_file_from_read_failure(troubled):
    unavailable_df = maintenance.explain_unavailable_pages(
        troubled.attachments(), troubled.root
    )
    assert sorted(
        collect_rows(
            unavailable_df.selectExpr(
                "photo_id", "reason", "detail != '' AS said", "n_loaded"
            )
        )
    ) == [
        ("b-empty", "empty", None, 1),
        ("c-lost", "not_found", True, 1),
        ("d-refused", "read_failed", True, 1),
    ]


def test_export_reports_unreadable_pages(troubled, tmp_path, monkeypatch):
    def fake_missing_file_sizes(df, root):
        return page_folder.try_sizes(df, root).fillna(9, "n_bytes")

    monkeypatch.setattr(exports, "try_sizes", fake_missing_file_sizes)
    skipped_df = exports.export_store_dossiers(troubled, tmp_path / "out")
    expected_reasons = {
        "n/2.jpg": "empty",
        "n/3.jpg": "read_failed",
        "n/4.jpg": "read_failed",
    }
    assert dict(collect_rows(skipped_df, "entry_name", "reason")) == expected_reasons
    (archive,) = map(zipfile.ZipFile, tmp_path.glob("out/*.zip"))
    assert {name: archive.read(name) for name in archive.namelist()} == {
        "n/1.jpg": make_jpeg()
    }


def test_file_task_count_scales_in_multiples_of_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    task_counts = [
        estimate_file_task_count(spark.range(0), n_files * parallelism)
        for n_files in (0, 1_000, 40_000, 1_010_000)
    ]
    assert task_counts == [1, parallelism, parallelism, 21 * parallelism]


@pytest.mark.parametrize("has_links", [True, False])
def test_put_skips_existing_file_only_if_replace_is_false_and_size_matches(
    tmp_path, monkeypatch, has_links
):
    def raise_permission_error(*paths):
        raise PermissionError("no links on this file system")

    if not has_links:
        monkeypatch.setattr(os, "link", raise_permission_error)
    with staging_area(f"file:{tmp_path}") as staging:
        writer = staging.writer()
        for name in "abc":
            writer.put(f"/{name}", b"old", replace=False)
        writer.put("/a", b"new", replace=False)
        writer.put("/b", b"longer", replace=False)
        writer.put("/c", b"new")
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "a": b"old",
        "b": b"longer",
        "c": b"new",
    }
