import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from docketry.llm.page_archives import archive_pages, list_archived_pages
from docketry.llm.warc_records import encode_gzip_record, scan_records
from docketry.llm.warc_source import WarcDataSource, read_warc, write_warc
from tests.support import collect_multiset, frame, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int"
RANDOM_BYTES = random.Random(0).randbytes(20_000)
RECORDS = [
    ({"WARC-Type": "warcinfo"}, b""),
    ({"WARC-Type": "resource", "WARC-Target-URI": "http://a.example/"}, RANDOM_BYTES),
    (
        {"WARC-Type": "metadata", "WARC-Target-URI": "http://b.example/"},
        b"\r\n\r\nWARC/1.1\r\n" * 9000,
    ),
    ({"WARC-Type": "resource"}, b"last"),
]
GZIP_MEMBERS = [encode_gzip_record(headers, block, 3) for headers, block in RECORDS]
UNCOMPRESSED_WARC = gzip.decompress(b"".join(GZIP_MEMBERS))
LAYOUTS = {
    "sized members": b"".join(GZIP_MEMBERS),
    "other members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in GZIP_MEMBERS
    ),
    "one member": gzip.compress(UNCOMPRESSED_WARC),
    "plain": UNCOMPRESSED_WARC,
}


def read_blocks(data, record_types):
    records = scan_records(io.BufferedReader(io.BytesIO(data)))
    return [
        read_block()
        for headers, read_block in records
        if headers["warc-type"] in record_types
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_scan_can_skip_records_in_any_layout(layout):
    for record_types in ("warcinfo resource metadata", "resource", "metadata", ""):
        expected = [
            block for headers, block in RECORDS if headers["WARC-Type"] in record_types
        ]
        assert read_blocks(LAYOUTS[layout], record_types) == expected
        with pytest.raises(ValueError, match="cut short"):
            read_blocks(LAYOUTS[layout][:9000], record_types)


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    # Simulate a corrupt gzip member.
    corrupt_member = GZIP_MEMBERS[1][:9000] + bytes(len(GZIP_MEMBERS[1]) - 9000)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + GZIP_MEMBERS[3])
    filtered_df = read_warc(
        spark, tmp_path, "record_type = 'resource' AND target_uri IS NULL"
    )
    assert collect_rows(filtered_df, "payload") == [(b"last",)]


def test_dataframe_is_reusable_with_different_predicates(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    for records in (
        read_warc(spark, tmp_path),
        read_warc(spark, tmp_path, "content_length >= 0"),
    ):
        metadata, resources = (
            records.filter(f"record_type = '{record_type}'")
            for record_type in ("metadata", "resource")
        )
        assert (metadata.union(resources).count(), records.count()) == (3, 4)


def test_predicate_pushdown_follows_sql_null_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    source = WarcDataSource({"path": str(tmp_path)})
    uri_column = ("target_uri",)
    cases = [
        (datasource.Not(datasource.StringStartsWith(uri_column, "http://a")), [2]),
        (
            datasource.Not(datasource.EqualNullSafe(uri_column, "http://a.example/")),
            [0, 2, 3],
        ),
        (datasource.Not(datasource.In(uri_column, ("x", None))), []),
        (datasource.In(("record_type",), ("warcinfo", "metadata")), [0, 2]),
        (datasource.LessThan(("content_length",), 5), [0, 3]),
    ]
    payload_filter = datasource.IsNotNull(("payload",))
    for predicate, expected_indices in cases:
        reader = source.reader(StructType.fromDDL(source.schema()))
        assert reader.pushFilters([predicate, payload_filter]) == [payload_filter]
        batches = (
            batch
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        actual = [block for batch in batches for block in batch["payload"].to_pylist()]
        assert actual == [RECORDS[i][1] for i in expected_indices]


def test_writer_rolls_over_files_and_preserves_custom_headers(spark, tmp_path):
    records = spark.range(5, numPartitions=1).selectExpr(
        "'resource' AS record_type",
        "string(id) AS record_id",
        "'2025' AS date",
        "map('X-N', string(id)) AS headers",
    )
    write_warc(records, tmp_path, file_bytes=1)
    assert [path.suffixes for path in tmp_path.iterdir()] == [[".warc", ".gz"]] * 5
    assert collect_rows(
        read_warc(spark, tmp_path, "n > '3'", header_columns="n=X-N"), "record_id"
    ) == [("4",)]


@pytest.mark.parametrize(
    ("min_revisit_bytes", "originals"), [(0, {5: 3, 9: 3, 8: 7}), (1, {5: 3, 9: 3})]
)
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, min_revisit_bytes, originals
):
    pages = [
        (9, "http://a.example/é", "<p>é</p>"),
        (3, None, "<p>é</p>"),
        (5, "x\r\nWARC-Type: y", "<p>é</p>"),
    ]
    pages += [
        (7, "", None),
        (8, "u", ""),
        (-1, "u", "\r\n\r\nWARC/1.1\r\n"),
        (2, "u", "long " * 500_000),
    ]
    archive_pages(
        frame(spark, PAGES_SCHEMA, [*pages, pages[0], (None, "u", "x")]),
        tmp_path,
        min_revisit_bytes,
    )
    assert collect_multiset(list_archived_pages(spark, tmp_path)) == {
        (
            page_id,
            len(payload := (html or "").encode()),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if page_id in originals else "response",
            originals.get(page_id),
        ): 1
        for page_id, _, html in pages
    }
    assert (
        b"".join(
            gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
        ).count(b"<p>")
        == 1
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(frame(spark, PAGES_SCHEMA, []), tmp_path / "new")
    assert list_archived_pages(spark, tmp_path / "new").isEmpty()
