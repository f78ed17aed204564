"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from docketry import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "array<binary>": pa.list_(pa.binary()),
}

START_TIME = datetime(2025, 3, 3, 8, tzinfo=timezone.utc)


def at(minutes=0.0):
    return START_TIME + timedelta(minutes=minutes)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. `schema` is a table name or DDL string; short rows are padded with nulls."""
    fields = [
        column.split() for column in schemas.TABLES.get(schema, schema).split(",")
    ]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df, *columns):
    """Collect rows as tuples, preserving order. Timestamps are returned as timezone-aware UTC datetimes."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_multiset(df, *columns):
    return Counter(collect_rows(df, *columns))


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in schemas.TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def assert_equals_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]

    def normalize_rows(table):
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in _to_tuples(table)
        )

    assert normalize_rows(actual) == normalize_rows(expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def make_jpeg_segment(marker, payload):
    return bytes([0xFF, marker]) + (len(payload) + 2).to_bytes(2, "big") + payload


def make_jpeg(width=48, height=64, coded=b"\x12\x34", before=b""):
    """Build synthetic bytes with a JPEG structure but no real image data."""
    frame_header = make_jpeg_segment(
        0xC0,
        b"\x08"
        + height.to_bytes(2, "big")
        + width.to_bytes(2, "big")
        + b"\x01\x01\x11\x00",
    )
    return (
        b"\xff\xd8"
        + before
        + frame_header
        + make_jpeg_segment(0xDA, b"\x01\x01\x00\x00\x3f\x00")
        + coded
        + b"\xff\xd9"
    )
