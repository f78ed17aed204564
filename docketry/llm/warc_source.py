"""The `warc` data source, which reads and writes directories of web archives.

Each row is one record: common headers as columns, all headers in the `headers` map keyed by lowercase name, and the
content block as `payload`. For HTTP messages, `http_head` holds the start line and headers, and `payload` the raw body.
Predicates on header columns are pushed down and evaluated before a block is read or decompressed.

Prefer `read_warc` to `spark.read.format("warc")`. Spark 4.1 caches the predicates last pushed down to a Python data
source on the loaded DataFrame, and also applies them to every other query on that DataFrame.

Options:
    header_columns   additional column-to-header mappings, such as `page_id=Page-Id,ip=WARC-IP-Address`
    payloads         `false` omits `http_head` and `payload`, so no content blocks are read
    partition_bytes  small files are packed into partitions up to this size; files are never split
    file_bytes       a write task rolls over to a new file after reaching this size
    level            the gzip compression level for writes
"""

from __future__ import annotations

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.llm.batches import Batches
from docketry.llm.warc_records import BLANK_LINE, encode_gzip_record, scan_records
from docketry.sources.storage import Location, open_filesystem, qualify_uri

_HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
_MANDATORY_COLUMNS = ("record_type", "record_id", "date")
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_MIN_PARTITIONS = 64
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 * 2**20


def read_warc(
    spark: SparkSession,
    location: Location,
    where: Column | str = "true",
    **options: Any,
) -> DataFrame:
    """Read the records matching `where` from one archive or all `.warc` and `.warc.gz` files under a directory.

    `where` is pushed down but later predicates are not, so the result is safe to reuse across queries.
    """
    records = (
        _register_data_source(spark)
        .read.format("warc")
        .options(**options)
        .load(qualify_uri(spark, location))
    )
    # Pushdown barrier: the optimizer does not move predicates past a filter it considers non-deterministic.
    return records.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, output_dir: Location, **options: Any) -> None:
    """Append records to a directory as `.warc.gz` files. Only `record_type`, `record_id` and `date` are required."""
    spark = _register_data_source(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(
        qualify_uri(spark, output_dir)
    )


def _register_data_source(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcDataSource)
    return spark


class WarcDataSource(datasource.DataSource):
    """Spark data source for WARC files. See the module docstring for the schema and options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [f"`{column}` string" for column in self._header_columns()]
        columns += ["content_length long", "headers map<string, string>", "file string"]
        has_payloads = self.options.get("payloads", "true").lower() != "false"
        return ", ".join(
            columns + ["http_head string", "payload binary"] * has_payloads
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self._uri(),
            schema,
            self._header_columns(),
            int(self.options.get("partition_bytes", 2**27)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; use the mode append"
            )
        file_bytes = int(self.options.get("file_bytes", 2**28))
        level = int(self.options.get("level", 3))
        return WarcWriter(self._uri(), self._header_columns(), file_bytes, level)

    def _uri(self) -> str:
        path = self.options["path"]
        return f"file:{path}" if os.path.isabs(path) else path

    def _header_columns(self) -> dict[str, str]:
        pairs = filter(None, self.options.get("header_columns", "").split(","))
        return _HEADER_COLUMNS | dict(map(str.strip, pair.split("=")) for pair in pairs)


@dataclass
class _FilePartition(datasource.InputPartition, datasource.WriterCommitMessage):
    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Reads whole files, evaluating pushed-down filters on record headers only."""

    def __init__(
        self,
        uri: str,
        schema: StructType,
        header_columns: dict[str, str],
        partition_bytes: int,
    ):
        self._uri = uri
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._header_columns = {
            column: header.lower() for column, header in header_columns.items()
        }
        self._tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        predicates = [self._as_test(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def _as_test(
        self, condition: datasource.Filter
    ) -> Callable[[dict], bool | None] | None:
        """Convert a filter to a predicate on header columns with SQL null semantics. Return None if unsupported."""
        if isinstance(condition, datasource.Not):
            child_predicate = self._as_test(condition.child)
            return child_predicate and (
                lambda row: (
                    None if (result := child_predicate(row)) is None else not result
                )
            )
        column = ".".join(getattr(condition, "attribute", ()))
        if column not in (*self._header_columns, "content_length"):
            return None
        if isinstance(condition, datasource.IsNotNull):
            return lambda row: row[column] is not None
        value = getattr(condition, "value", None)
        if isinstance(condition, (datasource.IsNull, datasource.EqualNullSafe)):
            return lambda row: row[column] == value
        compare = _COMPARISONS.get(type(condition))
        return compare and (
            lambda row: None if row[column] is None else compare(row[column], value)
        )

    def partitions(self) -> list[_FilePartition]:
        files = sorted(self._list_files(), key=lambda file: (-file.size, file.path))
        target_size = min(
            self._partition_bytes, sum(file.size for file in files) / _MIN_PARTITIONS
        )
        partitions, size = [_FilePartition([])], 0
        for file in files:
            if size and size + file.size > target_size:
                partitions.append(_FilePartition([]))
                size = 0
            partitions[-1].paths.append(file.path)
            size += file.size
        return partitions

    def _list_files(self) -> list[fs.FileInfo]:
        filesystem, path = open_filesystem(self._uri)
        if (file_info := filesystem.get_file_info(path)).is_file:
            return [file_info]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.path.endswith((".warc", ".warc.gz"))
        ]

    def read(self, partition: _FilePartition) -> Batches:
        rows, size = [], 0
        for row in chain.from_iterable(map(self._wanted_rows, partition.paths)):
            rows.append(row)
            size += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _wanted_rows(self, path: str) -> Iterator[dict]:
        has_payloads = "payload" in self._schema.names
        with io.BufferedReader(
            open_filesystem(self._uri)[0].open_input_file(path), 2**20
        ) as file:
            for headers, read_block in scan_records(file):
                row = {
                    column: headers.get(header)
                    for column, header in self._header_columns.items()
                }
                row |= {
                    "content_length": int(headers["content-length"]),
                    "headers": headers,
                    "file": path,
                }
                if all(predicate(row) for predicate in self._tests):
                    yield (
                        row | _split_block(read_block(), row["content_type"])
                        if has_payloads
                        else row
                    )


def _split_block(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    http_head, _, body = block.partition(BLANK_LINE)
    return {"http_head": http_head.decode("latin-1"), "payload": body}


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes to a staging directory and commits only the files from task attempts that Spark accepts."""

    def __init__(
        self, uri: str, header_columns: dict[str, str], file_bytes: int, level: int
    ):
        self._uri = uri
        self._header_columns = header_columns
        self._file_bytes = file_bytes
        self._level = level
        self._staging = f"{uri}/_staging-{uuid.uuid4().hex}"
        self._own_headers = {"content-length", *map(str.lower, header_columns.values())}

    def write(self, iterator: Batches) -> _FilePartition:
        filesystem, staging = open_filesystem(self._staging)
        filesystem.create_dir(staging)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._record(row) for chunk in chunks for row in chunk.to_pylist())
        message = _FilePartition([])
        for first_record in records:
            message.paths.append(uuid.uuid4().hex)
            with filesystem.open_output_stream(
                f"{staging}/{message.paths[-1]}", None, buffer_size=2**20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return message

    def _record(self, row: dict) -> bytes:
        if any(row.get(column) is None for column in _MANDATORY_COLUMNS):
            raise ValueError(f"a WARC record needs {', '.join(_MANDATORY_COLUMNS)}")
        headers = {
            name: row[column]
            for column, name in self._header_columns.items()
            if row.get(column) is not None
        }
        headers |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in self._own_headers
        }
        http_head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode("latin-1") + BLANK_LINE
        )
        return encode_gzip_record(
            headers, http_head + (row.get("payload") or b""), self._level
        )

    def commit(self, messages: list[_FilePartition]) -> None:
        (filesystem, output_dir), (_, staging) = open_filesystem(
            self._uri
        ), open_filesystem(self._staging)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{staging}/{name}", f"{output_dir}/{name}.warc.gz")
        self._remove_staging()

    def abort(self, messages: list[_FilePartition | None]) -> None:
        self._remove_staging()

    def _remove_staging(self) -> None:
        filesystem, staging = open_filesystem(self._staging)
        with suppress(FileNotFoundError):
            filesystem.delete_dir(staging)
