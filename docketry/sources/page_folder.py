"""Page files on shared storage. A `storage_path` such as `/pages/a.jpg` is relative to a root folder.

Folders are listed and files are opened by tasks, so the application holds nothing per file.
"""

from __future__ import annotations

import errno
import hashlib
import os
import posixpath
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.functions.paths import PAGE_FOLDER, file_name
from docketry.functions.photos import coalesce_to_empty_bytes
from docketry.sources.images import decode_images
from docketry.sources.rows import Row, estimate_file_task_count, map_rows
from docketry.sources.scratch import materialize, materialize_and_count
from docketry.sources.storage import (
    Location,
    safe_join,
    open_filesystem,
    qualify_uri,
    staging_area,
)

# Reason codes for paths that yield no content.
NOT_FOUND = "not_found"
READ_FAILED = "read_failed"
EMPTY = "empty"

_INVALID_PATH_ERRNOS = (errno.ENOTDIR, errno.ENAMETOOLONG)

_PHOTO_NAME_PATTERN = r"(?s)\A[^._].*\.jpg\z"
# File names that Spark's file sources treat as hidden files or in-progress copies.
_HIDDEN_NAME_PATTERN = r"\A(\.|_[^=]*\z)|\._COPYING_\z"


class _FolderReader:
    """Per-task reader for the files under a root folder."""

    def __init__(self, root_uri: str):
        self._filesystem, self._base = open_filesystem(root_uri)

    def _locate(self, storage_path: str | None) -> str:
        is_well_formed = (
            storage_path and "\0" not in storage_path and "//" not in storage_path
        )
        if (
            not is_well_formed
            or posixpath.normpath(posixpath.join("/", storage_path)) != storage_path
        ):
            raise FileNotFoundError(
                f"not a plain path below the root folder: {storage_path!r}"
            )
        return safe_join(self._base, storage_path)

    def read(self, storage_path: str | None) -> bytes:
        """Return the file's content. Raise FileNotFoundError if it is missing, or another OSError if the read fails."""
        path = self._locate(storage_path)
        try:
            with self._filesystem.open_input_file(path) as file:
                return file.read()
        except FileNotFoundError:
            raise
        except OSError as error:
            is_folder = (
                error.errno is None and not self._filesystem.get_file_info(path).is_file
            )
            if is_folder or error.errno in _INVALID_PATH_ERRNOS:
                raise FileNotFoundError(str(error)) from error
            raise

    def describe(self, storage_path: str | None) -> Row:
        try:
            info = self._filesystem.get_file_info(self._locate(storage_path))
        except OSError as error:
            if (
                isinstance(error, FileNotFoundError)
                or error.errno in _INVALID_PATH_ERRNOS
            ):
                return {}
            raise
        return {"n_bytes": info.size, "modified_at": info.mtime}

    def children(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield `(name, is_folder)` for each entry. Listings of mounted folders are streamed in constant memory."""
        path = safe_join(self._base, folder)
        if not isinstance(self._filesystem, fs.LocalFileSystem):
            entries = self._filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            yield from ((entry.base_name, not entry.is_file) for entry in entries)
        elif os.path.isdir(path):
            with os.scandir(path) as entries:
                yield from (
                    (entry.name, entry.is_dir(follow_symlinks=False))
                    for entry in entries
                )


def _with_file_columns(
    df: DataFrame,
    root: Location,
    columns_ddl: str,
    fetch_columns: Callable[[_FolderReader, str], Row],
) -> DataFrame:
    """Add the columns in `columns_ddl` by calling `fetch_columns` on the executors for each row's `storage_path`."""
    root_uri = qualify_uri(df.sparkSession, root)

    def enrich_partition(rows: Iterator[Row]) -> Iterator[Row]:
        reader = _FolderReader(root_uri)
        return ({**row, **fetch_columns(reader, row["storage_path"])} for row in rows)

    return map_rows(
        df, enrich_partition, StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
    )


def load_page_files(df: DataFrame, root: Location) -> DataFrame:
    """Add the `content` of each row's `storage_path`, or null if the file is missing. Read errors fail the task."""

    def load_file(reader: _FolderReader, storage_path: str) -> Row:
        try:
            return {"content": reader.read(storage_path)}
        except FileNotFoundError:
            return {}

    return _with_file_columns(df, root, "content binary", load_file)


def try_load_page_files(df: DataFrame, root: Location) -> DataFrame:
    """Load files without failing on read errors. Rows with no content get a `reason`, and any error as `detail`."""

    def try_load_file(reader: _FolderReader, storage_path: str) -> Row:
        try:
            content = reader.read(storage_path)
        except OSError as error:
            reason = NOT_FOUND if isinstance(error, FileNotFoundError) else READ_FAILED
            return {"reason": reason, "detail": str(error) or type(error).__name__}
        return {"content": content, "reason": None if content else EMPTY}

    return _with_file_columns(
        df, root, "content binary, reason string, detail string", try_load_file
    )


def stat_page_files(df: DataFrame, root: Location) -> DataFrame:
    """Add `modified_at` and `n_bytes` for each `storage_path` without reading the file. Missing files get nulls."""
    return _with_file_columns(
        df, root, "modified_at timestamp, n_bytes bigint", _FolderReader.describe
    )


def try_sizes(df: DataFrame, root: Location) -> DataFrame:
    """Add `n_bytes` like `stat_page_files`, but set `reason` to `READ_FAILED` on I/O errors instead of raising."""

    def try_stat_file(reader: _FolderReader, storage_path: str) -> Row:
        try:
            return reader.describe(storage_path)
        except OSError:
            return {"reason": READ_FAILED}

    return _with_file_columns(df, root, "n_bytes bigint, reason string", try_stat_file)


def repartition_by_path(df: DataFrame) -> DataFrame:
    """Hash-partition rows by their unique `storage_path`, with a partition count sized for file I/O.

    Round-robin repartitioning would make Spark first sort an entire folder listing in a single task.
    """
    df, n_rows = materialize_and_count(df)
    return df.repartition(estimate_file_task_count(df, n_rows), "storage_path")


def write_page_files(
    pages_df: DataFrame, root: Location, replace: bool = True
) -> DataFrame:
    """Write each row's `content` to its `storage_path`, if not null, and return the rows without `content`.

    Each task writes its own partition, so no photo is shuffled. Files are
    staged and then moved into place atomically: readers never see a partial
    file, and task retries are idempotent. If `replace` is false, existing
    files of the expected size are left unchanged.
    """
    with staging_area(qualify_uri(pages_df.sparkSession, root)) as staging:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            writer = staging.writer()
            for batch in batches:
                for path, content in zip(
                    batch["storage_path"].to_pylist(), batch["content"].to_pylist()
                ):
                    if path is not None:
                        writer.put(path, content, replace)
                yield batch.drop_columns("content")

        return materialize(
            pages_df.withColumn("content", coalesce_to_empty_bytes()).mapInArrow(
                write_partition, pages_df.drop("content").schema
            )
        )


def checksum_notes(attachments_df: DataFrame, root: Location) -> DataFrame:
    """Checksum each note's stored files and return `note_id`, `n_pages` and `pages_sha256`.

    The checksum covers the files concatenated in capture order, which requires
    a sequential pass. Only paths are shuffled, and a task holds one photo in
    memory at a time regardless of note length. A missing file fails the job.
    """
    root_uri = qualify_uri(attachments_df.sparkSession, root)

    def compute_checksums(rows: Iterator[Row]) -> Iterator[Row]:
        reader = _FolderReader(root_uri)
        for note_id, pages in groupby(rows, itemgetter("note_id")):
            digest, n_pages = hashlib.sha256(), 0
            for page in pages:
                digest.update(reader.read(page["storage_path"]))
                n_pages += 1
            yield {
                "note_id": note_id,
                "n_pages": n_pages,
                "pages_sha256": digest.hexdigest(),
            }

    partitioned_df = attachments_df.repartition(
        estimate_file_task_count(attachments_df, attachments_df.count()), "note_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "note_id", "page_index", "storage_path"
    ).select("note_id", "storage_path")
    return map_rows(
        sorted_df,
        compute_checksums,
        "note_id string, n_pages bigint, pages_sha256 string",
    )


def list_page_files(
    spark: SparkSession, root: Location, folder: str = PAGE_FOLDER, depth: int = 0
) -> DataFrame:
    """List the `storage_path` of every file in `folder`, or `depth` levels below it, including empty and hidden files.

    Each folder is listed by a single task that handles only names. The result is spread with `repartition_by_path`.
    """
    folders_df = spark.range(1, numPartitions=1).select(
        F.lit(folder).alias("storage_path")
    )
    for _ in range(depth):
        subfolders_df = _list_folder_entries(folders_df, root).filter("is_folder")
        folders_df = subfolders_df.repartition(
            spark.sparkContext.defaultParallelism, "storage_path"
        )
    return repartition_by_path(
        _list_folder_entries(folders_df, root)
        .filter("NOT is_folder")
        .select("storage_path")
    )


def _list_folder_entries(folders_df: DataFrame, root: Location) -> DataFrame:
    root_uri = qualify_uri(folders_df.sparkSession, root)

    def list_entries(rows: Iterator[Row]) -> Iterator[Row]:
        for folder in map(itemgetter("storage_path"), rows):
            for name, is_folder in _FolderReader(root_uri).children(folder):
                yield {"storage_path": f"{folder}/{name}", "is_folder": is_folder}

    return map_rows(folders_df, list_entries, "storage_path string, is_folder boolean")


def _filter_photo_files(files_df: DataFrame, root: Location) -> DataFrame:
    return stat_page_files(
        files_df.filter(file_name().rlike(_PHOTO_NAME_PATTERN)), root
    ).filter("n_bytes > 0")


def read_page_files(spark: SparkSession, root: Location) -> DataFrame:
    """Read the `.jpg` files in `<root>/pages` as `storage_path`, `modified_at`, `n_bytes` and `content`.

    Empty files and names that start with a dot or an underscore are skipped.
    """

    def load_file(reader: _FolderReader, storage_path: str) -> Row:
        file_columns = reader.describe(storage_path)
        if file_columns.get("n_bytes"):
            with suppress(FileNotFoundError):
                file_columns["content"] = reader.read(storage_path)
        return file_columns

    photo_paths_df = list_page_files(spark, root).filter(
        file_name().rlike(_PHOTO_NAME_PATTERN)
    )
    files_df = _with_file_columns(
        photo_paths_df,
        root,
        "modified_at timestamp, n_bytes bigint, content binary",
        load_file,
    )
    return files_df.filter("content IS NOT NULL")


def stream_page_files(spark: SparkSession, root: Location) -> DataFrame:
    """Stream the same files as `read_page_files`, emitting each once regardless of its age on arrival.

    Each trigger lists the folder on an executor, and paths are deduplicated in the stream's partitioned state store.
    """
    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    files_df = _list_folder_entries(
        trigger_df.select(F.lit(PAGE_FOLDER).alias("storage_path")), root
    ).filter("NOT is_folder")
    new_files_df = _filter_photo_files(
        files_df.select("storage_path").repartition("storage_path"), root
    ).dropDuplicates(["storage_path"])
    return load_page_files(new_files_df, root).filter("content IS NOT NULL")


def get_page_file_sizes(attachments_df: DataFrame, root: Location) -> DataFrame:
    """Return `storage_path` and `n_bytes` for each existing file in `<root>/pages` or referenced by an attachment."""
    paths_df = (
        list_page_files(attachments_df.sparkSession, root)
        .union(attachments_df.select("storage_path"))
        .distinct()
    )
    return (
        stat_page_files(repartition_by_path(paths_df), root)
        .filter("n_bytes IS NOT NULL")
        .drop("modified_at")
    )


def read_page_images(spark: SparkSession, root: Location) -> DataFrame:
    """Read the decodable, non-hidden files in `<root>/pages` as `storage_path`, `width`, `height` and 8-bit `pixels`."""
    visible_files_df = list_page_files(spark, root).filter(
        ~file_name().rlike(_HIDDEN_NAME_PATTERN)
    )
    return decode_images(load_page_files(visible_files_df, root))
