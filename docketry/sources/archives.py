"""Distributed reads and writes of ZIP archives of any size.

Photos are already compressed, so entries are stored uncompressed. Each entry's offset is therefore a running total of
entry sizes, and each task writes a bounded part: consecutive entries and their section of the central directory.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.running import total, with_running_aggregates
from docketry.sources import zip_records
from docketry.sources.rows import Row, estimate_file_task_count, map_rows
from docketry.sources.scratch import materialize, materialize_and_count
from docketry.sources.storage import (
    Location,
    StagingArea,
    open_filesystem,
    qualify_uri,
    staging_area,
)

PART_BYTES = 256 * 2**20
PARTS_SCHEMA = "archive string, directory_start bigint, directory_end bigint"

# Limits the number of central directory records that a task buffers in memory.
_PART_ENTRIES = 16_384


def write_archives(
    entries_df: DataFrame,
    folder: Location,
    load_content: Callable[[DataFrame, Callable], DataFrame],
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Write one ZIP file per `archive`, with an entry of `n_bytes` per `entry_name`, and return its parts.

    `load_content(df, repartition_and_sort)` must add the `content` column, before or after applying the callback.
    The result has the `PARTS_SCHEMA` columns plus `failed`, which lists entries whose content is null or has an
    unexpected size. Archives with failed entries are not published.
    """
    layout_df, n_entries = materialize_and_count(
        _plan_archive_layout(entries_df, part_bytes)
    )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartition(
            estimate_file_task_count(df, n_entries), "archive", "part"
        )
        return partitioned_df.sortWithinPartitions("archive", "offset")

    with staging_area(qualify_uri(entries_df.sparkSession, folder)) as staging:
        in_place = _can_write_in_place(staging.root_uri)

        def write_partition(rows: Iterator[Row]) -> Iterator[Row]:
            for _, part_entries in groupby(rows, itemgetter("archive", "part")):
                yield _write_part(part_entries, staging, in_place)

        parts_df = materialize(
            map_rows(
                load_content(layout_df, repartition_and_sort),
                write_partition,
                f"{PARTS_SCHEMA}, start bigint, failed array<string>",
            )
        )
        _publish_archives(parts_df, staging, in_place)
    return parts_df.drop("start")


def _plan_archive_layout(entries_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add each entry's `part`, `offset` and central directory offset, along with the archive's totals."""
    name_length = F.octet_length("entry_name").cast("bigint")
    increments = {
        "offset": zip_records.ENTRY_OVERHEAD + name_length + F.col("n_bytes"),
        "directory_offset": zip_records.DIRECTORY_OVERHEAD + name_length,
        "number": F.lit(1),
    }
    running_totals = {
        column: total(increment) for column, increment in increments.items()
    }
    offsets_df = with_running_aggregates(
        entries_df, ["archive"], F.col("entry_name"), **running_totals
    )
    totals_df = entries_df.groupBy("archive").agg(*map(F.sum, increments.values()))
    totals_df = materialize(
        totals_df.toDF("archive", "data_bytes", "directory_bytes", "n_entries")
    )
    part_id = F.expr(f"offset DIV {part_bytes} + number DIV {_PART_ENTRIES}")
    return (
        materialize(offsets_df).join(totals_df, "archive").withColumn("part", part_id)
    )


def _can_write_in_place(uri: str) -> bool:
    """Return whether the URI is mounted, so tasks can share a file. Otherwise they write chunks to be concatenated."""
    return uri.startswith("file:")


def _open_at_offset(
    staging: StagingArea, archive: str, offset: int, in_place: bool
) -> AbstractContextManager[BinaryIO]:
    if not in_place:
        return staging.writer().create(f"/{staging.name}/{archive}.{offset}")
    _, path = open_filesystem(f"{staging.root_uri}/{staging.name}/{archive}")
    file = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    file.seek(offset)
    return file


def _write_part(entries: Iterator[Row], staging: StagingArea, in_place: bool) -> Row:
    first_entry = next(entries)
    directory_buffer = bytearray()
    failed_names = []
    with _open_at_offset(
        staging, first_entry["archive"], first_entry["offset"], in_place
    ) as file:
        for entry in chain([first_entry], entries):
            if entry["content"] is None or len(entry["content"]) != entry["n_bytes"]:
                failed_names.append(entry["entry_name"])
            elif not failed_names:
                local_record, directory_record = zip_records.build_entry_records(
                    entry["entry_name"], entry["content"], entry["offset"]
                )
                file.write(local_record)
                directory_buffer += directory_record
    directory_start = first_entry["data_bytes"] + first_entry["directory_offset"]
    directory_end = directory_start + len(directory_buffer)
    with _open_at_offset(
        staging, first_entry["archive"], directory_start, in_place
    ) as file:
        file.write(directory_buffer)
        if directory_end == first_entry["data_bytes"] + first_entry["directory_bytes"]:
            file.write(
                zip_records.build_end_records(
                    first_entry["n_entries"], first_entry["data_bytes"], directory_end
                )
            )
    return {
        **first_entry,
        "start": first_entry["offset"],
        "directory_start": directory_start,
        "directory_end": directory_end,
        "failed": failed_names,
    }


def _publish_archives(
    parts_df: DataFrame, staging: StagingArea, in_place: bool
) -> None:
    def publish_partition(rows: Iterator[Row]) -> Iterator[Row]:
        writer, (filesystem, base_path) = staging.writer(), open_filesystem(
            staging.root_uri
        )
        for row in rows:
            staged_path = f"/{staging.name}/{row['archive']}"
            target_path = f"/{row['archive']}"
            if not in_place:
                with writer.create(target_path) as archive_file:
                    for offset in row["pieces"]:
                        with filesystem.open_input_stream(
                            f"{base_path}{staged_path}.{offset}", compression=None
                        ) as chunk:
                            shutil.copyfileobj(chunk, archive_file, 2**22)
            elif writer.size(staged_path) is not None:
                # On a task retry, an earlier attempt may already have moved some files.
                filesystem.move(base_path + staged_path, base_path + target_path)
            yield row

    chunk_offsets = F.sort_array(
        F.flatten(F.collect_list(F.array("start", "directory_start")))
    ).alias("pieces")
    complete_df = (
        parts_df.groupBy("archive")
        .agg(chunk_offsets, F.bool_and(F.size("failed") == 0).alias("whole"))
        .filter("whole")
    )
    partitioned_df = complete_df.repartition(
        parts_df.sparkSession.sparkContext.defaultParallelism, "archive"
    )
    map_rows(partitioned_df, publish_partition, "archive string").write.format(
        "noop"
    ).mode("append").save()


def read_archives(parts_df: DataFrame, folder: Location) -> DataFrame:
    """Expand each part returned by `write_archives` into one row per entry, with its `entry_name` and `content`."""
    folder_uri = qualify_uri(parts_df.sparkSession, folder)

    def read_partition(rows: Iterator[Row]) -> Iterator[Row]:
        filesystem, base_path = open_filesystem(folder_uri)
        for row in rows:
            with filesystem.open_input_file(f"{base_path}/{row['archive']}") as file:
                for name, content in zip_records.read_entries(
                    file, row["directory_start"], row["directory_end"]
                ):
                    yield {**row, "entry_name": name, "content": content}

    schema = (
        parts_df.drop("directory_start", "directory_end")
        .schema.add("entry_name", "string")
        .add("content", "binary")
    )
    return map_rows(
        parts_df.repartition(parts_df.sparkSession.sparkContext.defaultParallelism),
        read_partition,
        schema,
    )
