"""Jobs that export notes as CSV files and photos as ZIP archives."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.paths import stable_id
from docketry.functions.photos import n_bytes
from docketry.operators.pages import number_pages
from docketry.operators.search import list_notes
from docketry.sources.archives import (
    PART_BYTES,
    PARTS_SCHEMA,
    read_archives,
    write_archives,
)
from docketry.sources.csv_files import read_csv, write_csv
from docketry.sources.page_folder import (
    EMPTY,
    NOT_FOUND,
    READ_FAILED,
    repartition_by_path,
    try_load_page_files,
    try_sizes,
)
from docketry.sources.scratch import (
    frees_scratch,
    materialize,
    materialize_and_count,
    scratch_scope,
)
from docketry.sources.series import FolderSeries
from docketry.sources.storage import Location
from docketry.sources.store import Store

_RESULT_COLUMNS = {
    "hit_no": "bigint",
    "note_id": "string",
    "note_number": "string",
    "supplier_name": "string",
    "received_on": "date",
    "n_pages": "bigint",
    "label": "string",
}
_DOSSIER_KEY_COLUMNS = ["supplier_name", "received_year", "archive"]
_DOSSIER_INDEX_SCHEMA = f"supplier_name string, received_year int, {PARTS_SCHEMA}"


def export_search_results(
    notes: DataFrame,
    attachments: DataFrame,
    folder: Location,
    supplier: str | None = "",
    number: str | None = "",
) -> None:
    """Write all search results, labeled and numbered newest first, as CSV files in a new folder."""
    with scratch_scope():
        results = list_notes(notes, attachments, supplier, number, limit=None)
        write_csv(
            results.select(*_RESULT_COLUMNS).sortWithinPartitions("hit_no"), folder
        )


def read_search_results(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the CSV files written by `export_search_results`."""
    return read_csv(
        spark,
        folder,
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items()),
    )


def _archive_name() -> Column:
    """Build an archive name from the supplier slug, the year and a supplier hash that prevents name collisions."""
    slug = F.regexp_replace(
        F.lower(F.coalesce("supplier_name", F.lit("unknown"))), "[^a-z0-9]+", "-"
    )
    year = F.coalesce(F.col("received_year").cast("string"), F.lit("undated"))
    return F.format_string(
        "dossier_%.40s_%s_%s.zip", slug, year, stable_id("supplier", "supplier_name")
    )


def _dossier_index(spark: SparkSession, folder: Location) -> FolderSeries:
    return FolderSeries(spark, f"{os.fspath(folder)}/index", _DOSSIER_INDEX_SCHEMA)


@frees_scratch
def export_dossiers(
    notes: DataFrame,
    attachments: DataFrame,
    page_files: DataFrame,
    folder: Location,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Write the available photos as one ZIP archive per supplier and year received, regardless of size.

    Entries are named `<note_id>/<page_no>.jpg`. Each task writes about `part_bytes` of an archive. Unavailable pages
    leave gaps in the numbering and are returned with their `archive`, `entry_name`, `storage_path` and `reason`.
    An index table in `<folder>/index`, published last, maps each archive to its supplier and year.
    """
    photos = page_files.select("storage_path", "content")
    sizes = photos.select(
        "storage_path", n_bytes(), F.lit(None).cast("string").alias("reason")
    )

    def load_content(entries: DataFrame, partition_entries: Callable) -> DataFrame:
        return partition_entries(entries.join(photos, "storage_path", "left"))

    return _write_dossier_archives(
        _plan_dossier_entries(notes, attachments, sizes),
        folder,
        load_content,
        part_bytes,
    )


@frees_scratch
def export_store_dossiers(
    store: Store, folder: Location, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Export a store as in `export_dossiers`. Writer tasks read the photos directly to avoid shuffling them."""
    attachments = store.attachments()
    sizes = materialize(
        try_sizes(
            repartition_by_path(attachments.select("storage_path").distinct()),
            store.root,
        )
    )

    def load_content(entries: DataFrame, partition_entries: Callable) -> DataFrame:
        return try_load_page_files(partition_entries(entries), store.root)

    return _write_dossier_archives(
        _plan_dossier_entries(store.notes(), attachments, sizes),
        folder,
        load_content,
        part_bytes,
    )


def _plan_dossier_entries(
    notes: DataFrame, attachments: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Map each page's `storage_path` to an archive and `entry_name`, setting `reason` for unavailable pages."""
    dossiers = notes.select(
        "note_id", "supplier_name", F.year("received_on").alias("received_year")
    )
    entry_name = F.concat("note_id", F.lit("/"), "page_no", F.lit(".jpg")).alias(
        "entry_name"
    )
    skip_reason = F.when(F.col("n_bytes").isNull(), NOT_FOUND).when(
        F.col("n_bytes") == 0, EMPTY
    )
    return materialize(
        number_pages(attachments)
        .join(dossiers.withColumn("archive", _archive_name()), "note_id")
        .join(sizes, "storage_path", "left")
        .select(
            *_DOSSIER_KEY_COLUMNS,
            entry_name,
            "storage_path",
            "n_bytes",
            F.coalesce("reason", skip_reason).alias("reason"),
        )
    )


def _write_dossier_archives(
    pages: DataFrame, folder: Location, load: Callable, part_bytes: int
) -> DataFrame:
    """Write the archives and index, retrying failed archives without their unreadable photos. Return skipped pages."""
    skipped = pages.filter("reason IS NOT NULL")
    pending = pages.filter("reason IS NULL")
    completed_parts = []
    while True:
        entries = pending.select("archive", "entry_name", "storage_path", "n_bytes")
        parts = write_archives(entries, folder, load, part_bytes)
        failed, n_failed = materialize_and_count(
            parts.select("archive", F.explode("failed").alias("entry_name"))
        )
        completed_parts.append(parts.join(failed, "archive", "left_anti"))
        if not n_failed:
            break
        unreadable = pending.join(failed, "entry_name", "left_semi").withColumn(
            "reason", F.lit(READ_FAILED)
        )
        skipped = skipped.unionByName(unreadable)
        pending = materialize(
            pending.join(failed, "archive", "left_semi").join(
                failed, "entry_name", "left_anti"
            )
        )
    index = reduce(DataFrame.unionByName, completed_parts).join(
        pages.select(*_DOSSIER_KEY_COLUMNS).distinct(), "archive"
    )
    _dossier_index(pages.sparkSession, folder).write(index, 0)
    return skipped.select("archive", "entry_name", "storage_path", "reason")


def read_dossiers(
    spark: SparkSession, folder: Location, *load: Column | str
) -> DataFrame:
    """Read every entry written by `export_dossiers`, with its supplier, year and archive.

    `load` optionally lists expressions over `content` to select instead of the raw bytes.
    """
    entries = read_archives(_dossier_index(spark, folder).read_latest(), folder)
    return entries.select("entry_name", *_DOSSIER_KEY_COLUMNS, *(load or ["content"]))
