"""Streaming monitors for incoming notes and page files."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docketry import schemas
from docketry.functions.paths import parse_file_name
from docketry.functions.times import to_microseconds
from docketry.operators.checks import Checker, check_pages
from docketry.operators.search import RESULT_LIMIT, filter_notes, get_latest_notes
from docketry.sources.storage import Location, exists, qualify_uri
from docketry.sources.tables import create_empty_df
from docketry.streaming.batches import (
    checkpoint_of,
    for_each_batch,
    for_each_stateful_batch,
    table_of,
)

UPLOAD_WINDOW = timedelta(minutes=10)

_CHECKS_SCHEMA = (
    "storage_path string, n_bytes bigint, check_ok boolean, check_warning string"
)
_RESULTS_SCHEMA = f"hit_no bigint, {schemas.NOTES}, n_matches bigint"
_UPLOAD_COUNTS_SCHEMA = "note_id string, n_files bigint, last_file_at timestamp"
_VERDICTS_SCHEMA = f"{_UPLOAD_COUNTS_SCHEMA}, alert boolean"


def check_page_stream(
    files: DataFrame, folder: Location, checker: Checker | None = None
) -> DataStreamWriter:
    """Validate each file from `stream_page_files` and append its result exactly once. Source files are not modified."""
    checks = check_pages(files, checker).select(
        "storage_path", "n_bytes", "check_ok", "check_warning"
    )
    return checks.writeStream.format("parquet").options(
        path=f"{os.fspath(folder)}/checks", checkpointLocation=checkpoint_of(folder)
    )


def read_page_checks(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the validation results written so far by `check_page_stream`."""
    path = f"{qualify_uri(spark, folder)}/checks"
    return (
        spark.read.schema(_CHECKS_SCHEMA).parquet(path)
        if exists(path)
        else create_empty_df(spark, _CHECKS_SCHEMA)
    )


def maintain_search_results(
    notes: DataFrame,
    folder: Location,
    supplier: str | None = "",
    number: str | None = "",
    limit: int = RESULT_LIMIT,
) -> DataStreamWriter:
    """Publish a search's latest matches and total match count (`n_matches`) after each micro-batch of notes.

    The published rows are the only state: a note evicted from the results can never re-enter them.
    """
    results_table = table_of(notes.sparkSession, folder, "results", _RESULTS_SCHEMA)

    def update_results(matches: DataFrame, batch_id: int) -> None:
        previous_results = results_table.read_latest()
        n_matches = matches.count() + (
            previous_results.agg(F.max("n_matches")).first()[0] or 0
        )
        latest_matches = get_latest_notes(
            previous_results.drop("hit_no", "n_matches").unionByName(matches), limit
        )
        results_table.write_once(
            latest_matches.withColumn("n_matches", F.lit(n_matches)), batch_id
        )
        results_table.discard_superseded()

    return for_each_batch(filter_notes(notes, supplier, number), folder, update_results)


def read_search_results(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the latest results published by `maintain_search_results`."""
    return table_of(spark, folder, "results", _RESULTS_SCHEMA).read_latest()


def match_uploads(
    notes: DataFrame,
    files: DataFrame,
    folder: Location,
    window: timedelta = UPLOAD_WINDOW,
    horizon: str | None = None,
    n_salts: int = 8,
) -> DataStreamWriter:
    """For each note, count the files named with its ID and written within `window` after it was entered.

    Either side of the stream-stream join may arrive first. Join state is keyed by
    note ID and a salt hashed from the path, which spreads a skewed note across
    `n_salts` tasks; do not change `n_salts` when resuming. By default, state is retained
    indefinitely and no late data is dropped. A `horizon` such as "7 days" sets a
    watermark that bounds the state and drops data arriving later than that.
    """
    note_events = notes.filter("entered_at IS NOT NULL").select("note_id", "entered_at")
    salt = F.pmod(F.hash("storage_path"), F.lit(n_salts)).alias("file_salt")
    uploads = files.select(
        parse_file_name()["note_id"].alias("named_id"), "modified_at", salt
    ).filter("named_id IS NOT NULL")
    if horizon:
        note_events = note_events.withWatermark("entered_at", horizon)
        uploads = uploads.withWatermark("modified_at", horizon)
    deadline = F.col("entered_at") + F.expr(
        f"INTERVAL {to_microseconds(window)} MICROSECONDS"
    )
    on_time_uploads = note_events.withColumn(
        "salt", F.explode(F.lit(list(range(n_salts))))
    ).join(
        uploads,
        F.expr("note_id = named_id AND salt = file_salt")
        & F.col("modified_at").between(F.col("entered_at"), deadline),
    )
    events = on_time_uploads.select("note_id", "modified_at").unionByName(
        note_events.select("note_id"), allowMissingColumns=True
    )
    counts_table = table_of(
        notes.sparkSession, folder, "tallies", _UPLOAD_COUNTS_SCHEMA
    )

    def write_upload_counts(batch: DataFrame, batch_id: int) -> None:
        aggregations = F.count("modified_at").alias("n_files"), F.max(
            "modified_at"
        ).alias("last_file_at")
        counts_table.write_once(batch.groupBy("note_id").agg(*aggregations), batch_id)

    return for_each_stateful_batch(events, folder, write_upload_counts)


def publish_upload_verdicts(spark: SparkSession, folder: Location) -> DataFrame:
    """Aggregate the counts from `match_uploads` into one row per note, setting `alert` if no file arrived on time.

    Call this once both streams have caught up. Returns the published table.
    """
    totals = (
        table_of(spark, folder, "tallies", _UPLOAD_COUNTS_SCHEMA)
        .read_all()
        .groupBy("note_id")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.max("last_file_at").alias("last_file_at"),
        )
    )
    verdicts_table = table_of(spark, folder, "verdicts", _VERDICTS_SCHEMA)
    verdicts_table.write(totals.withColumn("alert", F.col("n_files") == 0), 0)
    return verdicts_table.read_latest()
