"""Store, search and correct photographed delivery notes."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docketry.functions.photos import n_bytes
from docketry.functions.terms import InvalidTermError
from docketry.jobs import corrections, exports, ingest, maintenance
from docketry.operators.audit import audit_store
from docketry.operators.search import (
    RESULT_LIMIT,
    load_result_pages,
    search_notes,
    search_pages,
)
from docketry.plans import find_plans
from docketry.session import build_session
from docketry.sources.claims import ConcurrentWriteError
from docketry.sources.page_folder import (
    get_page_file_sizes,
    stream_page_files,
    try_load_page_files,
)
from docketry.sources.scratch import materialize, scratch_scope
from docketry.sources.store import Store
from docketry.sources.tables import read_rows, stream_rows
from docketry.streaming import clicks, monitors, store_feeds
from docketry.streaming.batches import run_available, start
from docketry.streaming.drafts import DraftTracker

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, patience=timedelta(minutes=args.wait_minutes))


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import existing notes, page files and attachment rows into a store."""
    paths = {
        table: getattr(args, table) for table in ("notes", "attachments", "page_files")
    }
    tables = {
        table: read_rows(spark, table, path) for table, path in paths.items() if path
    }
    maintenance.import_tables(_open_store(spark, args), **tables)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate and store submissions, and report each submission's status and photo warnings."""
    store = _open_store(spark, args)
    submissions = read_rows(spark, "submissions", args.submissions)
    ingest.ingest_submissions(
        submissions, store, today=args.today, checker=args.checker
    )
    receipts = store.receipts_with_warnings().join(
        submissions.select("submission_id"), "submission_id", "left_semi"
    )
    warnings = F.sort_array(
        F.collect_list(F.when(F.col("page_no") > 0, F.struct("page_no", "warning")))
    )
    return receipts.groupBy("submission_id", "status", "note_id").agg(
        warnings.alias("warnings")
    )


def _capture(spark: SparkSession, args: Arguments) -> None:
    """Ingest the accepted save events from a click log."""
    events = read_rows(spark, "capture_events", args.events)
    ingest.ingest_captures(
        events, _open_store(spark, args), today=args.today, checker=args.checker
    )


def _rename(spark: SparkSession, args: Arguments) -> None:
    """Apply rename requests to the stored notes."""
    store = _open_store(spark, args)
    requests = read_rows(spark, "renames", args.requests)
    if args.batch:
        corrections.merge_renames(requests, store, args.batch)
    else:
        corrections.rename_suppliers(requests, store)


def _merge_spellings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Standardize each supplier name to its most frequent spelling, and list the changes."""
    return corrections.merge_spellings(_open_store(spark, args))


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the newest notes that match the terms, with their pages."""
    store = _open_store(spark, args)
    hits = search_notes(
        store.notes(), store.attachments(), args.supplier, args.number, args.limit
    )
    return hits.select(
        "hit_no",
        "note_id",
        "note_number",
        "supplier_name",
        "received_on",
        "n_pages",
        "paths",
    )


def _load_photos(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the photos for search results, with a reason for each unavailable photo."""
    store = _open_store(spark, args)
    matched_pages = search_pages(
        store.notes(), store.attachments(), args.supplier, args.number, args.limit
    )
    files = materialize(
        try_load_page_files(
            matched_pages.select("storage_path").dropna().distinct(), store.root
        )
    )
    loaded = load_result_pages(
        matched_pages, files, "content" if args.out else n_bytes()
    )
    return loaded.join(files.drop("content"), "storage_path", "left").select(
        *loaded.columns, "reason", "detail"
    )


def _list_unavailable_photos(spark: SparkSession, args: Arguments) -> DataFrame:
    """Try to read every stored photo, and list the unavailable ones with a reason."""
    store = _open_store(spark, args)
    return maintenance.explain_unavailable_pages(store.attachments(), store.root)


def _export_results(spark: SparkSession, args: Arguments) -> None:
    """Write all notes that match the terms as CSV files."""
    store = _open_store(spark, args)
    exports.export_search_results(
        store.notes(), store.attachments(), args.folder, args.supplier, args.number
    )


def _export_dossiers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the photos as one ZIP archive per supplier and year, and list the skipped pages."""
    return exports.export_store_dossiers(_open_store(spark, args), args.folder)


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the inconsistencies between notes, attachment rows and files."""
    store = _open_store(spark, args)
    return audit_store(
        store.notes(),
        store.attachments(),
        get_page_file_sizes(store.attachments(), store.root),
    )


def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create attachment rows for orphaned files left by incomplete saves."""
    store = _open_store(spark, args)
    return maintenance.recover_unlisted_files(
        get_page_file_sizes(store.attachments(), store.root), store
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the tables into a few files per entry month."""
    maintenance.compact_store(_open_store(spark, args))


def _merge_duplicates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge duplicate notes, preserving all photos, and list the replacements."""
    store = _open_store(spark, args)
    maintenance.merge_duplicate_notes(store)
    return store.replacements()


def _relocate(spark: SparkSession, args: Arguments) -> None:
    """Copy the photos into one folder per entry month, and update the attachment paths."""
    maintenance.relocate_page_folder(_open_store(spark, args), args.to)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream Parquet files from an inbox folder into a store."""
    store = _open_store(spark, args)
    stream_df = stream_rows(spark, args.table, args.inbox)
    if args.table == "submissions":
        writer = store_feeds.ingest_submission_stream(
            stream_df, store, args.progress, checker=args.checker
        )
    elif args.table == "renames":
        writer = store_feeds.merge_rename_stream(stream_df, store, args.progress)
    else:
        idle_timeout = (
            timedelta(minutes=args.idle_minutes) if args.idle_minutes else None
        )
        lateness = timedelta(hours=args.late_hours)
        tracker = DraftTracker(
            spark,
            args.progress,
            store,
            idle_timeout=idle_timeout,
            lateness=lateness,
            checker=args.checker,
        )
        writer = tracker.follow(stream_df, args.horizon)
    _start_stream(writer, args.every)


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update a table from incoming rows or photos, and output it once the stream has caught up."""
    if args.what == "pages":
        _start_stream(
            monitors.check_page_stream(
                stream_page_files(spark, args.inbox), args.progress
            ),
            args.every,
        )
        return monitors.read_page_checks(spark, args.progress)
    if args.what == "search":
        notes = stream_rows(spark, "notes", args.inbox)
        _start_stream(
            monitors.maintain_search_results(
                notes, args.progress, args.supplier, args.number
            ),
            args.every,
        )
        return monitors.read_search_results(spark, args.progress)
    if args.what == "uploads":
        notes, files = (
            stream_rows(spark, table, f"{args.inbox}/{table}")
            for table in ("notes", "page_files")
        )
        _start_stream(
            monitors.match_uploads(notes, files, args.progress, horizon=args.horizon),
            args.every,
        )
        return monitors.publish_upload_verdicts(spark, args.progress)
    events = stream_rows(spark, "capture_events", args.inbox)
    _start_stream(
        clicks.track_hourly_activity(events, args.progress, args.horizon), args.every
    )
    return clicks.read_hourly_activity(spark, args.progress)


def _start_stream(writer: DataStreamWriter, trigger_interval: str | None) -> None:
    if trigger_interval:
        start(writer.trigger(processingTime=trigger_interval)).awaitTermination()
    else:
        run_available(writer)


def _run_plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined plan on a folder of tables."""
    return find_plans()[args.plan](spark, args.tables)


def _build_parser() -> argparse.ArgumentParser:
    store_opts, search_opts, date_opts, checker_opts, output_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    store_opts.add_argument("--store", required=True, help="root folder of the store")
    store_opts.add_argument(
        "--wait-minutes",
        type=float,
        default=30,
        help="how long to wait if another job is writing",
    )
    checker_opts.add_argument(
        "--checker",
        type=pkgutil.resolve_name,
        help="photo checker, as package.module:function",
    )
    search_opts.add_argument(
        "--supplier", default="", help="term to find in the supplier's name"
    )
    search_opts.add_argument(
        "--number", default="", help="term to find in the note's number"
    )
    date_opts.add_argument(
        "--today",
        type=date.fromisoformat,
        help="reception date for undated forms (default: today)",
    )
    output_opts.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    stream_opts.add_argument(
        "--progress",
        required=True,
        help="folder for the stream's checkpoint and tables",
    )
    stream_opts.add_argument(
        "--every",
        help='run at an interval such as "1 minute" (default: catch up and stop)',
    )
    stream_opts.add_argument(
        "--horizon",
        help='forget clicks and uploads older than, say, "30 days" (default: never)',
    )

    parser = argparse.ArgumentParser(prog="docketry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=inspect.getdoc(handler),
            description=inspect.getdoc(handler),
        )
        subparser.set_defaults(run=handler)
        return subparser

    import_parser = add_command("import", _import, store_opts)
    for table in ("notes", "page-files", "attachments"):
        import_parser.add_argument(f"--{table}", help="Parquet file or folder")
    ingest_parser = add_command(
        "ingest", _ingest, store_opts, date_opts, checker_opts, output_opts
    )
    ingest_parser.add_argument("submissions", help="Parquet file or folder")
    add_command("capture", _capture, store_opts, date_opts, checker_opts).add_argument(
        "events", help="Parquet file or folder"
    )
    rename_parser = add_command("rename", _rename, store_opts)
    rename_parser.add_argument("requests", help="Parquet file or folder")
    rename_parser.add_argument(
        "--batch",
        help="merge as a batch with this label instead of rewriting the table",
    )
    add_command("merge-spellings", _merge_spellings, store_opts, output_opts)
    for name, handler in (("search", _search), ("photos", _load_photos)):
        add_command(name, handler, store_opts, search_opts, output_opts).add_argument(
            "--limit", type=int, default=RESULT_LIMIT
        )
    add_command(
        "export-results", _export_results, store_opts, search_opts
    ).add_argument("folder", help="new folder for the files")
    add_command(
        "export-dossiers", _export_dossiers, store_opts, output_opts
    ).add_argument("folder", help="folder for the archives")
    add_command("audit", _audit, store_opts, output_opts)
    add_command("recover", _recover, store_opts, output_opts)
    add_command("unavailable", _list_unavailable_photos, store_opts, output_opts)
    add_command("compact", _compact, store_opts)
    add_command("merge-duplicates", _merge_duplicates, store_opts, output_opts)
    add_command("relocate", _relocate, store_opts).add_argument(
        "--to", default="/photos", help="new folder within the store"
    )

    stream_parser = add_command(
        "stream", _stream, store_opts, checker_opts, stream_opts
    )
    stream_parser.add_argument(
        "table",
        choices=["submissions", "capture_events", "renames"],
        help="what the files hold",
    )
    stream_parser.add_argument("inbox", help="folder in which the files land")
    stream_parser.add_argument(
        "--idle-minutes", type=float, help="let idle drafts expire (default: never)"
    )
    stream_parser.add_argument(
        "--late-hours",
        type=float,
        default=72,
        help="how long to wait for a silent session",
    )

    watch_parser = add_command("watch", _watch, stream_opts, search_opts, output_opts)
    watch_parser.add_argument(
        "what",
        choices=["pages", "search", "activity", "uploads"],
        help="which table to keep",
    )
    watch_parser.add_argument(
        "inbox",
        help="where rows land; for pages it holds `pages`, for uploads both tables",
    )

    run_parser = add_command("run", _run_plan, output_opts)
    run_parser.add_argument(
        "plan", choices=sorted(find_plans()), metavar="plan", help="one of: %(choices)s"
    )
    run_parser.add_argument("tables", help="folder that holds <table>.parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    with scratch_scope():
        try:
            result = args.run(spark or build_session(), args)
        except InvalidTermError as error:
            parser.error(str(error))
        except ConcurrentWriteError as error:
            parser.exit(1, f"{error}\n")
        if result is None:
            return
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(getattr(args, "limit", RESULT_LIMIT), truncate=False)
