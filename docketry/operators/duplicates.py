"""Duplicate detection for notes and photos, which are not deduplicated on save."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.ordering import newest_first, oldest_first
from docketry.functions.photos import content_sha256, n_bytes
from docketry.functions.times import to_microseconds
from docketry.operators.graph import connected_components
from docketry.operators.pages import with_page_count
from docketry.operators.running import running_min, with_running_aggregates
from docketry.operators.submissions import filter_accepted, prepare_submissions
from docketry.sources.scratch import frees_scratch, materialize

RETRY_WINDOW = timedelta(minutes=60)
# A number or photo shared by more notes than this is treated as a placeholder, such as "?" or a black frame.
PLACEHOLDER_NOTE_THRESHOLD = 20

_FORM_COLUMNS = ["note_number", "supplier_name", "received_on"]
_PAPER_KEY_COLUMNS = ["supplier_key", "number_key"]


def _with_paper_key(df: DataFrame) -> DataFrame:
    keys = {
        "supplier_key": F.lower("supplier_name"),
        "number_key": F.lower("note_number"),
    }
    return df.filter(
        "supplier_name IS NOT NULL AND note_number IS NOT NULL"
    ).withColumns(keys)


def compute_photo_digests(page_files: DataFrame) -> DataFrame:
    """Return `storage_path`, `content_sha256` and `n_bytes` for each non-empty file."""
    return page_files.select("storage_path", content_sha256(), n_bytes()).filter(
        F.col("n_bytes") > 0
    )


def find_duplicate_note_numbers(notes: DataFrame) -> DataFrame:
    """Return note numbers duplicated within a supplier, ignoring case, with their first and last entry times."""
    key_stats = (
        _with_paper_key(notes)
        .groupBy(*_PAPER_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_notes"),
            F.count_distinct("received_on").alias("n_dates"),
            F.min(oldest_first())["note_id"].alias("first_note_id"),
            F.min("entered_at").alias("first_entered_at"),
            F.max("entered_at").alias("last_entered_at"),
        )
    )
    return key_stats.filter(F.col("n_notes") > 1)


def find_already_stored_submissions(
    submissions: DataFrame, notes: DataFrame
) -> DataFrame:
    """Return valid submissions whose supplier and number are already stored, with the match count and latest note."""
    submission_keys = materialize(
        _with_paper_key(filter_accepted(prepare_submissions(submissions))).select(
            "submission_id", *_PAPER_KEY_COLUMNS
        )
    )
    stored = (
        _with_paper_key(notes)
        .groupBy(*_PAPER_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_stored"),
            F.min(newest_first())["note_id"].alias("note_id"),
        )
        .join(
            submission_keys.select(*_PAPER_KEY_COLUMNS).distinct(), _PAPER_KEY_COLUMNS
        )
    )
    return submission_keys.join(materialize(stored), _PAPER_KEY_COLUMNS).select(
        "submission_id", "n_stored", "note_id"
    )


def find_duplicate_page_files(
    page_files: DataFrame, attachments: DataFrame
) -> DataFrame:
    """Return photos stored in multiple files, with the referencing note count and redundant size (`spare_bytes`)."""
    digests = materialize(compute_photo_digests(page_files))
    duplicates = materialize(
        digests.groupBy("content_sha256", "n_bytes")
        .agg(F.count("*").alias("n_files"), F.min("storage_path").alias("first_path"))
        .filter(F.col("n_files") > 1)
    )
    note_counts = (
        attachments.join(
            digests.join(duplicates, "content_sha256", "left_semi"), "storage_path"
        )
        .groupBy("content_sha256")
        .agg(F.count_distinct("note_id").alias("n_notes"))
    )
    redundant_bytes = F.col("n_bytes") * (F.col("n_files") - 1)
    return (
        duplicates.join(note_counts, "content_sha256", "left")
        .fillna(0, "n_notes")
        .withColumn("spare_bytes", redundant_bytes)
    )


@frees_scratch
def superseded_notes(
    notes: DataFrame, attachments: DataFrame, window: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Return notes left incomplete by a failed save, each with the retry that superseded it.

    A retry has the same number, supplier and date, was entered up to `window`
    later and has more pages. The successor is the retry with the most pages, with
    ties broken by earliest entry, then lowest id.

    To avoid a pairwise self-join, time is split into buckets of length `window`. A
    note's window then covers the rest of its bucket and the start of the next. The
    best candidate in each part is a running minimum, scanning away from their boundary.
    """
    with_counts = with_page_count(
        notes.dropna(subset=[*_FORM_COLUMNS, "entered_at"]), attachments
    )
    with_counts = materialize(
        with_counts.select(
            *_FORM_COLUMNS,
            "note_id",
            "n_pages",
            F.unix_micros("entered_at").alias("time"),
        )
    )
    candidate_keys = (
        with_counts.groupBy(*_FORM_COLUMNS)
        .agg((F.min("n_pages") < F.max("n_pages")).alias("uneven"))
        .filter("uneven")
    )
    candidates = with_counts.join(
        materialize(candidate_keys), _FORM_COLUMNS, "left_semi"
    )

    rank_key = F.struct((-F.col("n_pages")).alias("fewer_pages"), "time", "note_id")
    with_best = with_running_aggregates(
        materialize(_explode_window_buckets(candidates, to_microseconds(window))),
        [*_FORM_COLUMNS, "part", "slot"],
        F.struct(
            "distance", (~F.col("offers")).alias("only_asks"), rank_key.alias("merit")
        ),
        best=running_min(F.when(F.col("offers"), rank_key)),
    )
    return (
        with_best.filter("asks")
        .groupBy("note_id", "n_pages")
        .agg(F.min("best").alias("best"))
        .selectExpr(
            "note_id",
            "n_pages",
            "best.note_id AS successor_id",
            "-best.fewer_pages AS successor_pages",
        )
        .filter("successor_pages > n_pages")
    )


def _explode_window_buckets(notes: DataFrame, width: int) -> DataFrame:
    """Emit three rows per note, each flagged as a successor candidate (`offers`), a lookup (`asks`) or both.

    Within a (`part`, `slot`) partition, a note's window contains the notes whose `distance` is at most its own.
    """
    return notes.withColumn("offset", F.pmod("time", F.lit(width))).selectExpr(
        "*",
        f"""stack(3,
            'rest',  time - offset,           -offset, true,  true,
            'start', time - offset,            offset, true,  false,
            'start', time - offset + {width},  offset, false, true
        ) AS (part, slot, distance, offers, asks)""",
    )


@frees_scratch
def duplicate_note_groups(
    notes: DataFrame,
    attachments: DataFrame,
    page_files: DataFrame,
    placeholder_notes: int = PLACEHOLDER_NOTE_THRESHOLD,
) -> DataFrame:
    """Group notes that represent the same document. Returns `note_id`, `group_id`, `group_size` and `is_kept`.

    Notes are linked transitively by a matching supplier and number, ignoring case,
    or by an identical photo. The canonical note (`is_kept`) has the most pages,
    with ties broken by latest entry.
    """
    groups = select_canonical_notes(
        notes, attachments, compute_photo_digests(page_files), placeholder_notes
    )
    return groups.selectExpr(
        "note_id", "group_id", "group_size", "note_id = kept_id AS is_kept"
    )


def select_canonical_notes(
    notes: DataFrame,
    attachments: DataFrame,
    digests: DataFrame,
    placeholder_notes: int = PLACEHOLDER_NOTE_THRESHOLD,
) -> DataFrame:
    """Like `duplicate_note_groups`, but take `compute_photo_digests` output and return the canonical note as `kept_id`."""
    paper_keys = _with_paper_key(notes).select(
        "note_id", F.to_json(F.array(*_PAPER_KEY_COLUMNS)).alias("mark")
    )
    photo_keys = (
        attachments.join(digests, "storage_path")
        .join(notes, "note_id", "left_semi")
        .select("note_id", F.col("content_sha256").alias("mark"))
        .distinct()
    )
    match_keys = materialize(paper_keys.unionByName(photo_keys))
    key_stats = match_keys.groupBy("mark").agg(
        F.count("*").alias("n_notes"), F.min("note_id").alias("hub")
    )
    edges = match_keys.join(
        materialize(key_stats.filter(F.col("n_notes").between(2, placeholder_notes))),
        "mark",
    )
    components = connected_components(
        edges.selectExpr("hub AS a", "note_id AS b")
    ).toDF("note_id", "component")

    linked_notes = notes.select("note_id", "entered_at").join(components, "note_id")
    members = materialize(with_page_count(linked_notes, attachments))
    groups = members.groupBy("component").agg(
        F.min("note_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min_by("note_id", F.struct(-F.col("n_pages"), newest_first())).alias(
            "kept_id"
        ),
    )
    return members.join(materialize(groups), "component").select(
        "note_id", "group_id", "group_size", "kept_id"
    )


def reassign_pages(
    attachments: DataFrame, id_mapping: DataFrame, digests: DataFrame
) -> DataFrame:
    """Return the attachment rows with each `note_id` in `id_mapping` remapped to its `kept_id`.

    A remapped row is dropped if the canonical note already has that photo, or gets it from a row with a lower `photo_id`.
    """
    remapped = materialize(
        attachments.join(id_mapping, "note_id", "left")
        .join(digests.select("storage_path", "content_sha256"), "storage_path", "left")
        .withColumns(
            {
                "moved": F.col("kept_id").isNotNull(),
                "note_id": F.coalesce("kept_id", "note_id"),
            }
        )
    )
    photo_groups = remapped.filter("content_sha256 IS NOT NULL").groupBy(
        "note_id", "content_sha256"
    )
    first_per_photo = photo_groups.agg(
        F.min(F.struct("moved", "photo_id")).alias("first")
    ).select("first.*")
    new_photos = remapped.filter("moved").join(
        first_per_photo.filter("moved"), "photo_id", "left_semi"
    )
    return (
        remapped.filter("NOT moved OR content_sha256 IS NULL")
        .unionByName(new_photos)
        .select(attachments.columns)
    )
