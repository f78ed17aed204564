"""Consistency checks for detecting interrupted saves and missing files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.paths import parse_file_name, page_index
from docketry.sources.scratch import materialize


def _explode_findings(
    df: DataFrame, subject_col: str, **conditions: Column
) -> DataFrame:
    matched_kinds = F.array_compact(
        F.array(*(F.when(condition, kind) for kind, condition in conditions.items()))
    )
    return df.select(
        F.explode(matched_kinds).alias("kind"), F.col(subject_col).alias("subject")
    )


def audit_store(
    notes: DataFrame, attachments: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the `kind` and `subject` of every inconsistency. `files` must have `storage_path` and `n_bytes`.

    The subject depends on the kind:
    - note id: note_without_pages, page_gap
    - photo id: attachment_without_note, attachment_without_file
    - storage path: file_without_attachment, empty_file, path_listed_twice
    """
    index_stats = (
        attachments.select("note_id", page_index().alias("page_index"))
        .distinct()
        .groupBy("note_id")
        .agg(
            F.count("page_index").alias("n_indexes"),
            F.max("page_index").alias("last_index"),
        )
    )
    path_counts = attachments.groupBy("storage_path").agg(
        F.count("*").alias("n_listings")
    )
    without_note = attachments.join(notes, "note_id", "left_anti")
    files = materialize(files.select("storage_path", "n_bytes"))
    without_file = attachments.join(files, "storage_path", "left_anti")
    findings = [
        _explode_findings(
            notes.join(index_stats, "note_id", "left"),
            "note_id",
            note_without_pages=F.col("n_indexes").isNull(),
            page_gap=F.col("n_indexes") <= F.col("last_index"),
        ),
        _explode_findings(
            files.join(path_counts, "storage_path", "full"),
            "storage_path",
            file_without_attachment=F.col("n_listings").isNull(),
            empty_file=F.col("n_bytes") == 0,
            path_listed_twice=F.col("n_listings") > 1,
        ),
        _explode_findings(
            without_note, "photo_id", attachment_without_note=F.lit(True)
        ),
        _explode_findings(
            without_file, "photo_id", attachment_without_file=F.lit(True)
        ),
    ]
    return reduce(DataFrame.unionByName, findings)


def classify_orphan_files(
    notes: DataFrame, attachments: DataFrame, files: DataFrame
) -> DataFrame:
    """Classify each file that no attachment row references. `files` must have `storage_path` and `n_bytes`.

    Returns the path, the fields parsed from the file name and an `outcome`: the
    first that applies of bad_name, empty, unknown_note, id_taken and attached. If
    several files share an unused photo id, it is assigned to the lowest path.
    """
    referenced_paths = attachments.select("storage_path").distinct()
    orphans = materialize(
        files.select("storage_path", "n_bytes")
        .join(referenced_paths, "storage_path", "left_anti")
        .withColumns(parse_file_name())
    )
    parsed = orphans.filter(F.col("photo_id").isNotNull())

    def flag_existing_keys(df: DataFrame, key: str, flag_col: str) -> DataFrame:
        return materialize(
            df.join(parsed.select(key).distinct(), key).select(
                key, F.lit(True).alias(flag_col)
            )
        )

    rejection_reason = (
        F.when(F.col("n_bytes") == 0, "empty")
        .when(F.col("note_exists").isNull(), "unknown_note")
        .when(F.col("id_in_use"), "id_taken")
    )
    validated = (
        parsed.join(
            flag_existing_keys(notes, "note_id", "note_exists"), "note_id", "left"
        )
        .join(
            flag_existing_keys(attachments, "photo_id", "id_in_use"), "photo_id", "left"
        )
        .withColumn("refusal", rejection_reason)
    )
    to_attach = (
        validated.filter(F.col("refusal").isNull())
        .groupBy("photo_id")
        .agg(F.min("storage_path").alias("storage_path"))
        .select("storage_path", F.lit("attached").alias("award"))
    )
    columns = ["storage_path", "note_id", "page_index", "photo_id"]
    classified = validated.join(to_attach, "storage_path", "left").select(
        *columns, F.coalesce("refusal", "award", F.lit("id_taken")).alias("outcome")
    )
    misnamed = orphans.filter(F.col("photo_id").isNull()).select(
        *columns, F.lit("bad_name").alias("outcome")
    )
    return classified.unionByName(misnamed)


def find_notes_to_rephotograph(
    notes: DataFrame, attachments: DataFrame, checked_files: DataFrame
) -> DataFrame:
    """Return the notes that must be photographed again because they have no pages or an unusable page.

    `checked_files` must have `storage_path` and `check_ok`. A page is missing if it
    has no file and damaged if its file fails the check. `urgent` flags notes with
    no usable pages.
    """
    is_usable = F.col("check_ok")
    conditions = {
        "n_usable": is_usable,
        "n_damaged": ~is_usable,
        "n_missing": is_usable.isNull(),
    }
    page_stats = (
        attachments.join(
            checked_files.select("storage_path", "check_ok"), "storage_path", "left"
        )
        .groupBy("note_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    note_stats = (
        notes.join(page_stats, "note_id", "left")
        .fillna(0, list(conditions))
        .withColumn("urgent", F.col("n_usable") == 0)
    )
    return note_stats.filter("urgent OR n_damaged > 0 OR n_missing > 0")
