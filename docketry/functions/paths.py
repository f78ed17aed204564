"""Helpers for deterministic IDs and page file paths: `/pages/<note_id>_<page_index>_<photo_id>.jpg`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_FOLDER = "/pages"

# `\z` rather than `$`, which would also match before a trailing newline.
_PAGE_INDEX_SUFFIX_PATTERN = r"_([0-9]{1,9})_[^_/]+\.jpg\z"
_STANDARD_STEM_PATTERN = r"\A[^_]+_[0-9]{1,9}_[^_]+(?=\.jpg\z)"


def stable_id(namespace: str, *parts: Column | str) -> Column:
    """Hash the namespace and parts into a deterministic 32-character hex ID, so retries generate the same ID."""
    return F.substring(F.sha2(F.concat_ws(":", F.lit(namespace), *parts), 256), 1, 32)


def file_name(path: Column | str = "storage_path") -> Column:
    """Return the basename of a path (the text after the last slash)."""
    return F.substring_index(path, "/", -1)


def page_file_name() -> Column:
    """Build a file name from `note_id`, `page_index` and `photo_id`. Return null if any of them is null."""
    index = F.col("page_index").cast("string")
    return F.concat("note_id", F.lit("_"), index, F.lit("_"), "photo_id", F.lit(".jpg"))


def page_index(path: Column | str = "storage_path") -> Column:
    """Extract the page index (capture order) from the path suffix. Return null if the suffix is non-standard."""
    return F.regexp_extract(path, _PAGE_INDEX_SUFFIX_PATTERN, 1).try_cast("int")


def parse_file_name(path: Column | str = "storage_path") -> dict[str, Column]:
    """Parse `note_id`, `page_index` and `photo_id`. All are null unless the full file name has the standard format."""
    parts = F.split(
        F.regexp_substr(file_name(path), F.lit(_STANDARD_STEM_PATTERN)), "_"
    )
    return {
        "note_id": parts[0],
        "page_index": parts[1].cast("int"),
        "photo_id": parts[2],
    }
