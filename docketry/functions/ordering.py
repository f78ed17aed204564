"""Sort keys for notes and pages.

Each key is a struct that defines an ascending order with no ties, so the same
definition works for `orderBy`, `min_by`, `sort_array` and running totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.paths import page_index

_NULLS_LAST_SENTINEL = 2**63 - 1


def _nulls_last(rank: Column) -> Column:
    return F.coalesce(rank, F.lit(_NULLS_LAST_SENTINEL)).alias("rank")


def newest_first() -> Column:
    """Return a sort key for `entered_at` descending (nulls last), then `note_id` ascending."""
    return F.struct(_nulls_last(-F.unix_micros("entered_at")), "note_id")


def oldest_first() -> Column:
    """Return a sort key for `entered_at` ascending (nulls last), then `note_id` ascending."""
    return F.struct(_nulls_last(F.unix_micros("entered_at")), "note_id")


def page_order() -> Column:
    """Return a sort key for the numeric page index (2 before 10, nulls last), then `storage_path` and `photo_id`."""
    return F.struct(_nulls_last(page_index()), "storage_path", "photo_id")
