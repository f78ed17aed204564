"""T-occurrence search: find the sets containing at least T of a query's elements (Li, Lu and Lu, 2008).

DivideSkip splits the query's posting lists into long and short lists. To reach T, a set must appear in a minimum
number of short lists, so those are merged with a heap, skipping ids that cannot qualify. Only the resulting
candidates are looked up in the long lists, by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from docketry.llm.batches import concat_ranges, find_run_offsets

# The paper's trade-off between merging and probing: T / (mu * log2(longest list) + 1) lists count as long.
_MU = 0.0085


class InvertedIndex:
    """Maps each element to a posting list of the ids of the sets containing it.

    Posting lists are stored as runs of consecutive ids, so they stay compact even for large groups of near-duplicates.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        """Index the sets `elements[offsets[i]:offsets[i + 1]]`. At least one set must be non-empty."""
        self._stride = len(offsets)
        self._elements, list_ids, self._lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        # Store all posting lists in one sorted array, encoded as list id * stride + set id.
        postings = np.sort(
            list_ids * self._stride
            + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        )
        run_offsets = find_run_offsets(postings - np.arange(len(postings)))
        starts = postings[run_offsets[:-1]]
        stops = postings[run_offsets[1:] - 1] + 1
        self._edges = np.column_stack([starts, stops]).ravel()
        self._first_runs = np.searchsorted(
            starts, np.arange(len(self._elements) + 1) * self._stride
        )
        self._starts, self._stops = (starts % self._stride).tolist(), (
            stops % self._stride
        ).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets in `id_range` containing at least `min_overlap` query elements."""
        list_ids = np.minimum(
            np.searchsorted(self._elements, query), len(self._elements) - 1
        )
        list_ids = list_ids[self._elements[list_ids] == query]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = min(
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[0]]) + 1)),
            min_overlap - 1,
        )

        merged = list(
            self._merge_skip(list_ids[n_long:], min_overlap - n_long, id_range)
        )
        starts, sizes, counts = np.array(merged, np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, sizes)
        # An id is in a posting list if an odd number of run boundaries lie at or before it.
        probes = np.searchsorted(
            self._edges, list_ids[:n_long, None] * self._stride + candidates, "right"
        )
        overlaps = np.repeat(counts, sizes) + (probes & 1).sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, id_range: range
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, size, list count) for each range of ids present in at least `min_overlap` posting lists."""
        starts, stops = self._starts, self._stops
        bounds = zip(
            self._first_runs[list_ids].tolist(), self._first_runs[list_ids + 1].tolist()
        )
        # Each list is in `pending`, keyed by its next run's start, or in `active`, keyed by its current run's end.
        pending = [(starts[run], run, end) for run, end in bounds]
        active = []
        heapify(pending)
        position = id_range.start
        while position < id_range.stop and len(pending) + len(active) >= min_overlap:
            # No id can qualify until enough lists are active, so skip ahead.
            while pending and (len(active) < min_overlap or pending[0][0] <= position):
                start, run, end = heappop(pending)
                position = max(position, start)
                heappush(active, (stops[run], run, end))
            next_boundary = min(
                active[0][0], pending[0][0] if pending else id_range.stop, id_range.stop
            )
            if position < next_boundary:
                yield position, next_boundary - position, len(active)
                position = next_boundary
            while active and active[0][0] <= position:
                _, run, end = heappop(active)
                if (run := bisect_right(stops, position, run, end)) < end:
                    heappush(pending, (starts[run], run, end))
