"""Repeated substring detection in a block of strings using the Burrows-Wheeler transform (BWT).

Longest common prefixes (LCP) of adjacent suffixes are computed in order of length, by breadth-first backward
extension of BWT intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the minimum repeat
length: adjacent suffixes whose LCP is still unresolved share at least that many bytes.
"""

from __future__ import annotations

import numpy as np

from docketry.llm.batches import concat_ranges, find_run_offsets


def flag_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position in `data` that starts a `length`-byte window already seen at an earlier position.

    `offsets` gives the string boundaries in `data`. Matches never cross a boundary.
    """
    n_strings = len(offsets) - 1
    # Terminate each string with a unique sentinel, which matches no other symbol.
    symbols = data.astype(np.min_scalar_type(256 + n_strings))
    symbols = np.insert(symbols, offsets[1:], 256 + np.arange(n_strings))
    suffix_array = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        bounded_lcp(symbols[suffix_array - 1], length) < length
    )
    is_repeated = np.ones(len(symbols), bool)
    is_repeated[np.minimum.reduceat(suffix_array, group_starts)] = False
    return is_repeated[symbols < 256]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    n, base = len(symbols), int(symbols.max()) + 1
    padded = np.concatenate([symbols, [0, 0]], dtype=np.int64)
    keys = (padded[:-2] * base + padded[1:-1]) * base + padded[2:]
    prefix_length = 3
    suffix_array = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    slots = tied = np.arange(n)
    while len(tied):
        keys, tied = _sort_keys_with_positions(keys, tied, n)
        run_offsets = find_run_offsets(keys)
        sizes = np.diff(run_offsets)
        suffix_array[slots] = tied
        rank[tied] = ranks = np.repeat(slots[run_offsets[:-1]], sizes)
        unresolved = np.flatnonzero(np.repeat(sizes > 1, sizes))
        slots, tied = slots[unresolved], tied[unresolved]
        keys = ranks[unresolved] * n + rank[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def _sort_keys_with_positions(
    keys: np.ndarray, positions: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    position_bits = n.bit_length()
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    # Sorting one packed array is several times faster than argsort.
    packed = np.sort(keys << position_bits | positions)
    return packed >> position_bits, packed & ((1 << position_bits) - 1)


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute each sorted suffix's LCP length with its predecessor, capped at `limit`, using only the BWT."""
    n = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    bucket_offsets = find_run_offsets(bwt[sorted_rows])
    # For each row: the LF mapping (row of the suffix one symbol longer) and the previous/next row with the same symbol.
    lf_mapping = np.empty(n, np.int64)
    lf_mapping[sorted_rows] = np.arange(n)
    prev_row = np.roll(sorted_rows, 1)
    next_row = np.roll(sorted_rows, -1)
    prev_row[bucket_offsets[:-1]], next_row[bucket_offsets[1:] - 1] = -1, n
    prev_row = prev_row[lf_mapping]
    next_row = next_row[lf_mapping]

    lcp = np.full(n + 1, limit, np.min_scalar_type(limit))
    lcp[bucket_offsets] = 0
    starts = bucket_offsets[:-1]
    stops = bucket_offsets[1:]
    for length in range(1, limit):
        # Each interval represents a substring of `length` symbols. Every distinct symbol in it yields a new interval,
        # bounded by the LF mappings of its first and last occurrences. The new intervals are disjoint, so
        # starts and stops stay paired when sorted independently.
        sizes = stops - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows[prev_row[rows] < np.repeat(starts, sizes)]
        last_rows = rows[next_row[rows] >= np.repeat(stops, sizes)]
        starts = np.sort(lf_mapping[first_rows])
        stops = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[stops] == limit
        starts, stops = starts[is_new], stops[is_new]
        if not len(stops):
            break
        lcp[stops] = length
    return lcp[:n]
