"""Corpus-wide exact substring deduplication: remove all but the first occurrence of each long byte sequence.

The corpus is too large to index in one task, so it is partitioned to co-locate identical windows of `min_length`
bytes. Each window has an anchor (its minimizer, the short substring with the lowest hash), and identical windows have
the same anchor. Consecutive windows with the same anchor form a snippet. Snippets whose anchor occurs more than once
are shuffled by anchor, and each task uses `bwt` to find repeats in blocks of snippets. Hashes only select candidates;
the comparison itself is on bytes.

To limit skew, snippets with a hot anchor are salted into groups of bounded size. The first occurrence of a window in
a salted group is left unresolved (the `open` column). If its hash is not unique, a second pass compares it with the
first occurrences from the other groups, at most one per group.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.batches import (
    Batches,
    to_binary_column,
    split_by_size,
    flatten_binary_column,
    flatten_list_column,
    to_list_column,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    rebatch_by_text_size,
    unpack_binary_column,
    rebatch_by_group,
)
from docketry.llm.bwt import flag_repeated_windows
from docketry.llm.corpus import (
    hint_document_join,
    materialize_and_clean_shuffle,
    select_document_texts,
)
from docketry.llm.hashing import sliding_uint64, mix64
from docketry.llm.shared_keys import find_shared_keys
from docketry.sources.scratch import discard

_TEXT_BYTES_PER_BATCH = 2**19
_WINDOWS_PER_BATCH = 2**14
_BLOCK_BYTES = 2**17
_MAX_SNIPPET_LENGTH = 1024
_RUNS_SCHEMA = "doc_id long, start int, stop int, open binary"


def remove_repeats(
    docs: DataFrame, min_length: int = 100, group_size: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also starts at an earlier position.

    Text is compared as UTF-8 bytes, and positions are ordered by `doc_id`, then byte offset. Matches may overlap,
    never cross document boundaries, and are evaluated against the original input. Anchors that occur more than
    `group_size` times are salted, which does not affect the result.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal removed `spans` (`start` and `stop` as zero-based
    byte offsets) and the `kept` bytes, which may begin or end mid-character. Null, empty and short texts have no
    spans. See `corpus` for other input edge cases.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    docs = select_document_texts(docs)
    anchors_df = materialize_and_clean_shuffle(
        find_shared_keys(docs, partial(_anchor_keys, length=min_length)).filter(
            "length(keys) > 0"
        )
    )
    snippets_df = docs.join(hint_document_join(anchors_df), "doc_id").mapInArrow(
        partial(_extract_snippets, length=min_length, group_size=group_size),
        "group long, salted boolean, doc_id long, start int, snippet binary",
    )
    partitioned_df = snippets_df.repartition("group").sortWithinPartitions("group")
    group_runs_df = partitioned_df.mapInArrow(
        partial(_find_repeated_runs, length=min_length), _RUNS_SCHEMA
    )
    runs_df = materialize_and_clean_shuffle(
        group_runs_df.withColumn(
            "run", F.when(F.col("open").isNotNull(), F.monotonically_increasing_id())
        )
    )
    discard(anchors_df)

    repeats_df = (
        runs_df.filter("open IS NULL")
        .drop("open", "run")
        .unionByName(_find_cross_group_repeats(runs_df, min_length))
    )
    spans_df = materialize_and_clean_shuffle(
        repeats_df.groupBy("doc_id").agg(
            *(F.collect_list(bound).alias(bound) for bound in ("start", "stop"))
        )
    )
    discard(runs_df)
    return docs.join(hint_document_join(spans_df), "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start long, stop long>>, kept binary",
    )


class _Anchors(NamedTuple):
    """Anchor occurrences as parallel arrays: hash, document index, and window-start range in the concatenated text."""

    keys: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> _Anchors:
    n_windows = len(data) - length + 1
    batch_results = [
        (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        hashes, min_positions = _find_minimizers(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1], length
        )
        run_starts = find_run_offsets(min_positions)[:-1]
        batch_results.append(
            (
                hashes[min_positions[run_starts]],
                batch_start + min_positions[run_starts],
                batch_start + run_starts,
            )
        )
    keys, positions, starts = map(np.concatenate, zip(*batch_results))
    unique_indices = find_run_offsets(positions)[:-1]
    doc_indices = np.searchsorted(offsets, positions[unique_indices], "right") - 1
    stops = np.minimum(
        np.append(starts[unique_indices], n_windows)[1:],
        offsets[doc_indices + 1] - length + 1,
    )
    starts = np.maximum(starts[unique_indices], offsets[doc_indices])
    return _Anchors(
        *(
            column[starts < stops]
            for column in (mix64(keys[unique_indices]), doc_indices, starts, stops)
        )
    )


def _find_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-gram hash at each position, and the position of each window's leftmost minimum hash."""
    hashes = sliding_uint64(data)[:-7] * 0x9E3779B97F4A7C15
    ngram_size = 8
    while 4 * ngram_size <= length:
        hashes = (
            (hashes ^ hashes >> 29)[:-ngram_size] + hashes[ngram_size:]
        ) * 0x9E3779B97F4A7C15
        ngram_size *= 2
    position_mask = np.uint64(2 ** len(data).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - ngram_size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return hashes, (minima & position_mask).view(np.int64)


def _anchor_keys(column: pa.StringArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    anchors = _find_anchors(*flatten_binary_column(column), length)
    return anchors.keys, np.bincount(anchors.owners, minlength=len(column))


def _extract_snippets(batches: Batches, length: int, group_size: int) -> Batches:
    for chunk in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        data, offsets = flatten_binary_column(chunk["text"])
        anchors = _find_anchors(data, offsets, length)
        shared_indices = pc.index_in(
            anchors.keys, pa.array(unpack_binary_column(chunk["keys"], np.uint64)[0])
        )
        keys, doc_indices, starts, stops = (
            column[np.asarray(shared_indices.is_valid())] for column in anchors
        )
        counts = unpack_binary_column(chunk["counts"], np.uint64)[0][
            shared_indices.drop_null().to_numpy()
        ]

        # Periodic text repeats the same anchor every few bytes, so merge adjacent occurrences into one snippet.
        gaps = starts - sizes_to_offsets(stops - starts)[:-1]
        run_offsets = find_run_offsets(
            keys, gaps, (starts - offsets[doc_indices]) // _MAX_SNIPPET_LENGTH
        )
        keys, doc_indices, starts, counts = (
            column[run_offsets[:-1]] for column in (keys, doc_indices, starts, counts)
        )
        sizes = stops[run_offsets[1:] - 1] - starts + length - 1

        doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
        positions = starts - offsets[doc_indices]
        n_salts = (counts - 1) // group_size + 1
        salts = (
            mix64(mix64(doc_ids.view(np.uint64)) + positions.view(np.uint64)) % n_salts
        )
        yield pa.record_batch(
            {
                "group": (keys + salts).view(np.int64),
                "salted": n_salts > 1,
                "doc_id": doc_ids,
                "start": positions.astype(np.int32),
                "snippet": to_binary_column(
                    data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
                ),
            }
        )


def _find_repeated_runs(batches: Batches, length: int) -> Batches:
    """Yield byte ranges that repeat within a group, plus unresolved salted ranges with their bytes in `open`."""
    for batch in rebatch_by_group(batches, "group"):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        # Deduplicate identical snippets: only the earliest needs to be indexed.
        snippet_codes = batch["snippet"].dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(snippet_codes), prepend=-1) > 0
        duplicates = batch.filter(~is_first)
        distinct = batch.filter(is_first)
        yield _build_runs_batch(
            duplicates,
            np.arange(len(duplicates)),
            0,
            pc.binary_length(duplicates["snippet"]).to_numpy(),
        )

        group_order = np.argsort(distinct["group"].to_numpy())
        group_offsets = find_run_offsets(distinct["group"].to_numpy()[group_order])
        sizes = pc.binary_length(distinct["snippet"]).to_numpy()[group_order]
        for start, stop in split_by_size(
            sizes_to_offsets(sizes)[group_offsets], _BLOCK_BYTES
        ):
            yield from _find_repeated_runs_in_block(
                distinct.take(
                    np.sort(group_order[group_offsets[start] : group_offsets[stop]])
                ),
                length,
            )


def _find_repeated_runs_in_block(block: pa.RecordBatch, length: int) -> Batches:
    data, offsets = flatten_binary_column(block["snippet"])
    repeated_mask = flag_repeated_windows(data, offsets, length)
    is_salted = np.asarray(block["salted"])
    salted_window_mask = np.zeros(len(data), bool)
    salted_window_mask[
        concat_ranges(offsets[:-1][is_salted], np.diff(offsets)[is_salted] - length + 1)
    ] = True
    for window_mask, is_unresolved in (
        (repeated_mask, False),
        (salted_window_mask & ~repeated_mask, True),
    ):
        starts, stops = (
            np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        sizes = stops - starts + length - 1
        content = (
            to_binary_column(
                data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
            )
            if is_unresolved
            else None
        )
        yield _build_runs_batch(
            block, row_indices, starts - offsets[row_indices], sizes, content
        )


def _build_runs_batch(
    snippets: pa.RecordBatch,
    row_indices: np.ndarray,
    relative_starts: np.ndarray | int,
    sizes: np.ndarray,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    starts = snippets["start"].to_numpy()[row_indices] + relative_starts
    bounds = {
        "start": starts.astype(np.int32),
        "stop": (starts + sizes).astype(np.int32),
    }
    content = pa.nulls(len(row_indices), pa.binary()) if content is None else content
    return pa.record_batch(
        {"doc_id": snippets["doc_id"].take(row_indices), **bounds, "open": content}
    )


def _find_cross_group_repeats(runs_df: DataFrame, length: int) -> DataFrame:
    """Return windows that occur first in their salted group but duplicate an earlier window in another group."""
    unresolved_df = runs_df.filter("open IS NOT NULL").withColumnRenamed("open", "text")
    shared_keys_df = find_shared_keys(
        unresolved_df.selectExpr("run AS doc_id", "text"),
        partial(_window_keys, length=length),
    )
    candidates_df = unresolved_df.join(
        shared_keys_df.filter("length(keys) > 0").selectExpr("doc_id AS run", "keys"),
        "run",
    )
    windows_df = candidates_df.mapInArrow(
        partial(_extract_shared_windows, length=length), _RUNS_SCHEMA
    )
    ranked_df = windows_df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("open").orderBy("doc_id", "start")),
    )
    return ranked_df.filter("rank > 1").select("doc_id", "start", "stop")


def _window_keys(runs: pa.BinaryArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_column(runs)
    window_counts = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    words = sliding_uint64(data)
    keys = np.zeros(len(starts), np.uint64)
    for word_offset in (*range(0, length - 8, 8), length - 8):
        keys = mix64(keys + words[starts + word_offset])
    return keys, window_counts


def _extract_shared_windows(batches: Batches, length: int) -> Batches:
    for chunk in rebatch_by_text_size(batches, _BLOCK_BYTES):
        (data, offsets), (keys, sizes) = flatten_binary_column(
            chunk["text"]
        ), _window_keys(chunk["text"], length)
        starts = concat_ranges(offsets[:-1], sizes)[
            np.isin(keys, unpack_binary_column(chunk["keys"], np.uint64)[0])
        ]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        sizes = np.full(len(starts), length)
        content = to_binary_column(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        yield _build_runs_batch(
            chunk, row_indices, starts - offsets[row_indices], sizes, content
        )


def _remove_spans(batches: Batches) -> Batches:
    for chunk in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        data, offsets = flatten_binary_column(chunk["text"])
        (starts, list_offsets), (stops, _) = flatten_list_column(
            chunk["start"]
        ), flatten_list_column(chunk["stop"])
        doc_indices = np.repeat(np.arange(len(chunk)), np.diff(list_offsets))
        starts = np.sort(starts + offsets[doc_indices])
        stops = np.sort(stops + offsets[doc_indices])
        # Merge intervals: with starts and stops sorted, a new span begins wherever a start exceeds the previous stop.
        span_offsets = find_run_offsets(
            doc_indices, np.cumsum(starts > np.roll(stops, 1))
        )
        doc_indices = doc_indices[span_offsets[:-1]]
        starts = starts[span_offsets[:-1]]
        stops = stops[span_offsets[1:] - 1]

        is_kept = np.ones(len(data), bool)
        is_kept[concat_ranges(starts, stops - starts)] = False
        list_offsets = np.searchsorted(doc_indices, np.arange(len(chunk) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], stops - offsets[doc_indices]],
            ["start", "stop"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_column(spans, list_offsets),
                "kept": to_binary_column(
                    data[is_kept],
                    offsets - sizes_to_offsets(stops - starts)[list_offsets],
                ),
            }
        )
