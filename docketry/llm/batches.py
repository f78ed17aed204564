"""Utilities for resizing Arrow batches and viewing their columns as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_binary_column(
    column: pa.BinaryArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and n + 1 offsets of a column of packed `dtype` arrays."""
    data, offsets = flatten_binary_column(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def flatten_list_column(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and n + 1 offsets of a list column."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column whose row i contains the raw bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column whose row i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_by_size(offsets: np.ndarray, size: int) -> Iterable[tuple[int, int]]:
    """Group consecutive segments into index ranges, each smaller than `size` plus one segment."""
    return pairwise(find_run_offsets(offsets[:-1] // size).tolist())


def rebatch_by_text_size(batches: Batches, size: int) -> Batches:
    """Yield batches with at most roughly `size` bytes of `text`. Longer texts are never split."""
    for batch in batches:
        for start, stop in split_by_size(flatten_binary_column(batch["text"])[1], size):
            yield batch.slice(start, stop - start)


def rebatch_by_group(batches: Batches, key: str, size: int = 2**21) -> Batches:
    """Yield batches of about `size` bytes, or more to keep consecutive rows with the same integer key together."""
    pending: list[pa.RecordBatch] = []
    pending_bytes, last_key = 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        row_bytes = batch.nbytes / len(batch)
        offset = 0
        if pending_bytes + len(batch) * row_bytes >= size:
            starts = find_run_offsets(keys)[int(keys[0] == last_key) : -1]
            while (
                split_index := np.searchsorted(
                    starts, offset + (size - pending_bytes) / row_bytes
                )
            ) < len(starts):
                yield pa.concat_batches(
                    [*pending, batch.slice(offset, starts[split_index] - offset)]
                )
                pending = []
                pending_bytes = 0
                offset = starts[split_index]
        pending.append(batch.slice(offset))
        pending_bytes = pending_bytes + (len(batch) - offset) * row_bytes
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def with_buffered_output(
    transform: Callable[[Batches], Batches], max_memory: int = 2**26
) -> Callable[[Batches], Batches]:
    """Wrap a `mapInArrow` function to buffer its output until it has consumed its input.

    Spark does not read results while a worker's socket accepts input. A worker that sends large results early
    can therefore fill the socket buffers in both directions, which deadlocks on some Linux kernels.
    Output larger than `max_memory` bytes spills to a task-local temporary file.
    """

    def run_buffered(batches: Batches) -> Batches:
        results = transform(batches)
        if (first_batch := next(results, None)) is None:
            return
        with SpooledTemporaryFile(max_memory) as buffer:
            with pa.ipc.new_stream(buffer, first_batch.schema) as writer:
                for batch in chain([first_batch], results):
                    writer.write_batch(batch)
            buffer.seek(0)
            yield from pa.ipc.open_stream(buffer)

    return run_buffered
