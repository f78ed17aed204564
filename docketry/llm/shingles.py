"""Compute 64-bit hashes of the distinct word shingles in each text."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.batches import (
    flatten_binary_column,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from docketry.llm.hashing import sliding_uint64, mix64


def shingle_hashes(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct `width`-word shingle hashes, and the number of hashes per text.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than `width` words
    produces one shingle, and a text with no words produces none.
    """
    word_hashes, offsets = _hash_words(*flatten_binary_column(pc.ascii_lower(texts)))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    # Zero-pad each text so that a short text still fills one shingle.
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    n_starts = len(word_hashes) - width + 1
    hashes = np.zeros(n_starts, np.uint64)
    for word_offset in range(width):
        hashes = mix64(hashes + word_hashes[word_offset : word_offset + n_starts])
    hashes = hashes[
        concat_ranges(offsets[:-1] + (width - 1) * np.arange(len(texts)), n_shingles)
    ]

    for start, stop in pairwise(sizes_to_offsets(n_shingles).tolist()):
        hashes[start:stop].sort()
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    unique_indices = find_run_offsets(doc_indices, hashes)[:-1]
    return hashes[unique_indices], np.bincount(
        doc_indices[unique_indices], minlength=len(texts)
    )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.insert(data, offsets[1:], ord(" "))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    # Hash a word by summing its 8-byte blocks, each mixed with the number of bytes remaining in the word.
    n_blocks = (stops - starts + 7) >> 3
    block_offsets = sizes_to_offsets(n_blocks)
    positions = np.repeat(starts - 8 * block_offsets[:-1], n_blocks) + 8 * np.arange(
        block_offsets[-1]
    )
    remaining_bytes = (np.repeat(stops, n_blocks) - positions).view(np.uint64)
    blocks = sliding_uint64(data)[positions] << 8 * (8 - np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(mix64(mix64(blocks) + remaining_bytes), block_offsets[:-1])
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
