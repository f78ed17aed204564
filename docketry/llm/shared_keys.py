"""Find each document's 64-bit keys that occur more than once in the corpus, along with their corpus-wide counts.

There is roughly one key per word, so a row per key would be too expensive. Instead, each task takes a chunk of
documents and packs its (key, document index within the chunk) entries into one row, or cell, per hash bucket. The
first shuffle partitions by bucket to count the keys, and the second regroups entries with non-unique keys by chunk.

To avoid skew, a key that is hot within a chunk is pre-aggregated into a single count entry for its bucket. Its
individual entries are routed to another bucket using a per-chunk salt, so hot keys cannot overload a single bucket.
The bucket count scales with `spark.sql.shuffle.partitions`; allow about 100 per GB of text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docketry.llm.batches import (
    Batches,
    to_binary_column,
    sizes_to_offsets,
    find_run_offsets,
    rebatch_by_text_size,
    unpack_binary_column,
    rebatch_by_group,
)
from docketry.llm.corpus import get_shuffle_partitions
from docketry.llm.hashing import mix64

# Maps texts to a flat array of their keys and the number of keys per text.
KeyExtractor = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]

_CHUNK_BYTES = 8 * 2**20
_HASH_BATCH_BYTES = 2**18
_BUCKETS_PER_PARTITION = 4
_HOT_KEY_THRESHOLD = 16

# A negative value in `owners` is a hot key's negated count. One row per chunk carries the `documents` metadata.
_CELLS_SCHEMA = "bucket long, chunk long, keys binary, owners binary, documents binary"
_COUNTED_CELLS_SCHEMA = (
    "chunk long, keys binary, owners binary, counts binary, documents binary"
)


def find_shared_keys(docs: DataFrame, key_extractor: KeyExtractor) -> DataFrame:
    """Return each document's `doc_id`, `n_keys`, non-unique `keys` and their corpus-wide `counts`.

    `docs` has the schema returned by `corpus.select_document_texts`. `keys` and `counts` are packed 64-bit arrays in
    a globally consistent order: by ascending count, then by key.
    """
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs)

    def bucket_keys(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
            key_batches = [
                key_extractor(batch["text"])
                for batch in rebatch_by_text_size([chunk], _HASH_BATCH_BYTES)
            ]
            yield _build_cells(
                chunk["doc_id"].to_numpy(),
                *map(np.concatenate, zip(*key_batches)),
                n_buckets,
            )

    # Sort so that chunk boundaries are deterministic across task retries.
    cells_df = docs.sortWithinPartitions("doc_id").mapInArrow(
        bucket_keys, _CELLS_SCHEMA
    )
    counts_df = (
        cells_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_count_keys, _COUNTED_CELLS_SCHEMA)
    )
    counts_by_chunk_df = counts_df.repartition("chunk").sortWithinPartitions("chunk")
    return counts_by_chunk_df.mapInArrow(
        _regroup_by_document, "doc_id long, n_keys long, keys binary, counts binary"
    )


def _build_cells(
    doc_ids: np.ndarray, keys: np.ndarray, keys_per_doc: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[_HOT_KEY_THRESHOLD - 1 :]
    hot_keys = np.unique(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]])
    counts = np.searchsorted(sorted_keys, hot_keys, "right") - np.searchsorted(
        sorted_keys, hot_keys
    )
    is_hot = np.asarray(pc.is_in(keys, pa.array(hot_keys)))

    doc_indices = np.concatenate(
        [
            np.repeat(np.arange(len(keys_per_doc), dtype=np.int32), keys_per_doc),
            -counts,
        ],
        dtype=np.int32,
    )
    keys = np.concatenate([keys, hot_keys])
    buckets = keys % n_buckets
    salt = 1 + int(mix64(doc_ids[:1].view(np.uint64))[0]) % (n_buckets - 1)
    salted_indices = np.flatnonzero(is_hot)
    buckets[salted_indices] = (buckets[salted_indices] + salt) % n_buckets

    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    offsets = find_run_offsets(buckets[order])
    used_buckets = buckets[order[offsets[:-1]]].astype(np.int64)
    offsets = np.append(offsets, len(keys))
    return pa.record_batch(
        {
            "bucket": np.append(used_buckets, salt),
            "chunk": np.full(len(used_buckets) + 1, doc_ids[0]),
            "keys": to_binary_column(keys[order], offsets),
            "owners": to_binary_column(doc_indices[order], offsets),
            "documents": [None] * len(used_buckets)
            + [np.concatenate([doc_ids, keys_per_doc], dtype=np.int64).tobytes()],
        }
    )


def _count_keys(batches: Batches) -> Batches:
    for cells in rebatch_by_group(batches, "bucket"):
        keys, offsets = unpack_binary_column(cells["keys"], np.uint64)
        doc_indices, _ = unpack_binary_column(cells["owners"], np.int32)
        # A batch may span buckets. Count per bucket so salted entries are not added to their pre-aggregated count.
        buckets = np.repeat(
            cells["bucket"].to_numpy().view(np.uint64), np.diff(offsets)
        )
        _, inverse_indices = np.unique(keys + buckets, return_inverse=True)
        counts = np.bincount(inverse_indices, np.maximum(-doc_indices, 1)).astype(
            np.int64
        )[inverse_indices]
        shared_indices = np.flatnonzero(counts > 1)
        offsets = np.searchsorted(shared_indices, offsets)
        arrays = {"keys": keys, "owners": doc_indices, "counts": counts}
        packed = {
            name: to_binary_column(values[shared_indices], offsets)
            for name, values in arrays.items()
        }
        yield pa.record_batch(
            {"chunk": cells["chunk"], **packed, "documents": cells["documents"]}
        )


def _regroup_by_document(batches: Batches) -> Batches:
    for cells in rebatch_by_group(batches, "chunk", size=1):
        doc_ids, keys_per_doc = unpack_binary_column(cells["documents"], np.int64)[
            0
        ].reshape(2, -1)
        doc_indices, _ = unpack_binary_column(cells["owners"], np.int32)
        keys, inverse_indices = np.unique(
            unpack_binary_column(cells["keys"], np.uint64)[0], return_inverse=True
        )
        # Take the maximum: salted entries have only partial counts, while the pre-aggregated entry has the total.
        counts = np.zeros(len(keys), np.int64)
        np.maximum.at(
            counts, inverse_indices, unpack_binary_column(cells["counts"], np.int64)[0]
        )
        frequency_order = np.argsort(counts, kind="stable")
        entries = np.sort(
            (
                doc_indices.astype(np.int64) << 32
                | np.argsort(frequency_order)[inverse_indices]
            )[doc_indices >= 0]
        )
        offsets = sizes_to_offsets(np.bincount(entries >> 32, minlength=len(doc_ids)))
        key_indices = frequency_order[entries & 0xFFFFFFFF]
        packed = {
            "keys": to_binary_column(keys[key_indices], offsets),
            "counts": to_binary_column(counts[key_indices], offsets),
        }
        yield pa.record_batch({"doc_id": doc_ids, "n_keys": keys_per_doc, **packed})
