"""Exact deduplication, using counting quotient filters to find candidates and a full-text comparison to verify them.

Each input partition counts its text fingerprints in one filter per shard of the hash range, so a text takes two slots
however many duplicates it has. The filters are then merged per shard. Texts are compared only for documents whose
fingerprint occurs more than once, and duplicates are partially aggregated before the shuffle.
"""

from __future__ import annotations

from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import Batches, find_run_offsets
from docketry.llm.corpus import (
    hint_document_join,
    get_shuffle_partitions,
    materialize_and_clean_shuffle,
    select_document_texts,
)
from docketry.llm.quotient_filter import CountingQuotientFilter
from docketry.sources.scratch import discard

_BATCHES_PER_FILTER = 256
_FILTER_MERGE_BATCH_SIZE = 1024


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 60) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared after collapsing each run of ASCII whitespace to one space, and `text_sha256` is the digest of
    the normalized text. Each duplicate group keeps its smallest `doc_id`. Null and empty texts are treated as equal.
    See `corpus` for other edge cases. Lowering `fingerprint_bits` adds comparisons but never changes the result.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 1 to 60")
    # Single spaces are already normalized; skipping them saves one regex match per word.
    normalized = select_document_texts(docs).withColumn(
        "text", F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    digests = materialize_and_clean_shuffle(
        normalized.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    )
    fingerprints = digests.select(
        "doc_id",
        (_digest_bits(1) % get_shuffle_partitions(docs)).alias("shard"),
        F.shiftleft(_digest_bits(16), 64 - fingerprint_bits).alias("fingerprint"),
    )
    filters = fingerprints.drop("doc_id").mapInArrow(
        _build_filters, "shard long, filter binary"
    )
    filters_by_shard = filters.repartition("shard").sortWithinPartitions("shard")
    duplicate_fingerprints = materialize_and_clean_shuffle(
        filters_by_shard.mapInArrow(
            _find_duplicate_fingerprints, "shard long, fingerprint long"
        )
    )

    candidate_ids = fingerprints.join(
        duplicate_fingerprints, ["shard", "fingerprint"], "left_semi"
    ).select("doc_id")
    candidates = materialize_and_clean_shuffle(
        normalized.join(hint_document_join(candidate_ids), "doc_id", "left_semi")
    )
    groups = materialize_and_clean_shuffle(
        candidates.groupBy("text").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    verified = materialize_and_clean_shuffle(
        candidates.join(groups, "text").drop("text")
    )
    discard(duplicate_fingerprints, candidates, groups)
    return digests.join(verified, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "text_sha256",
    )


def _digest_bits(hex_start: int) -> Column:
    return F.conv(F.substring("text_sha256", hex_start, 15), 16, 10).cast("long")


def _build_filters(batches: Batches) -> Batches:
    while batch_chunk := list(islice(batches, _BATCHES_PER_FILTER)):
        rows = pa.concat_batches(batch_chunk).sort_by("shard")
        shards, fingerprints = rows["shard"].to_numpy(), rows[
            "fingerprint"
        ].to_numpy().view(np.uint64)
        offsets = find_run_offsets(shards)
        filters = [
            CountingQuotientFilter.of(fingerprints[start:stop]).to_bytes()
            for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {"shard": shards[offsets[:-1]], "filter": pa.array(filters, pa.binary())}
        )


def _find_duplicate_fingerprints(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        filters = (
            CountingQuotientFilter.from_bytes(shard_row["filter"])
            for shard_row in shard_rows
        )
        merged = next(filters)
        while filter_batch := list(islice(filters, _FILTER_MERGE_BATCH_SIZE)):
            merged = CountingQuotientFilter.merge([merged, *filter_batch])
        fingerprints, counts = merged.items()
        duplicates = fingerprints[counts > 1].view(np.int64)
        yield pa.record_batch(
            {"shard": np.full(len(duplicates), shard), "fingerprint": duplicates}
        )
