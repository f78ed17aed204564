"""Byte-pair encoding using a lookup table of the corpus's distinct words, and decoding using a table of token pieces.

Spark splits the texts into words, encodes each distinct word once, and joins its token ids back to every occurrence.
A fixed number of the most frequent words is broadcast. This removes all hot keys, and nearly all occurrences, from
the shuffle join that handles the remaining words.

The results of `encode` and `decode` belong to a copy of the caller's session, as do temporary views created from them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.batches import (
    Batches,
    to_binary_column,
    flatten_binary_column,
    with_buffered_output,
    to_list_column,
    sizes_to_offsets,
    unpack_binary_column,
    rebatch_by_group,
)
from docketry.llm.corpus import materialize_and_clean_shuffle, select_document_texts
from docketry.llm.vocabulary import Encoder, Vocabulary
from docketry.sources.scratch import discard

_LATIN_1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# Matches whitespace and the text after it, up to the next whitespace or to punctuation after leading letters.
# It also matches the empty string at the end, so that every text has a word. The first two branches are fast paths.
_WORD_PATTERN = rf" [{_LATIN_1_LETTERS}]+(?=[ .,])|[.,](?=[ \n])|(?U)\s*(?:\p{{L}}+(?:(?=[!-/:-@])|\S*)|\S*)"
_MAX_BROADCAST_WORD_BYTES = 32
_KEYS_PER_ROW = 8
_SMALL_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2**15,
}
_SESSION_CACHE_ATTRIBUTE = "_docketry_small_row_session"


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, broadcast_words: int = 500_000
) -> DataFrame:
    """Return `doc_id` and token `ids` for each document, matching the tokenizer's output without added special tokens.

    Null or empty text produces no ids, and a literal special token in the text is encoded as its id. At most
    `broadcast_words` words of up to 32 bytes are broadcast; this limit does not affect the result. See `corpus` for
    other input edge cases.
    """
    docs_df = select_document_texts(docs_df)
    word_table_df = materialize_and_clean_shuffle(build_word_table(docs_df, vocabulary))
    frequent_words_df = materialize_and_clean_shuffle(
        _select_frequent_words(word_table_df, broadcast_words)
    )
    frequent_keys_df = F.broadcast(
        frequent_words_df.select(F.col("word").alias("known"))
    )
    rare_positions_df = docs_df.select("doc_id", _explode_words()).join(
        frequent_keys_df,
        _word_join_condition(F.col("word"), F.col("known")),
        "left_anti",
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    rare_ids_df = materialize_and_clean_shuffle(
        rare_positions_df.join(word_table_df, "word")
        .groupBy("doc_id")
        .agg(ordered_ids.alias("rare_ids"))
    )
    discard(word_table_df)

    rare_ids = F.coalesce("rare_ids", F.array())
    doc_words_df = docs_df.join(rare_ids_df, "doc_id", "left").select(
        "doc_id", _split_words().alias("keys"), rare_ids.alias("extra")
    )
    # The dtype's maximum value is never a valid token id, so it serves as the placeholder for a rare word.
    id_type = vocabulary.id_type
    placeholder_id = np.array(np.iinfo(id_type).max, id_type)

    def replace_placeholders(batches: Batches) -> Batches:
        for batch in _regroup_lookup_results(batches):
            ids, offsets = unpack_binary_column(batch["values"], id_type)
            rare_word_ids, rare_word_offsets = unpack_binary_column(
                batch["extra"].flatten(), id_type
            )
            sizes = np.ones(len(ids), np.int64)
            sizes[ids == placeholder_id] = np.diff(rare_word_offsets)
            ids = np.repeat(ids, sizes)
            ids[ids == placeholder_id] = rare_word_ids
            ids = to_list_column(ids.astype(np.int32), sizes_to_offsets(sizes)[offsets])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return _map_small_rows(
        _broadcast_lookup(
            doc_words_df,
            frequent_words_df,
            placeholder_id.tobytes(),
            _word_join_condition,
        ),
        replace_placeholders,
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text` for each row of `encoded_df`, including special tokens.

    Null or empty ids produce empty text, unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    Rows with a duplicate `doc_id` are decoded separately, and rows with a null `doc_id` are dropped. Only the
    vocabulary is broadcast.
    """
    pieces = vocabulary.pieces()
    piece_table = pa.table(
        {
            "id": pa.array(pieces.keys(), pa.int32()),
            "piece": pa.array(pieces.values(), pa.binary()),
        }
    )
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    keys_df = encoded_df.select(
        F.col("doc_id").cast("long"), ids.alias("keys"), ids.alias("extra")
    )
    joined_df = _broadcast_lookup(
        keys_df.filter("doc_id IS NOT NULL"),
        materialize_and_clean_shuffle(
            encoded_df.sparkSession.createDataFrame(piece_table)
        ),
        b"",
    )
    return _map_small_rows(
        joined_df, _decode_text_batches, "doc_id long, ids array<int>, text string"
    )


def _word_join_condition(word: Column, known: Column) -> Column:
    """Build an exact-match condition whose only join key is a numeric hash, which Spark looks up faster than a string.

    The words themselves are compared with a range predicate, because `==` would make them part of the join key.
    """
    return (F.xxhash64(word) == F.xxhash64(known)) & word.between(known, known)


def _broadcast_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    default_value: bytes,
    join_condition: Callable[[Column, Column], Column] = eq,
) -> DataFrame:
    """Join each row's `keys` array to a broadcast key-to-bytes lookup table; unmatched keys get `default_value`.

    Per-row overhead far exceeds the cost of a hash probe, so each output row concatenates the `values` of several
    keys. Each input row produces at least one output row, and only the first carries the input's `extra`, which must
    not be null.
    """
    start = F.col("start")
    slots = range(_KEYS_PER_ROW)
    df = df.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.size("keys"), F.lit(_KEYS_PER_ROW))).alias(
            "start"
        ),
    )
    keys = (F.get("keys", start + slot).alias(f"key_{slot}") for slot in slots)
    df = df.select("doc_id", F.when(start == 0, F.col("extra")).alias("extra"), *keys)
    values = []
    for slot in slots:
        key_col = f"key_{slot}"
        lookup_key_col = f"known_{slot}"
        value_col = f"value_{slot}"
        df = df.join(
            F.broadcast(lookup_df.toDF(lookup_key_col, value_col)),
            join_condition(F.col(key_col), F.col(lookup_key_col)),
            "left",
        )
        values.append(
            F.coalesce(value_col, F.nvl2(key_col, F.lit(default_value), F.lit(b"")))
        )
    return df.select("doc_id", "extra", F.concat(*values).alias("values"))


def _regroup_lookup_results(batches: Batches) -> Batches:
    """Regroup the output of `_broadcast_lookup` into one row per input row.

    Broadcast joins preserve row order, so no shuffle is needed.
    """
    for batch in rebatch_by_group(batches, "doc_id"):
        group_starts = np.flatnonzero(batch["extra"].is_valid())
        data, offsets = flatten_binary_column(batch["values"])
        values = to_binary_column(data, offsets[np.append(group_starts, len(batch))])
        yield batch.select(["doc_id", "extra"]).take(group_starts).append_column(
            "values", values
        )


def _map_small_rows(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` in a copy of the session that limits Arrow batches by row count only.

    Otherwise Spark recomputes the whole batch's byte size after each row, which costs more than writing the row when
    it holds only a few words or tokens. The caller's session configuration is unchanged.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    small_row_session = _get_small_row_session(spark)
    df.createGlobalTempView(view_name)
    try:
        view_df = small_row_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return view_df.mapInArrow(with_buffered_output(transform), schema)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_small_row_session(spark: SparkSession) -> SparkSession:
    """Return the cached copy of the session, synced with its current settings plus the small-row overrides.

    The copy is reused because executors initialize each new session from scratch.
    """
    small_row_session = (
        getattr(spark, _SESSION_CACHE_ATTRIBUTE, None) or spark.newSession()
    )
    for session in (spark, small_row_session):
        setattr(session, _SESSION_CACHE_ATTRIBUTE, small_row_session)
    settings = spark.conf.getAll | _SMALL_ROW_SETTINGS
    for key in filter(
        spark.conf.isModifiable, small_row_session.conf.getAll.keys() - settings.keys()
    ):
        small_row_session.conf.unset(key)
    for key in filter(spark.conf.isModifiable, settings):
        small_row_session.conf.set(key, settings[key])
    return small_row_session


def _decode_text_batches(batches: Batches) -> Batches:
    for batch in _regroup_lookup_results(batches):
        decoded = [
            text.decode(errors="replace") for text in batch["values"].to_pylist()
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": batch["extra"], "text": decoded}
        )


def build_word_table(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` in the texts with its `count` and token `ids`, packed as `Vocabulary.id_type`."""
    vocabulary_broadcast = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def add_token_ids(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary_broadcast.value)
        for batch in batches:
            yield batch.append_column("ids", encoder.encode_words(batch["word"]))

    # Grouping by a binary key bypasses Spark's small first-level hash map, which a corpus overflows immediately.
    word_counts_df = (
        docs_df.select(_explode_words())
        .groupBy(F.col("word").cast("binary").alias("word"))
        .count()
    )
    word_counts_df = word_counts_df.withColumn("word", F.col("word").cast("string"))
    return word_counts_df.mapInArrow(
        with_buffered_output(add_token_ids), "word string, count long, ids binary"
    )


def _split_words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)


def _explode_words() -> Column:
    return F.posexplode(_split_words()).alias("position", "word")


def _select_frequent_words(word_table_df: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` frequent short words, using a histogram of at most 2**15 bins to avoid a single-task sort."""
    rank = F.floor(8 * F.log2("count")) * 64 + F.pmod(F.xxhash64("word"), F.lit(64))
    ranked_df = word_table_df.filter(
        F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    ).withColumn("rank", rank)
    cutoff_rank = -1
    for bin_rank, n_words in sorted(
        ranked_df.groupBy("rank").agg(F.count("*")).collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            cutoff_rank = bin_rank
            break
    # Sorting by count keeps frequent words adjacent in memory, so most lookups hit the CPU cache.
    return (
        ranked_df.filter(F.col("rank") > cutoff_rank)
        .sortWithinPartitions(F.desc("count"))
        .select("word", "ids")
    )
