import hashlib
import os
import random
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketry.llm import bpe, pfor, queries
from docketry.llm.batches import with_buffered_output
from docketry.llm.token_files import TokenFile, read_token_files, write_token_files
from docketry.llm.vocabulary import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_text,
)

# Includes letters that are newer than the JVM's Unicode tables.
FRAGMENTS = [
    *" \n\t\r\xa0\x85　\x1c᠎.,'!<1aZé漢😀ࡰ\U0001e4d0",
    "  ",
    "'s",
    "'ll",
    "it",
    "<|endoftext|>",
]


def generate_edge_case_texts(n):
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(n)),
    ]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = assign_doc_ids(generate_edge_case_texts(1500))
    documents(spark, texts).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir), texts


def test_bpe_digests_match_reference_tokenizer(spark, corpus, tokenizer):
    corpus_dir, texts = corpus

    def compute_digests(ids):
        strings = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(string.encode()).hexdigest() for string in strings
        )

    actual = collect_by_id(
        queries.bpe_round_trip(spark, corpus_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: compute_digests(encode_token_ids(tokenizer, text))
        for doc_id, text in texts.items()
    }


def test_encode_preserves_order_of_non_broadcast_words(
    spark, corpus, vocabulary, tokenizer
):
    texts = corpus[1]
    original_conf = spark.conf.getAll
    actual = collect_by_id(
        bpe.encode(documents(spark, texts), vocabulary, broadcast_words=30), "ids"
    )
    assert actual == {
        doc_id: encode_token_ids(tokenizer, text) for doc_id, text in texts.items()
    }
    assert original_conf.items() <= spark.conf.getAll.items()


def test_encode_handles_word_hash_collisions(
    spark, corpus, vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda word: F.crc32(word) % 64)
    texts = corpus[1]
    actual = collect_by_id(
        bpe.encode(documents(spark, texts), vocabulary, broadcast_words=500), "ids"
    )
    assert actual == {
        doc_id: encode_token_ids(tokenizer, text) for doc_id, text in texts.items()
    }


def test_round_trips_reuse_cloned_session_and_sync_config(spark, vocabulary, settings):
    docs = documents(spark, {1: "one text"})
    encoded_df = bpe.encode(docs, vocabulary)
    settings({"spark.sql.shuffle.partitions": "3"})
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert encoded_df.sparkSession is decoded_df.sparkSession is not spark
    assert decoded_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert decoded_df.sparkSession.conf.get(
        "spark.sql.execution.arrow.maxBytesPerBatch"
    ) == str(2**31 - 1)
    assert collect_by_id(decoded_df, "text") == {1: "one text"}


def test_round_trip_udfs_consume_all_input_before_yielding(
    spark, vocabulary, tokenizer, settings, monkeypatch
):
    text = " ".join(map(str, range(12_000))) + " and so on" * 10_000
    docs = documents(spark, dict.fromkeys(range(30), text)).coalesce(1)
    original_map_in_arrow = type(docs).mapInArrow

    def checked_map_in_arrow(df, transform, schema):
        def checked_transform(batches):
            batch_iter = iter(batches)
            for result in transform(batch_iter):
                if next(batch_iter, None) is not None:
                    raise AssertionError(
                        "a result was sent while input was still arriving"
                    )
                yield result

        return original_map_in_arrow(df, checked_transform, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", checked_map_in_arrow)
    settings({"spark.sql.shuffle.partitions": "1"})
    actual = collect_by_id(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary), "ids", "text"
    )
    assert actual == dict.fromkeys(range(30), (encode_token_ids(tokenizer, text), text))


@pytest.mark.parametrize("memory", [1, 2**12, 2**26])
@pytest.mark.parametrize("sizes", [[], [0], [3, 0, 5000, 1]])
def test_buffered_output_preserves_batches_and_order(sizes, memory):
    batches = [pa.record_batch({"number": np.arange(size)}) for size in sizes]
    assert list(with_buffered_output(iter, memory)(iter(batches))) == batches


def test_buffered_output_uses_bounded_memory():
    batches = iter([pa.record_batch({"number": np.arange(2**14)})] * 256)
    tracemalloc.start()
    try:
        n_bytes = sum(
            batch.nbytes for batch in with_buffered_output(iter, 2**20)(batches)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_bytes == 2**25
    assert peak < 2**22


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, tokenizer
):
    rng = random.Random(2)
    sequences = [
        [],
        [50256],
        [127],
        [99_999, 64],
        *([rng.randrange(400) for _ in range(9)] for _ in range(200)),
    ]
    encoded_df = spark.createDataFrame(
        [(-1, None), (None, [1]), *enumerate(sequences)], "doc_id long, ids array<int>"
    )
    expected = {
        doc_id: tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(sequences)
    }
    assert collect_by_id(bpe.decode(encoded_df, vocabulary), "text") == {
        -1: "",
        **expected,
    }


def test_decodes_variable_length_rows_with_duplicate_doc_id_independently(
    spark, vocabulary, tokenizer
):
    sequences = [list(range(64, 64 + length)) for length in range(26)]
    encoded_df = spark.createDataFrame(
        [(1, ids) for ids in sequences], "doc_id long, ids array<int>"
    ).coalesce(1)
    actual = sorted(
        (row.ids, row.text) for row in bpe.decode(encoded_df, vocabulary).collect()
    )
    assert actual == [(ids, tokenizer.decode(ids)) for ids in sequences]


def test_encoding_distinct_words_matches_full_text_encoding(vocabulary, tokenizer):
    texts = generate_edge_case_texts(5000)
    ids, offsets = Encoder(vocabulary).encode_texts(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 99),
)
def test_pfor_blocks_round_trip(n, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    values = np.where(
        rng.random(n) < 0.05, rng.integers(2**32, size=n), rng.integers(2**bits, size=n)
    )
    assert pfor.unpack(*pfor.pack(values, percentile))[:n].tolist() == values.tolist()


def test_pfor_outlier_does_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[5] += 1000
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 2
    assert len(pfor.pack(values)[0]) == header_bytes + bit_plane_bytes + exception_bytes


def test_token_files_contain_all_documents_in_order(spark, corpus, tokenizer, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (corpus_dir, texts), expected, start = corpus, {}, 0
    for doc_id in sorted(texts):
        ids = np.array([*encode_token_ids(tokenizer, texts[doc_id]), 0], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert (
        collect_by_id(
            queries.token_file_round_trip(spark, corpus_dir),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_token_file_supports_random_access_and_is_not_overwritten(
    spark, tmp_path, vocabulary, tokenizer
):
    text = generate_text(random.Random(3), 500)
    docs = documents(spark, {7: text})
    ids = [*encode_token_ids(tokenizer, text), 2**32 - 1]
    write_token_files(docs, tmp_path, vocabulary, end_id=2**32 - 1)
    (path,) = tmp_path.glob("*.ids")
    assert TokenFile(pa.OSFile(str(path))).read(250, 640).tolist() == ids[250:640]
    assert collect_by_id(read_token_files(spark, tmp_path), "ids") == {
        7: np.array(ids, "<u4").tobytes()
    }
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(docs, tmp_path, vocabulary)
