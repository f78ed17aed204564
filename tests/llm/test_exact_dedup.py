import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.exact_dedup import find_exact_duplicates
from docketry.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, assign_doc_ids, generate_text
from tests.support import collect_multiset

FINGERPRINTS = (
    st.integers(0, 2**64 - 1) | st.integers(0, 5) | st.integers(2**64 - 4, 2**64 - 1)
)


def run_reference_sql(docs):
    return Counter(
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(queries.EXACT_DUPLICATES_SQL)
        .fetchall()
    )


@given(st.lists(st.lists(FINGERPRINTS, max_size=80), min_size=1, max_size=5))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    serialized_filters = [
        CountingQuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized_filters)
    ).items()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


@pytest.mark.parametrize("fingerprint_bits", [2, 60])
def test_groups_only_exact_duplicates_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    rng = random.Random(0)
    whitespace_variants = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "a\xa0b",
        "A b",
        "a\x1cb",
        "ab",
    ]
    long_text = generate_text(rng, 50_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *whitespace_variants,
        *["hot"] * 200,
        long_text,
        long_text,
        long_text + "x",
        *(generate_text(rng, 1) for _ in range(400)),
    ]
    docs = documents(spark, assign_doc_ids(texts))
    assert collect_multiset(
        find_exact_duplicates(docs, fingerprint_bits)
    ) == run_reference_sql(docs)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_multiset(
        queries.exact_duplicates(spark, sample_dir)
    ) == run_reference_sql(docs)
