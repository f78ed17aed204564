import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.batches import sizes_to_offsets
from docketry.llm.divide_skip import InvertedIndex
from docketry.llm.jaccard import jaccard_classes
from docketry.llm.shared_keys import find_shared_keys
from docketry.llm.shingles import shingle_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_text,
    replace_random_words,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts, width, threshold_percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components, n_links = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for (id_a, set_a), (id_b, set_b) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if set_a and 100 * len(set_a) >= threshold_percent * len(set_b):
            overlap = len(set_a & set_b)
            if 100 * overlap >= threshold_percent * (len(set_a) + len(set_b) - overlap):
                n_links.update((id_a, id_b))
                merged = components[id_a] | components[id_b]
                components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in texts
    }


ELEMENTS = st.sets(st.integers(0, 14), min_size=1)


@given(
    st.lists(ELEMENTS, min_size=1, max_size=40),
    ELEMENTS,
    st.integers(1, 8),
    st.integers(0, 5),
)
def test_divide_skip_finds_sets_meeting_min_overlap(
    sets, query, min_overlap, n_skipped
):
    index = InvertedIndex(
        np.array([e for elements in sets for e in elements]),
        sizes_to_offsets([len(elements) for elements in sets]),
    )
    candidate_ids = range(n_skipped, len(sets) - n_skipped // 2)
    expected = {
        i: len(sets[i] & query)
        for i in candidate_ids
        if len(sets[i] & query) >= min_overlap
    }
    assert (
        dict(zip(*index.search(np.array(list(query)), min_overlap, candidate_ids)))
        == expected
    )


def test_hot_and_rare_keys_are_counted_exactly(spark):
    rng = random.Random(0)
    texts = assign_doc_ids([f"hot {generate_text(rng, 30)}" for _ in range(300)])
    shingle_sets = {doc_id: shingles(text, 1) for doc_id, text in texts.items()}
    counts = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    actual = collect_by_id(
        find_shared_keys(documents(spark, texts), partial(shingle_hashes, width=1)),
        "n_keys",
        "counts",
    )
    assert {
        doc_id: (n, np.frombuffer(packed, np.int64).tolist())
        for doc_id, (n, packed) in actual.items()
    } == {
        doc_id: (
            len(shingle_set),
            sorted(counts[s] for s in shingle_set if counts[s] > 1),
        )
        for doc_id, shingle_set in shingle_sets.items()
    }


def make_near_duplicate_corpus(width, threshold_percent):
    rng = random.Random(width)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 9000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    unique_words = [f"w{number}" for number in range(100 + width - 1)]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *edit_chain,
            *[base_text, base_text.replace("k", "K").replace(" ", "\t\n")] * 4,
            *(
                replace_random_words(rng, base_text, rng.randint(1, 3))
                for _ in range(60)
            ),
            *(f"{base_text} {generate_text(rng, size)}" for size in range(1, 60, 3)),
            *(
                " ".join(unique_words[: size + width - 1])
                for size in (
                    100,
                    threshold_percent,
                    threshold_percent * threshold_percent // 100 - 1,
                )
            ),
            *(
                long_text,
                replace_random_words(rng, long_text, 20),
                "a b",
                "A  b",
                "a b c",
                "É b",
                "é b",
                "a\xa0b",
                "a\0 b",
            ),
        ]
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_size"), [(3, 90, 7), (5, 80, 512), (1, 50, 20)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, block_size
):
    texts = make_near_duplicate_corpus(width, percent)
    result = jaccard_classes(documents(spark, texts), width, percent / 100, block_size)
    assert collect_by_id(
        result, "n_shingles", "component_id", "n_links"
    ) == brute_force(texts, width, percent)


def test_components_without_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_corpus(3, 90)
    # With blocks this small, most links connect non-adjacent blocks.
    result = jaccard_classes(
        documents(spark, texts), 3, 0.9, block_size=2, count_links=False
    )
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    expected = {
        doc_id: values[:2] for doc_id, values in brute_force(texts, 3, 90).items()
    }
    assert collect_by_id(result, "n_shingles", "component_id") == expected


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    actual = collect_by_id(
        queries.near_duplicate_classes(spark, sample_dir),
        "n_shingles",
        "component_id",
        "n_links",
    )
    assert actual == brute_force(dict(zip(table["doc_id"], table["text"])), 3, 90)
