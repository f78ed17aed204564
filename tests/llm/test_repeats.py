import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.bwt import bounded_lcp, build_suffix_array
from docketry.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_text,
    replace_random_words,
)


def brute_force(texts, length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return results


@given(st.lists(st.integers(0, 2), max_size=200), st.integers(1, 12))
def test_suffix_array_and_bounded_lcp_match_brute_force(letters, limit):
    text = [*letters, 3]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [bytes(text[start:]) for start in suffix_array]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    symbols = np.array(text, np.uint16)
    assert build_suffix_array(symbols).tolist() == suffix_array
    assert bounded_lcp(symbols[np.array(suffix_array) - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize(("length", "group_size"), [(100, 512), (100, 3), (17, 2)])
def test_remove_repeats_matches_brute_force(spark, length, group_size):
    rng = random.Random(length)
    base = generate_text(rng, 300)
    passage = "".join(rng.choices("abcdefgh", k=length))
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *[base] * 9,
            *(replace_random_words(rng, base, 6) for _ in range(12)),
            *(
                generate_text(rng, 20)
                + passage[: length - n_trimmed]
                + generate_text(rng, 20)
                for n_trimmed in (0, 0, 0, 1, 1, 5, 5, 5)
            ),
            *(
                passage,
                passage[:-1],
                passage[: length // 2],
                passage[length // 2 :],
                passage * 3,
            ),
            *(
                "ab " * 1500,
                "é" * (length // 2 + 1),
                "z" * length,
                "y" * (length + 1),
                generate_text(rng, 9000) + base,
            ),
            *("".join(rng.choices("01", k=400)) for _ in range(20)),
        ]
    )
    result = remove_repeats(documents(spark, texts), length, group_size)
    assert collect_by_id(result, "n_bytes", "spans", "kept") == brute_force(
        texts, length
    )


def test_repeated_spans_match_brute_force_on_sample_corpus(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in brute_force(
            dict(zip(table["doc_id"], table["text"])), 100
        ).items()
    }
    result = queries.repeated_spans(spark, sample_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
