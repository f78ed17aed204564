import random

import pytest
from pyspark.sql import functions as F

from docketry.llm import line_dedup
from docketry.llm.edit_distance import banded_distance, character_sketch
from docketry.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_text,
)
from tests.support import frame, collect_rows


def apply_random_edits(rng, text, n_edits, alphabet="ab é😀"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits:
        return False
    first_mismatch = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if first_mismatch is None:
        return True
    return max_edits > 0 and any(
        is_within_edit_distance(
            a[first_mismatch + i :], b[first_mismatch + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(texts, max_edits, min_length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        retained_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            if not line.encode().strip():
                retained_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(
                min(len(line), len(other)) >= min_length
                and is_within_edit_distance(line, other, max_edits)
                for other in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        results[doc_id] = ("\n".join(retained_lines), len(lines), n_exact, n_near)
    return results


@pytest.mark.parametrize("bound", [0, 2, 5])
def test_banded_distance_matches_levenshtein(spark, bound):
    rng = random.Random(bound)
    originals = [
        "".join(rng.choices("ab é😀"[: rng.randint(2, 5)], k=rng.randint(0, 90)))
        for _ in range(1500)
    ]
    variants = [
        apply_random_edits(rng, text, rng.randint(0, bound + 3)) for text in originals
    ]
    pairs = frame(spark, "a string, b string", zip(originals, variants))
    a, b = F.col("a"), F.col("b")
    sketch_distance = F.bit_count(character_sketch(a).bitwiseXOR(character_sketch(b)))
    distance_columns = (
        banded_distance(a, b, bound).alias("banded"),
        F.levenshtein(a, b),
        sketch_distance,
    )
    for banded, levenshtein, hamming in collect_rows(pairs, *distance_columns):
        assert banded == min(levenshtein, bound + 1) and hamming <= 2 * levenshtein


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 20), (3, 4)])
def test_dedup_lines_matches_brute_force(spark, max_edits, min_length):
    rng = random.Random(max_edits)
    originals = [generate_text(rng, rng.randint(1, 9)) for _ in range(150)] + [
        "",
        "  ",
        "a" * 21,
        generate_text(rng, 1500),
    ]
    texts = [
        "\n".join(
            apply_random_edits(
                rng, rng.choice(originals), rng.randint(0, max_edits + 1)
            )
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(150)
    ]
    boilerplate = [
        f"This page was last changed by the user named {generate_text(rng, 1)}"
        for _ in range(60)
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *texts, *boilerplate, texts[0]])
    result = dedup_lines(documents(spark, texts), max_edits, min_length)
    actual = collect_by_id(result, "text", "n_lines", "n_exact_copies", "n_near_copies")
    assert actual == brute_force(texts, max_edits, min_length)


def test_finds_all_matches_in_skewed_and_salted_buckets(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_CROWDED_ABOVE", 4)
    monkeypatch.setattr(line_dedup, "_SLICE_GROWTH", 4)
    monkeypatch.setattr(line_dedup, "_LINES_PER_SALT", 5)
    rng = random.Random(0)
    # The lines hash to the same buckets, but few have more than one match, and matching lines may differ in length.
    texts = assign_doc_ids(
        [
            f"You are our visitor number {rng.randrange(10 ** rng.randint(5, 7))}"
            for _ in range(500)
        ]
    )
    expected = brute_force(texts, 2, 20)
    assert 50 < sum(n_near for *_, n_near in expected.values()) < 450
    actual = collect_by_id(
        dedup_lines(documents(spark, texts)),
        "text",
        "n_lines",
        "n_exact_copies",
        "n_near_copies",
    )
    assert actual == expected
