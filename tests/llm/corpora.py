"""Helpers for building small synthetic test corpora."""

import random

from tests.support import frame, collect_rows

_SYLLABLES = ["ka", "lo", "mi", "ren", "té", "sul", "an", "vo", "ßi", "pe", "du", "or"]

# Common edge cases: null, empty, blank, unusual whitespace, multibyte characters and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\x00\x0b\x1c\x85\xa0  x\r\n",
    "😀 漢字 é́ İ",
    "x" * 3000,
]


def generate_text(rng, n_words):
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng, text, n_words):
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_words):
        words[pos] = generate_text(rng, 1) + "q"
    return " ".join(words)


def assign_doc_ids(texts, seed=0):
    """Key the texts by random IDs that are non-contiguous, may be negative and do not follow row order."""
    return dict(
        zip(random.Random(seed).sample(range(-20, 10 * len(texts)), len(texts)), texts)
    )


def documents(spark, texts_by_id, n_partitions=3):
    return frame(spark, "doc_id bigint, text string", texts_by_id.items()).repartition(
        n_partitions, "doc_id"
    )


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by `doc_id`, asserting exactly one row per document."""
    rows = collect_rows(df, "doc_id", *columns)
    values_by_id = {
        doc_id: values[0] if len(values) == 1 else tuple(values)
        for doc_id, *values in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def with_conflicting_columns(docs):
    """Add columns whose names collide with those the operators use internally."""
    names = "row rank count id ids line line_numbers place score predicted keys start position word seed contaminated"
    return docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in names.split()), "map(1, 2) AS `a.b`"
    )
