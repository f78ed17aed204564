import random
import re
from itertools import combinations

import pytest

from docketry.llm.decontamination import SpacedSeeds, flag_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_text,
    replace_random_words,
)
from tests.support import frame


def brute_force(text, items):
    words = re.findall(r"\w+", (text or "").lower())
    item_ids = set()
    overlap_positions = set()
    for item_id, item_text in items:
        item_words = re.findall(r"\w+", (item_text or "").lower())
        window_size, max_mismatches = (
            (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
        )
        for start in range(len(words) - window_size + 1) if window_size >= 7 else ():
            window = words[start : start + window_size]
            if any(
                sum(map(str.__ne__, window, item_words[i:])) <= max_mismatches
                for i in range(len(item_words) - window_size + 1)
            ):
                item_ids.add(item_id)
                overlap_positions.update(range(start, start + window_size))
    return bool(overlap_positions), sorted(item_ids - {None}), len(overlap_positions)


@pytest.mark.parametrize("seeds_per_pass", [10**7, 150])
def test_overlaps_match_brute_force(spark, seeds_per_pass):
    rng = random.Random(0)
    items = [
        (i, generate_text(rng, size)) for i, size in enumerate((13, 40, 25, 9, 7, 6))
    ]
    items += [
        items[1],
        (2, generate_text(rng, 15)),
        (None, generate_text(rng, 15)),
        (8, "la " * 30),
        (9, None),
        (10, ""),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000) + " " + items[1][1],
        items[1][1].replace(" ", ",\n").replace("k", "K"),
    ]
    for _, item_text in items[:-2]:
        texts += [
            item_text,
            item_text.split(" ", 1)[1],
            f"{item_text.rsplit(' ', 1)[0]} other",
        ]
        texts += [
            f"{generate_text(rng, 9)} {replace_random_words(rng, item_text, n)} {generate_text(rng, 9)}"
            for n in range(6)
        ]
    for n_changes in (2, 3):
        for changed_positions in combinations(range(13), n_changes):
            texts.append(
                " ".join(
                    "other" if i in changed_positions else word
                    for i, word in enumerate(items[0][1].split())
                )
            )

    texts, benchmark = assign_doc_ids(texts), frame(
        spark, "item_id bigint, text string", items
    )
    result = flag_contamination(
        documents(spark, texts), benchmark, seeds_per_pass=seeds_per_pass
    )
    expected = {doc_id: brute_force(text, items) for doc_id, text in texts.items()}
    assert (
        collect_by_id(result, "contaminated", "item_ids", "n_overlap_words") == expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("111111",))
