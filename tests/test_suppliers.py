import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from docketry.jobs.corrections import merge_spellings
from docketry.operators import suppliers
from docketry.operators.typos import find_best_neighbor_rank, find_typo_pairs
from docketry.sources.tables import read_table
from tests.support import collect_multiset, frame, collect_rows


def bounded_edit_distance(a, b, max_distance=2):
    """Return the edit distance if it is at most `max_distance`, otherwise some value above `max_distance`."""
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b:
        return len(a) + len(b)
    if max_distance == 0:
        return 1
    return 1 + min(
        bounded_edit_distance(a[i:], b[j:], max_distance - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def find_similar_name_pairs(names):
    return [
        (a, b, distance)
        for a, b in combinations(sorted(names), 2)
        if (distance := bounded_edit_distance(a, b)) <= 2
    ]


def inject_typos(rng, name, alphabet):
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(name))
        name = (
            name[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + name[position + rng.randint(0, 1) :]
        )
    return name


@pytest.fixture(scope="module")
def tricky_names():
    """Generate edge-case names with repeated characters, edits at either end, or lengths of about 1,000 characters."""
    rng = random.Random(2)
    names = {"".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(150)}
    for base in (
        "abababababab",
        "société 🚚 frères",
        "x" * 30,
        "".join(rng.choices("abc ", k=1000)),
    ):
        names |= {base, *(inject_typos(rng, base, "abé🚚") for _ in range(25))}
    names |= {("remark " * 50)[:length] for length in range(55, 350)}
    for length in [14] * 120 + [*range(58, 72)] * 8:
        random_name = "".join(rng.choices("cde", k=length))
        names |= {random_name, inject_typos(rng, random_name, "cde")}
    return sorted(names)


def test_typo_pairs_are_exactly_those_within_two_edits(spark, tricky_names):
    pairs = find_typo_pairs(
        frame(spark, "name string", [(name,) for name in tricky_names])
    )
    assert sorted(collect_rows(pairs)) == find_similar_name_pairs(tricky_names)


def test_detects_typos_at_both_ends_of_long_name(spark):
    text = "".join(random.Random(9).choices("abcdé ", k=100_000))
    names = frame(spark, "name string", [(f"x{text}",), (f"{text}y",), (f"zzz{text}",)])
    assert collect_rows(find_typo_pairs(names), "distance") == [(2,)]


def test_best_neighbor_rank_matches_brute_force(spark, tricky_names):
    ranks = dict(
        zip(tricky_names, random.Random(4).sample(range(10_000), len(tricky_names)))
    )
    expected = {}
    for a, b, _ in find_similar_name_pairs(tricky_names):
        for name in (a, b):
            expected[name] = min(expected.get(name, ranks[name]), ranks[a], ranks[b])
    best_ranks = find_best_neighbor_rank(
        frame(spark, "name string, rank int", ranks.items())
    )
    assert dict(collect_rows(best_ranks, "name", "rank")) == expected


def test_similar_names_and_clusters_match_brute_force(spark, data_root):
    notes = read_table(spark, data_root / "sf0.01", "notes")
    counts = Counter(
        name.lower()
        for (name,) in collect_rows(notes, "supplier_name")
        if name is not None
    )
    pairs = find_similar_name_pairs(name for name in counts if len(name) >= 8)
    assert sorted(collect_rows(suppliers.find_similar_names(notes))) == [
        (a, b, d, counts[a], counts[b]) for a, b, d in pairs
    ]

    clusters = {name: {name} for name in counts}
    for a, b, _ in pairs:
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            name,
            counts[name],
            min(members, key=lambda n: (-counts[n], n)),
            len(members),
            sum(counts[n] for n in members),
        )
        for name, members in clusters.items()
    ]
    assert collect_multiset(suppliers.cluster_names(notes)) == Counter(expected)


def test_merge_spellings_updates_only_names_and_is_idempotent(
    spark, store, data_root, awkward_dir
):
    notes = read_table(spark, data_root / "sf0.01", "notes").union(
        read_table(spark, awkward_dir, "notes")
    )
    before = collect_rows(notes)
    counts = Counter(note[2] for note in before if note[2] is not None)
    spellings = defaultdict(list)
    for name in counts:
        alnum_chars = [
            c
            for c in unicodedata.normalize("NFD", name).lower()
            if unicodedata.category(c)[0] in "LN"
        ]
        spellings["".join(alnum_chars)].append(name)
    spellings.pop("")
    canonical_names = {
        name: min(variants, key=lambda n: (-counts[n], n))
        for variants in spellings.values()
        for name in variants
    }
    after = [
        (note_id, number, canonical_names.get(name, name), *rest)
        for note_id, number, name, *rest in before
    ]

    store.append_notes(notes)
    changes = merge_spellings(store)
    assert collect_multiset(changes) == Counter(
        (old[0], old[2], new[2]) for old, new in zip(before, after) if old != new
    )
    assert collect_multiset(store.notes(), *notes.columns) == Counter(after)
    assert merge_spellings(store).isEmpty()


def test_search_across_spellings_includes_transitive_matches(spark):
    names = [
        "Éts Vorlanquet",
        "ÉTS VORLANQUET",
        "Éts Vorlanqet",
        "Éts Volanqé",
        "Éts Volanqet",
    ]
    names += ["Éts Morrilior", "", None]
    notes = frame(
        spark, "notes", [(f"n{i}", "1", name) for i, name in enumerate(names)]
    )
    matches = suppliers.find_notes_across_spellings(
        notes, suppliers.cluster_names(notes), " Vorlanquet"
    )
    assert sorted(collect_rows(matches, "note_id", "cluster_name", "is_direct")) == [
        (f"n{i}", "éts vorlanquet", i < 2) for i in range(5)
    ]
