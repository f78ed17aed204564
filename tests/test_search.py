import random
import re
import sys
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from docketry.functions.terms import InvalidTermError
from docketry.functions.text import WHITESPACE, strip
from docketry.operators import bulk_search, search
from docketry.sources.tables import read_table
from tests.support import at, collect_multiset, frame, get_executed_plan, collect_rows


def test_strip_matches_python_str_strip(spark):
    assert set(WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    texts = [
        f"{WHITESPACE}BL  1{WHITESPACE}",
        "\N{ZERO WIDTH SPACE}a ",
        WHITESPACE,
        None,
    ]
    stripped = frame(spark, "text string", [(text,) for text in texts]).select(
        strip("text")
    )
    assert collect_rows(stripped) == [((text or "").strip(),) for text in texts]


@pytest.mark.parametrize(
    ("term", "name", "found"),
    [
        (" éts\t", "ÉTS Martin", True),
        ("societe", "Société", False),
        ("x' OR '1'='1", "anyone", False),
        ("bl_1", "BL-1", True),
        ("bl_1", "BL\n1", True),
        ("a_b", "a🚚b", True),
        (r"bl\_1", "BL-1", False),
        (r"bl\_1", "BL_1", True),
        ("a%c", "xabbcx", True),
        ("a%c", "cba", False),
        ("a.%", "ab", False),
        ("(a[%$", "(a[ $", True),
        ("100\\", "pure 100%", True),
        ("100\\", "100% pure", False),
        ("a\\\\_", "a\\b", True),
        ("ΟΔΟΣ", "ΟΔΟΣ", True),
        ("İ", "İzmir", True),
        ("%", "", True),
        ("%", None, False),
        ("  ", None, True),
        (None, None, True),
    ],
)
def test_search_term_matching(spark, term, name, found):
    notes = frame(spark, "notes", [("n", name, name)])
    assert search.filter_by_supplier(notes, term).isEmpty() != found
    assert search.filter_by_number(notes, term).isEmpty() != found


def test_rejects_invalid_escape_sequence(spark):
    with pytest.raises(InvalidTermError):
        search.filter_notes(frame(spark, "notes", []), number=r"a\b")


def test_many_wildcards_do_not_hang_on_long_text(spark):
    notes = frame(spark, "notes", [("n", "1", "z" + "e " * 3000)])
    assert search.filter_by_supplier(notes, "e%" * 12 + "z").isEmpty()
    assert not search.filter_by_supplier(notes, "e_" * 2500).isEmpty()


def test_search_returns_latest_fifty_notes_in_order(spark):
    notes = [
        (f"n{i:02}", "BL-1", "Acme", date(2025, 1, 1), at(i // 2)) for i in range(53)
    ] + [("a", "BL-1", "Acme")]
    attachments = [(f"p{i}", "n52", f"/pages/n52_{i}_p{i}.jpg") for i in (10, 2)] + [
        ("q", "n52", "/pages/a scan.jpg")
    ]
    hits = search.search_notes(
        frame(spark, "notes", notes),
        frame(spark, "attachments", attachments),
        "acme",
        "bl",
    )
    result = collect_rows(hits, "hit_no", "note_id", "paths", "n_results")
    assert result[0] == (
        1,
        "n52",
        ["/pages/n52_2_p2.jpg", "/pages/n52_10_p10.jpg", "/pages/a scan.jpg"],
        50,
    )
    assert result[1:3] == [(2, "n50", [], 50), (3, "n51", [], 50)]
    assert result[-1] == (50, "n02", [], 50)


@pytest.mark.parametrize(("limit", "n_results"), [(0, 0), (1200, 1200), (None, 1500)])
def test_limit_returns_prefix_of_full_results(spark, limit, n_results):
    notes = frame(
        spark, "notes", [(f"n{i}", "1", "Acme", None, at(-i)) for i in range(1500)]
    )
    hits = search.search_notes(notes, frame(spark, "attachments", []), limit=limit)
    assert collect_rows(hits, "hit_no", "note_id", "n_results") == [
        (i + 1, f"n{i}", n_results) for i in range(n_results)
    ]


def test_latest_notes_queries_avoid_full_sort(spark, data_root):
    notes = read_table(spark, data_root / "sf0.01", "notes")
    assert "TakeOrderedAndProject" in get_executed_plan(search.get_latest_notes(notes))
    assert re.search(
        r"WindowGroupLimit .* 50, Partial",
        get_executed_plan(search.get_latest_notes_by_group(notes, ["supplier_name"])),
    )


def test_note_id_filter_is_pushed_down_to_attachments_scan(spark, data_root):
    notes, attachments = (
        read_table(spark, data_root / "sf0.01", table)
        for table in ("notes", "attachments")
    )
    plan = get_executed_plan(search.search_notes(notes, attachments, "éts"))
    assert "PushedFilters: [In(note_id" in plan
    assert "Python" not in plan


def test_bulk_search_matches_brute_force_join(spark):
    rng = random.Random(11)

    def random_text(alphabet, max_length):
        return rng.choice(
            [
                None,
                *(
                    "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
                    for _ in range(9)
                ),
            ]
        )

    def random_term():
        suffix = (rng.choice(notes)[rng.choice([1, 2])] or "")[rng.randrange(3) :]
        return rng.choice(
            ["", "", suffix, random_text("abÉ%_\\", 4), random_text("ab%", 7)]
        )

    notes = [
        (
            f"n{i}",
            random_text("aab_\\", 18),
            random_text("aAbbé% ", 18),
            None,
            rng.choice([None, at(i % 9)]),
        )
        for i in range(120)
    ]
    requests = frame(
        spark,
        "search_requests",
        [(i, at(), random_term(), random_term()) for i in range(400)],
    )
    notes = frame(spark, "notes", notes)

    def matches_term(term_col, field_col):
        pattern = F.concat(F.lit("%"), F.lower(strip(term_col)), F.lit("%"))
        return (pattern == "%%") | F.like(F.lower(field_col), pattern)

    valid_ids = {
        request_id
        for request_id, *terms in collect_rows(
            requests, "request_id", "supplier_term", "number_term"
        )
        if all(
            re.fullmatch(r"([^\\]|\\[\\%_])*", (term or "").strip() + "%")
            for term in terms
        )
    }
    matches = requests.filter(F.col("request_id").isin(valid_ids)).join(
        notes,
        matches_term("supplier_term", "supplier_name")
        & matches_term("number_term", "note_number"),
    )
    counts, expected = Counter(), Counter()
    sorted_matches = matches.orderBy(F.desc_nulls_last("entered_at"), "note_id")
    for request_id, note_id in collect_rows(sorted_matches, "request_id", "note_id"):
        counts[request_id] += 1
        if counts[request_id] <= 3:
            expected[request_id, counts[request_id], note_id] = 1

    hits = bulk_search.answer_searches(
        requests, notes, frame(spark, "attachments", []), limit=3
    )
    assert collect_multiset(hits, "request_id", "hit_no", "note_id") == expected
    totals = dict(
        collect_rows(
            bulk_search.count_search_results(requests, notes), "request_id", "n_matches"
        )
    )
    assert totals == {i: counts[i] if i in valid_ids else None for i in range(400)}
    assert 0 < len(counts) < len(valid_ids) < 400


def test_bulk_search_matches_term_at_any_offset_in_long_text(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 200)))
    terms = [
        text[start : start + length]
        for length in (1, 4, 12)
        for start in range(len(text))
    ]
    requests = frame(
        spark, "search_requests", [(i, at(), term) for i, term in enumerate(terms)]
    )
    counts = bulk_search.count_search_results(
        requests, frame(spark, "notes", [("n", None, text)])
    )
    assert collect_multiset(counts, "n_matches") == {(1,): len(terms)}


def test_suggests_corrections_for_unmatched_terms(spark):
    names = [
        "Éts Vorlanquet",
        "Éts Vorlanquet",
        "SARL Morlanquet",
        "Corsanoy Frères",
        None,
    ]
    notes = frame(
        spark, "notes", [(f"n{i}", "1", name) for i, name in enumerate(names)]
    )
    terms = [
        "torlanquet",
        " TORLANQUET",
        "corsanoy freres",
        "vorlan",
        "nobody at all",
        "a\\b",
        "",
        None,
    ]
    requests = frame(
        spark, "search_requests", [(i, at(), term) for i, term in enumerate(terms)]
    )
    assert sorted(
        collect_rows(bulk_search.suggest_supplier_terms(requests, notes))
    ) == [
        ("corsanoy freres", 1, "corsanoy frères"),
        ("nobody at all", 1, None),
        ("torlanquet", 2, "vorlanquet"),
    ]


def test_suggests_nearest_match_for_short_terms_only_when_similar(spark):
    names = ["Martin", "Martel", "Martel", "Fétèlax", "Bolt"]
    notes = frame(
        spark, "notes", [(f"n{i}", "1", name) for i, name in enumerate(names)]
    )
    expected = {
        "martim": "martin",
        "ftéèlax": "fétèlax",
        "bokt": "bolt",
        "bxxt": None,
        "qzw": None,
        "xq": None,
    }
    requests = frame(
        spark, "search_requests", [(i, at(), term) for i, term in enumerate(expected)]
    )
    assert (
        dict(
            collect_rows(
                bulk_search.suggest_supplier_terms(requests, notes),
                "term",
                "suggestion",
            )
        )
        == expected
    )
