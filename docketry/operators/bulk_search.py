"""Batch evaluation of search requests without a cross join between searches and notes.

Each distinct term is matched once against the distinct texts of its search field (`box`). A text
can only match if it contains every literal n-gram (`piece`) of the term, so the rarest n-gram is
used as the blocking key of an equi-join, and the term is only tested on the resulting candidates.
Notes are then pre-aggregated, to a count or to the latest N, per number term and supplier.
Searches join only to those groups, so their cost does not grow with a supplier's note count.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions import terms
from docketry.functions.paths import stable_id
from docketry.functions.text import strip
from docketry.operators.pages import with_page_count
from docketry.operators.search import RESULT_LIMIT, get_latest_notes_by_group
from docketry.operators.suppliers import closest_known, count_notes_by_name
from docketry.sources.scratch import frees_scratch, materialize
from docketry.sources.tables import repartition_small_scan

# Each literal segment is split into n-grams of the largest of these lengths that fits.
_NGRAM_LENGTHS = [0, 1, 2, 3, 4, 6, 8, 12]
# Sample one text in this many to estimate n-gram frequency. Any n-gram is a valid blocking key, so this only affects speed.
_RARITY_STEP = 10
# Indexing into a string is a linear scan, so long texts are first split into overlapping chunks of this length.
_CHUNK_SIZE = 64

_SEARCH_FIELDS = ["supplier", "number"]
_GROUP_COLUMNS = ["number_term", "supplier"]

# Aggregates notes by the given key columns. It must also accept its own output for re-aggregation.
Reducer = Callable[[DataFrame, list[str]], DataFrame]


@frees_scratch
def answer_searches(
    requests: DataFrame,
    notes: DataFrame,
    attachments: DataFrame,
    limit: int = RESULT_LIMIT,
) -> DataFrame:
    """Return `request_id`, `hit_no`, `note_id` and `n_pages` for the latest matches of each request.

    Invalid and unmatched requests produce no rows.
    """
    requests = _with_patterns(requests)
    matches = _match_searches(
        requests, notes, lambda df, keys: get_latest_notes_by_group(df, keys, limit)
    )
    hits = get_latest_notes_by_group(
        matches.select("search_key", "note_id", "entered_at"), ["search_key"], limit
    )
    # Collect each search's hits into one row to avoid skew, even if a third of the requests are identical.
    hit_list = F.collect_list(F.struct("hit_no", "note_id", "n_pages")).alias("answer")
    results = materialize(
        with_page_count(hits, attachments).groupBy("search_key").agg(hit_list)
    )
    with_results = repartition_small_scan(requests).join(results, "search_key", "left")
    return with_results.select("request_id", F.inline(F.coalesce("answer", F.array())))


@frees_scratch
def count_search_results(
    requests: DataFrame, notes: DataFrame, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return `request_id`, `outcome` (invalid, no_match, complete or truncated), `n_matches` and `n_shown`."""
    requests = _with_patterns(requests)
    totals = materialize(
        _sum_note_counts(
            _match_searches(requests, notes, _sum_note_counts), ["search_key"]
        )
    )
    n_matches = F.coalesce("n_notes", F.lit(0))
    is_valid = F.col("valid")
    outcome = (
        F.when(~is_valid, "invalid")
        .when(n_matches == 0, "no_match")
        .when(n_matches <= limit, "complete")
    )
    return requests.join(totals, "search_key", "left").select(
        "request_id",
        outcome.otherwise("truncated").alias("outcome"),
        F.when(is_valid, n_matches).alias("n_matches"),
        F.when(is_valid, F.least(n_matches, F.lit(limit))).alias("n_shown"),
    )


@frees_scratch
def suggest_supplier_terms(requests: DataFrame, notes: DataFrame) -> DataFrame:
    """Suggest a correction for each supplier term with no matches. Returns `term`, `n_requests` and `suggestion`.

    The suggestion is the most frequent name, or word of a name, that fuzzy-matches the term; null if none does.
    """
    term_counts = materialize(
        count_notes_by_name(requests, F.lower(strip("supplier_term"))).toDF(
            "name", "n_requests"
        )
    )
    supplier_requests = term_counts.selectExpr(
        "name AS request_id", "name AS supplier_term", "'' AS number_term"
    )
    outcomes = count_search_results(supplier_requests, notes)
    unmatched = materialize(
        outcomes.filter("outcome = 'no_match'").selectExpr("request_id AS name")
    )
    name_counts = count_notes_by_name(notes, F.lower("supplier_name"))
    words = F.regexp_extract_all("name", F.lit(r"[\p{L}\p{M}]{4,}"), 0)
    vocabulary = name_counts.withColumn(
        "name", F.explode(F.array_distinct(F.array_append(words, F.col("name"))))
    )
    suggestions = term_counts.join(unmatched, "name").join(
        closest_known(unmatched, vocabulary), "name", "left"
    )
    return suggestions.selectExpr(
        "name AS term", "n_requests", "lookalike AS suggestion"
    )


def _sum_note_counts(notes: DataFrame, keys: list[str]) -> DataFrame:
    return notes.groupBy(*keys).agg(F.sum("n_notes").alias("n_notes"))


def _with_patterns(requests: DataFrame) -> DataFrame:
    """Return each request's two patterns, a `valid` flag and a `search_key` shared by identical searches."""
    supplier = terms.term_pattern("supplier_term")
    number = terms.term_pattern("number_term")
    patterns = requests.select(
        "request_id", supplier.alias("supplier_pattern"), number.alias("number_pattern")
    )
    return patterns.withColumns(
        {
            "valid": terms.is_valid_pattern("supplier_pattern")
            & terms.is_valid_pattern("number_pattern"),
            "search_key": stable_id(
                "search",
                F.length("supplier_pattern"),
                "supplier_pattern",
                "number_pattern",
            ),
        }
    )


def _match_searches(
    requests: DataFrame, notes: DataFrame, reducer: Reducer
) -> DataFrame:
    """Join each distinct valid search to the aggregated rows it matches, using hashed terms and texts as join keys."""
    searches = (
        requests.filter("valid")
        .select("search_key", "supplier_pattern", "number_pattern")
        .distinct()
    )
    texts = notes.withColumns(
        {"supplier": F.lower("supplier_name"), "number": F.lower("note_number")}
    )
    texts = texts.selectExpr(*_SEARCH_FIELDS, "note_id", "entered_at", "1L AS n_notes")
    patterns = (
        searches.toDF("search_key", *_SEARCH_FIELDS)
        .unpivot([], _SEARCH_FIELDS, "box", "pattern")
        .filter("pattern != ''")
    )
    matches = _match_texts(
        patterns.distinct(),
        texts.unpivot([], _SEARCH_FIELDS, "box", "text").filter("text IS NOT NULL"),
    )
    suppliers, numbers = (
        matches.filter(F.col("box") == field).drop("box").toDF(f"{field}_term", field)
        for field in _SEARCH_FIELDS
    )

    # A blank term matches every note, even one whose text is null.
    blank_supplier, blank_number = (
        _hash_key(F.lit(field), F.lit("")) for field in _SEARCH_FIELDS
    )
    hashed = texts.withColumns(
        {field: _hash_key(F.lit(field), field) for field in _SEARCH_FIELDS}
    )
    by_term = (
        hashed.join(numbers, "number")
        .unionByName(hashed.withColumn("number_term", blank_number))
        .drop("number")
    )
    groups = materialize(reducer(by_term, _GROUP_COLUMNS))
    number_groups = reducer(groups, ["number_term"])

    term_keys = (
        _hash_key(F.lit(field), f"{field}_pattern").alias(f"{field}_term")
        for field in _SEARCH_FIELDS
    )
    searches = searches.select("search_key", *term_keys)
    without_supplier = searches.filter(F.col("supplier_term") == blank_supplier).join(
        number_groups, "number_term"
    )
    with_supplier = _match_supplier_groups(
        searches, suppliers, groups.select(*_GROUP_COLUMNS).distinct()
    ).join(groups, _GROUP_COLUMNS)
    return with_supplier.unionByName(without_supplier, allowMissingColumns=True)


def _match_supplier_groups(
    searches: DataFrame, suppliers: DataFrame, groups: DataFrame
) -> DataFrame:
    """Find the suppliers matching both terms of each search: join on the more selective term, semi-join on the other."""
    lookups = {"supplier_term": suppliers, "number_term": groups}
    supplier_counts = materialize(
        suppliers.union(groups).toDF("term", "supplier").groupBy("term").count()
    )
    for term in lookups:
        searches = searches.join(supplier_counts.toDF(term, f"{term}_size"), term)
    supplier_first = F.col("supplier_term_size") <= F.col("number_term_size")
    matches = [
        searches.filter(condition)
        .join(lookups[term], term)
        .join(lookups[other_term], [other_term, "supplier"], "left_semi")
        for condition, (term, other_term) in zip(
            (supplier_first, ~supplier_first), permutations(lookups)
        )
    ]
    return (
        matches[0]
        .unionByName(matches[1])
        .drop("supplier_term_size", "number_term_size")
    )


def _match_texts(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `box`, `term_key` and `text_key` for each match of a `pattern` with a distinct `text` of the same field."""
    substring = terms.extract_plain_substring("pattern")
    regex = F.when(substring.isNull(), terms.pattern_regex("pattern"))
    patterns = materialize(
        patterns.withColumns(
            {
                "term_key": _hash_key("box", "pattern"),
                "plain": substring,
                "regex": regex,
            }
        )
    )
    required_ngrams = _pattern_ngrams(patterns)
    texts = repartition_small_scan(
        materialize(
            texts.groupBy("box", "text")
            .count()
            .withColumn("text_key", _hash_key("box", "text"))
        )
    )
    ngram_counts = (
        _text_ngrams(texts.filter(F.rand(0) * _RARITY_STEP < 1))
        .join(required_ngrams, "piece", "left_semi")
        .groupBy("piece")
        .agg(F.count("*").alias("n_texts"))
    )
    blocking_keys = materialize(
        required_ngrams.join(materialize(ngram_counts), "piece", "left")
        .groupBy("term_key")
        .agg(
            F.min_by(
                "piece", F.struct(F.coalesce("n_texts", F.lit(0)), -F.col("length"))
            ).alias("piece")
        )
    )
    candidates = (
        _text_ngrams(texts)
        .join(blocking_keys, "piece")
        .select("term_key", "text_key")
        .distinct()
    )
    pairs = candidates.join(texts, "text_key").join(patterns.drop("box"), "term_key")
    matches = pairs.filter(
        terms.matches_pattern(F.col("text"), F.col("plain"), F.col("regex"))
    )
    return materialize(matches.select("box", "term_key", "text_key"))


def _hash_key(field: Column | str, text: Column | str) -> Column:
    """Hash a term or text with its search field into a 128-bit key. Returns null for null input."""
    return F.unhex(F.md5(F.concat(field, F.lit(":"), text)))


def _pattern_ngrams(patterns: DataFrame) -> DataFrame:
    """Return the n-grams a match must contain, including the empty one as the blocking key for terms without literals."""
    segments = patterns.withColumn(
        "text", F.explode(F.array_append(terms.extract_literal_segments("pattern"), ""))
    )
    length = F.greatest(*(F.when(F.length("text") >= n, n) for n in _NGRAM_LENGTHS))
    return _pieces(segments.withColumn("length", length), "term_key", "length")


def _text_ngrams(texts: DataFrame) -> DataFrame:
    return _pieces(
        texts.withColumn("length", F.explode(F.lit(_NGRAM_LENGTHS))), "text_key"
    )


def _pieces(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `text` into hashed n-grams of `length` characters. A hash collision only adds an extra candidate."""
    length = F.col("length")
    last_start = F.when(length == 0, 1).otherwise(F.length("text") - length + 1)
    return (
        df.filter(last_start >= 1)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), last_start, F.lit(_CHUNK_SIZE)))
        )
        .withColumn("text", F.substr("text", "start", length + _CHUNK_SIZE - 1))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            *keep_cols,
            F.xxhash64("box", F.substr("text", "start", length)).alias("piece"),
        )
    )
