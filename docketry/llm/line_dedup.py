"""Removing lines that occur earlier in the corpus, exactly or within a few edits. Built-in functions only.

Near copies are found by a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join", 2011) over the distinct lines.
A line is cut into one segment more than there may be edits, so a line close to it holds one segment unchanged, near
its old place. Segments are indexed with their number and their line's length, and each line probes the index with the
few substrings that could be such a segment. Candidates are verified with a banded bit-parallel edit distance.

Lines that share a segment are not all paired. They are split further by pieces of a character sketch, one of which
close lines must also share, and only pairs whose sketches are close come out of the join.

One earlier line is enough to remove a line. So a crowded bucket offers its lines in passes, each a slice sixteen times
as large as the one before, and a line that has found its match stops looking. A line that stays has met every slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.corpus import (
    hint_document_join,
    materialize_and_clean_shuffle,
    select_document_texts,
)
from docketry.llm.edit_distance import banded_distance, character_sketch
from docketry.llm.expressions import let
from docketry.sources.scratch import discard

_CROWDED_ABOVE = 16
_FIRST_SLICE, _SLICE_GROWTH = 4, 16
_LINES_PER_SALT = 4096


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_length: int = 20) -> DataFrame:
    """`doc_id`, the `text` without its `repeated_lines`, `n_lines` before, `n_exact_copies` and `n_near_copies`.

    A null or empty text is one blank line and comes back empty. See `corpus` for other odd input.
    """
    docs = select_document_texts(docs)
    return docs.join(
        hint_document_join(repeated_lines(docs, max_edits, min_length)),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        remove_lines(F.col("text"), F.col("line_numbers")).alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        *(
            F.coalesce(count, F.lit(0)).alias(count)
            for count in ("n_exact_copies", "n_near_copies")
        ),
    )


def repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """For each row of `corpus.texts` that has any: `doc_id`, their `line_numbers` from 0, and a count of each kind.

    Lines end at line feeds. One repeats if an equal line comes before it, in a smaller `doc_id` or higher up in the
    same text, or if a line within `max_edits` character edits does and both have `min_length` characters. Lines are
    judged on the input, so the earlier line need not stay itself. Blank lines never repeat.
    """
    if not 0 <= max_edits <= 30 or min_length <= max_edits:
        raise ValueError("max_edits must be from 0 to 30, and less than min_length")
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.col("line").rlike(r"\S")).select(
        "line", F.struct("doc_id", "line_no").alias("place")
    )
    firsts = lines.groupBy("line").agg(
        F.min("place").alias("first"), F.count("*").alias("n_copies")
    )
    distinct = materialize_and_clean_shuffle(
        firsts.withColumn("id", F.monotonically_increasing_id())
    )

    near = _find_near_duplicate_lines(
        distinct.filter(F.length("line") >= min_length), max_edits
    )
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    copied = distinct.filter("n_copies > 1").select(digest, "first")
    exact = (
        lines.select(digest, "place").join(copied, "digest").filter("place != first")
    )
    both = exact.selectExpr("place.*", "true AS exact").unionByName(
        near.selectExpr("place.*", "false AS exact")
    )
    found = materialize_and_clean_shuffle(
        both.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("line_no")).alias("line_numbers"),
            F.count_if("exact").alias("n_exact_copies"),
            F.count_if(~F.col("exact")).alias("n_near_copies"),
        )
    )
    discard(distinct, near)
    return found


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """The other lines of the text, joined by line feeds; the text as it is if `line_numbers` is null."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(
            F.transform(kept, lambda number: F.get(lines, number)), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(let(F.split(text, "\n"), rest))


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """The first `place` of each distinct line that is within `max_edits` of a line that comes before it."""
    suspects = _find_lines_sharing_segments(lines, max_edits)
    entries = _build_bucket_entries(suspects, max_edits)
    crowded = materialize_and_clean_shuffle(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > _CROWDED_ABOVE)
    )
    largest = crowded.agg(F.max("size")).first()[0] or 1
    entries = entries.join(crowded, "bucket", "left").fillna({"size": 1})

    found, ranks = [], range(_FIRST_SLICE)
    while ranks.start < largest:
        looking = entries.filter(F.col("size") > ranks.start)
        if found:
            looking = looking.join(reduce(DataFrame.union, found), "place", "left_anti")
        pairs = materialize_and_clean_shuffle(
            _find_candidate_pairs(looking, entries, ranks, max_edits)
        )
        found.append(
            materialize_and_clean_shuffle(
                _verify_candidate_pairs(pairs, suspects, max_edits)
            )
        )
        discard(pairs)
        ranks = range(ranks.stop, ranks.stop * _SLICE_GROWTH)
    later = materialize_and_clean_shuffle(reduce(DataFrame.union, found))
    discard(suspects, crowded, *found)
    return later


def _segment_and_probe_keys(max_edits: int) -> tuple[list[Column], list[Column]]:
    """The keys of a line's own segments, and of its other substrings that could be a segment of a line no longer."""
    own, others = [], []
    for surplus in range(max_edits + 1):
        length = f"(length - {surplus})"
        for number in range(max_edits + 1):
            start, stop = (
                f"({length} * {end}L DIV {max_edits + 1})"
                for end in (number, number + 1)
            )
            # Some unchanged segment has at most `number` edits before it and the rest after it.
            after = max_edits - number
            for shift in range(
                max(-number, surplus - after), min(number, surplus + after) + 1
            ):
                segment = f"substring(letters, 4 * ({start} + {shift}) + 1, 4 * ({stop} - {start}))"
                (others if surplus or shift else own).append(
                    F.expr(f"xxhash64({length}, {number}, {segment})")
                )
    return own, others


def _find_lines_sharing_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """The lines that hit or are hit by another line, with their `sketch` and the `keys` in question. Makes no pairs."""
    own, others = _segment_and_probe_keys(max_edits)
    # With four bytes to a character, a substring is found without scanning up to it.
    measured = lines.selectExpr(
        "id", "length(line) AS length", "encode(line, 'UTF-32') AS letters"
    )
    segments = measured.select("id", F.explode(F.array(*own)).alias("key"))
    index = materialize_and_clean_shuffle(
        segments.groupBy("key").agg(
            F.min("id").alias("owner"), F.count("*").alias("n_owners")
        )
    )
    probes = measured.select(
        "id", F.posexplode(F.array(*own, *others)).alias("number", "key")
    )
    probes = probes.select("id", "key", (F.col("number") < len(own)).alias("is_own"))
    hits = probes.join(index, "key").filter("NOT is_own OR n_owners > 1")
    ends = hits.selectExpr(
        "key", "inline(array(struct(id, is_own), struct(owner AS id, true AS is_own)))"
    )
    keys = materialize_and_clean_shuffle(
        ends.groupBy("id").agg(F.collect_set(F.struct("key", "is_own")).alias("keys"))
    )
    discard(index)
    sketch = character_sketch(F.col("line")).alias("sketch")
    suspects = materialize_and_clean_shuffle(
        lines.join(hint_document_join(keys), "id").select(
            "line", "first", "keys", sketch
        )
    )
    discard(keys)
    return suspects


def _sketch_band_masks(max_edits: int) -> list[int]:
    """The sketch's bits dealt into one piece more than `max_edits` edits can change."""
    n_pieces = 2 * max_edits + 1
    return [
        sum(1 << bit for bit in range(piece, 63, n_pieces)) for piece in range(n_pieces)
    ]


def _build_bucket_entries(suspects: DataFrame, max_edits: int) -> DataFrame:
    """A line's `place` and `sketch` in one `bucket` for each of its keys and each piece of its sketch."""
    pieces = F.array(
        *(F.col("sketch").bitwiseAND(mask) for mask in _sketch_band_masks(max_edits))
    )
    keyed = suspects.selectExpr("first AS place", "sketch", "inline(keys)")
    split = keyed.select("*", F.posexplode(pieces).alias("piece_no", "piece"))
    return split.selectExpr(
        "xxhash64(key, piece_no, piece) AS bucket",
        "piece_no",
        "is_own",
        "place",
        "sketch",
    )


def _find_candidate_pairs(
    looking: DataFrame, entries: DataFrame, ranks: range, max_edits: int
) -> DataFrame:
    """The places `a` of lines that are `looking` and `b` of earlier lines with a close sketch in a slice of a bucket.

    A hash ranks the lines of a bucket. The many lines that look at a small slice are salted, and so are the lines of
    a large slice, so a crowded bucket is spread over tasks in every pass.
    """
    rank = F.floor(
        F.shiftrightunsigned(F.xxhash64("place"), 24) / 2**40 * F.col("size")
    )
    n_looking_salts = F.ceil(F.col("size") / max(ranks.start, 1) / _LINES_PER_SALT)
    n_offered_salts = F.ceil(F.least("size", F.lit(ranks.stop)) / _LINES_PER_SALT)

    def salted(side: DataFrame, n_salts: Column, n_other_salts: Column) -> DataFrame:
        other_salts = F.explode(F.sequence(F.lit(0), n_other_salts - 1)).alias(
            "other_salt"
        )
        return side.select(
            "*", F.pmod(F.xxhash64("place"), n_salts).alias("salt"), other_salts
        )

    # At least one line of a pair has the key as its own segment.
    looking = looking.selectExpr(
        "*", "explode(IF(is_own, array(true, false), array(true))) AS meets_own"
    )
    looking = salted(looking, n_looking_salts, n_offered_salts).selectExpr(
        "xxhash64(bucket, meets_own, salt, other_salt) AS cell",
        "place AS a",
        "sketch AS sketch_a",
        "piece_no",
    )
    offered = entries.filter(
        (F.col("size") > ranks.start) & rank.between(ranks.start, ranks.stop - 1)
    )
    offered = salted(offered, n_offered_salts, n_looking_salts).selectExpr(
        "xxhash64(bucket, is_own, other_salt, salt) AS cell",
        "place AS b",
        "sketch AS sketch_b",
    )

    masks = _sketch_band_masks(max_edits)
    changed = F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))
    first_equal_piece = F.coalesce(
        *(F.when(changed.bitwiseAND(mask) == 0, no) for no, mask in enumerate(masks))
    )
    are_close = (F.bit_count(changed) < len(masks)) & (
        F.col("piece_no") == first_equal_piece
    )
    return (
        looking.join(offered, "cell")
        .filter(are_close & (F.col("b") < F.col("a")))
        .select("a", "b")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, suspects: DataFrame, max_edits: int
) -> DataFrame:
    """The `place` of each line `a` that is within `max_edits` of one of its lines `b`."""
    sides = [
        suspects.selectExpr(f"first AS {side}", f"line AS line_{side}") for side in "ab"
    ]
    with_lines = pairs.join(sides[0], "a").join(sides[1], "b")
    close = with_lines.filter(
        banded_distance(F.col("line_a"), F.col("line_b"), max_edits) <= max_edits
    )
    return close.select(F.col("a").alias("place")).distinct()
