"""Column expressions for bounded character-level edit distance and a cheap lower bound on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.llm.expressions import let

_POWERS_OF_TWO = [2**exponent for exponent in reversed(range(30))]


def banded_distance(a: Column, b: Column, bound: int) -> Column:
    """Return the Levenshtein distance between two strings, capped at `bound + 1`. `bound` must be at most 30.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). For each column of the distance matrix,
    one integer encodes the 2 * bound + 1 cells nearest the diagonal as deltas from the cells above.
    """
    # Stripping a common prefix or suffix preserves the distance, as does reversing both strings.
    trimmed = _strip_common_prefix(F.array(a, b))
    trimmed = _strip_common_prefix(F.transform(trimmed, lambda text: F.reverse(text)))
    characters = F.transform(
        trimmed, lambda text: F.array_remove(F.split(text, ""), "")
    )
    return let(characters, lambda pair: _compute_band_distance(pair[0], pair[1], bound))


def _strip_common_prefix(pair: Column) -> Column:
    def strip_if_shared(texts: Column, size: Column) -> Column:
        is_shared = (F.octet_length(texts[0]) >= size) & (
            F.left(texts[0], size) == F.left(texts[1], size)
        )
        return F.when(
            is_shared,
            F.array(F.substr(texts[0], size + 1), F.substr(texts[1], size + 1)),
        ).otherwise(texts)

    return F.aggregate(F.lit(_POWERS_OF_TWO), pair, strip_if_shared)


def _compute_band_distance(a: Column, b: Column, bound: int) -> Column:
    width = 2 * bound + 1
    length_diff = F.size(a) - F.size(b)
    band_mask = F.lit(2**width - 1).cast("long")

    def make_state(
        column: Column, vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        names = ("column", "rising", "falling", "distance")
        return F.struct(
            *map(
                lambda value, name: value.alias(name),
                (column, vertical_pos, vertical_neg, distance),
                names,
            )
        )

    def update_state(state: Column, character: Column) -> Column:
        vertical_pos = state["rising"]
        vertical_neg = state["falling"]
        band_chars = (F.get(a, state["column"] + bit - bound) for bit in range(width))
        matches = sum(
            F.when(band_char == character, 1 << bit).otherwise(0).cast("long")
            for bit, band_char in enumerate(band_chars)
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return _bitwise_or_all(
                (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                    vertical_pos
                ),
                match_mask,
                vertical_neg,
            ).bitwiseAND(band_mask)

        def advance_column(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                vertical_neg,
                _bitwise_or_all(diagonal_zero, vertical_pos).bitwiseXOR(band_mask),
            )
            # The band moves down one row with each column.
            shifted_diagonal_zero = F.shiftright(diagonal_zero, 1)
            return make_state(
                state["column"] + 1,
                _bitwise_or_all(
                    diagonal_zero.bitwiseAND(vertical_pos),
                    _bitwise_or_all(shifted_diagonal_zero, horizontal_pos).bitwiseXOR(
                        band_mask
                    ),
                ),
                shifted_diagonal_zero.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - F.getbit(diagonal_zero, bound + length_diff),
            )

        return F.when(state["distance"] > bound, state).otherwise(
            let(let(matches, compute_diagonal_zero), advance_column)
        )

    # `distance` tracks the diagonal ending in the matrix's last cell, along which it never decreases.
    initial_state = make_state(
        F.lit(0),
        band_mask - (2**bound - 1),
        F.lit(0).cast("long"),
        F.greatest(length_diff, F.lit(0)),
    )
    return F.when(F.abs(length_diff) > bound, bound + 1).otherwise(
        F.aggregate(b, initial_state, update_state)["distance"]
    )


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def character_sketch(text: Column) -> Column:
    """Return a 64-bit sketch of `text` in which a single edit flips at most two bits.

    Characters map to 32 buckets, each with a two-bit Gray code counter, so an increment or decrement flips one bit.
    """

    def shift_left(value: int, n_bits: Column) -> Column:
        return F.call_function("shiftleft", F.lit(value).cast("long"), n_bits)

    def increment_counter(sketch: Column, offset: Column) -> Column:
        return sketch.bitwiseXOR(
            shift_left(
                1, offset + F.bit_count(sketch.bitwiseAND(shift_left(3, offset))) % 2
            )
        )

    counter_offsets = F.transform(
        F.split(text, ""), lambda character: F.ascii(character) % 32 * 2
    )
    return F.aggregate(counter_offsets, F.lit(0).cast("long"), increment_counter)
