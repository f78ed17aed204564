"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.llm.expressions import let

_ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of digits, each less than its radix.

    Uses an alternating Feistel network whose halves are the digits at even and odd indices. Each round adds a keyed
    SHA-256 of one half to the other, digit by digit. Each combination of `tweak` and `radices` has its own permutation.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    rounds, sign = (range(_ROUNDS)[::-1], -1) if inverse else (range(_ROUNDS), 1)

    def apply_round(state: Column, round_no: Column) -> Column:
        def in_active_half(index: Column) -> Column:
            return (index + round_no) % 2 == 0

        def update_active_half(message: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                offset = F.conv(
                    F.substring(F.sha2(F.concat_ws("|", message, index), 256), 1, 15),
                    16,
                    10,
                ).cast("long")
                shifted = F.pmod(digit + sign * offset, F.get(radices, index)).cast(
                    "int"
                )
                return F.when(in_active_half(index), shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        other_half = F.filter(state, lambda _, index: ~in_active_half(index)).cast(
            "string"
        )
        return let(
            F.concat_ws(
                "|", key_digest, tweak, radices.cast("string"), round_no, other_half
            ),
            update_active_half,
        )

    return F.aggregate(F.lit(list(rounds)), digits.cast("array<int>"), apply_round)
