"""Replacing private values by pseudonyms of the same format. Built-in functions only, and no shuffle.

A pseudonym is a keyed permutation of the value. Equal values therefore stay equal across documents and runs, and
different values stay different, without any table of them. Whoever holds the key can turn them back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.corpus import select_document_texts
from docketry.llm.expressions import let, interleave_strings
from docketry.llm.feistel import permute
from docketry.llm.private_formats import FORMATS, Format

KINDS = tuple(dict.fromkeys(form.kind for form in FORMATS))

# A value must not be part of a longer word or dotted number.
_CANDIDATE_PATTERN = rf"(?<![\p{{L}}\d])(?<!\d\.)(?:{'|'.join(form.pattern for form in FORMATS)})(?![\p{{L}}\d]|\.\d)"
# Every format holds one of these, and looking for them is far cheaper.
_PREFILTER_PATTERN = "[0-9@=:]"


def pseudonymize(docs: DataFrame, key: str, reveal: bool = False) -> DataFrame:
    """`doc_id`, the `text` with pseudonyms, `n_replaced`, and a count such as `n_card` for each of `KINDS`.

    A value that fails validation, like a card number with a wrong check digit or 30 February, is left alone. With
    `reveal`, the same key turns pseudonyms back. A null text comes back empty. See `corpus` for other odd input.
    A digest of the key is part of the query plan, so guard plans and event logs like the key itself.
    """
    text = F.col("text")
    candidates = F.when(
        text.rlike(_PREFILTER_PATTERN),
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0),
    ).otherwise(F.array())
    replacements = F.transform(
        candidates, lambda value: _replace_candidate(value, key, reveal)
    )
    # Exploding a single element keeps the optimizer from copying the costly expression into each use.
    found = select_document_texts(docs).select(
        "*", F.explode(F.array(replacements)).alias("found")
    )
    kinds = F.array_compact(F.col("found.kind"))

    def count(kind: str) -> Column:
        return (
            F.size(F.filter(kinds, lambda other: other == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rewritten = F.when(
        F.size(kinds) > 0,
        interleave_strings(F.split(text, _CANDIDATE_PATTERN), F.col("found.value")),
    ).otherwise(text)
    n_replaced = F.size(kinds).cast("long").alias("n_replaced")
    return found.select(
        "doc_id", rewritten.alias("text"), n_replaced, *map(count, KINDS)
    )


def _replace_candidate(value: Column, key: str, reveal: bool) -> Column:
    """The candidate's `kind` and new `value`; null and the candidate itself if it is not valid."""

    def as_format(number: Column) -> Column:
        def choose(part: Callable[[Format], Column]) -> Column:
            return F.coalesce(
                *(F.when(number == i, part(form)) for i, form in enumerate(FORMATS))
            )

        kind = choose(lambda form: F.lit(form.kind))
        symbols = choose(lambda form: form.read(value))
        digits = let(
            symbols,
            lambda old: permute(old["digit"], old["radix"], key, kind, inverse=reveal),
        )
        written = let(digits, lambda new: choose(lambda form: form.write(value, new)))
        return F.struct(
            kind.alias("kind"),
            F.when(number.isNull(), value).otherwise(written).alias("value"),
        )

    def number_if_valid(number: int, form: Format) -> Column:
        return F.when(
            value.rlike(f"^(?:{form.pattern})$"), F.when(form.is_valid(value), number)
        )

    return let(
        F.coalesce(*(number_if_valid(*numbered) for numbered in enumerate(FORMATS))),
        as_format,
    )
