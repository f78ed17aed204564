"""Prefill form fields from the text in a submission's photos.

Text recognition is delegated to a caller-supplied `reader`, typically a call
to an OCR engine. This module parses the lines it returns into field values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import strip
from docketry.operators.checks import check_pages
from docketry.operators.suppliers import closest_known, count_notes_by_name
from docketry.sources.scratch import materialize

PhotoTextReader = Callable[[bytes], str]

# Patterns for the French and English captions that precede each value on a delivery note.
_NUMBER_CAPTION = (
    r"(?:(?:bon|bordereau) de livraison|delivery note|bl)\s*(?:n°|no\b\.?|#)"
)
_DATE_CAPTION = r"(?:(?:livr[ée]|re[çc]u) le|date de (?:livraison|r[ée]ception)|delivered on|delivery date)"
_SUPPLIER_CAPTION = r"(?:fournisseur|exp[ée]diteur|supplier)"


def _extract_after_caption(caption: str) -> Column:
    return F.nullif(
        F.regexp_extract("line", rf"(?iU)\A{caption}\s*:?\s*(.*)", 1), F.lit("")
    )


def _extract_date(text: Column) -> Column:
    date_text = F.regexp_replace(
        F.regexp_substr(text, F.lit(r"\d+[./-]\d+[./-]\d+")), "[./]", "-"
    )
    year_first = F.regexp_replace(date_text, r"\A(\d\d?)-(\d\d?)-(\d{4})\z", "$3-$2-$1")
    return year_first.try_cast("date")


def _read_lines(submissions: DataFrame, reader: PhotoTextReader) -> DataFrame:
    """Return each photo's text lines with their position (`place`). A submission without text keeps one empty line."""
    pages = submissions.select(
        "submission_id", F.posexplode_outer("pages").alias("page_index", "content")
    )
    page_texts = check_pages(
        pages,
        lambda photo: {"text": reader(photo) if photo else ""},
        findings="text string",
    )
    lines = page_texts.select(
        "*", F.posexplode_outer(F.split("text", r"\R")).alias("line_no", "line")
    )
    position = F.struct("page_index", "line_no")
    return lines.select(
        "submission_id", position.alias("place"), strip("line").alias("line")
    ).distinct()


def _majority_vote(candidates: DataFrame, field: str) -> DataFrame:
    """Return the most frequent non-null value of `field` per submission, with ties broken by earliest position."""
    return (
        candidates.filter(F.col(field).isNotNull())
        .groupBy("submission_id", field)
        .agg(F.struct(-F.count("*"), F.min("place")).alias("standing"))
        .groupBy("submission_id")
        .agg(F.min_by(field, "standing").alias(field))
    )


def prefill_fields(
    submissions: DataFrame, notes: DataFrame, reader: PhotoTextReader
) -> DataFrame:
    """Extract `note_number`, `supplier_name` and `received_on` from each submission's photos; null if not found.

    The number and date are located by their captions. The supplier is found by
    fuzzy-matching lines against the suppliers in `notes` and is returned in its usual
    spelling, which corrects OCR errors. Photos that the reader fails on are skipped.
    """
    fields = {
        "note_number": _extract_after_caption(_NUMBER_CAPTION),
        "received_on": _extract_date(_extract_after_caption(_DATE_CAPTION)),
        "name": F.coalesce(_extract_after_caption(_SUPPLIER_CAPTION), "line"),
    }
    lines = materialize(
        _read_lines(submissions, reader).withColumns(fields).drop("line")
    )
    name_candidates = lines.filter(
        "note_number IS NULL AND received_on IS NULL"
    ).filter(F.col("name").rlike(r"\p{L}{3}"))
    name_matches = closest_known(
        name_candidates, count_notes_by_name(notes, F.col("supplier_name"))
    )
    suppliers = name_candidates.join(
        name_matches.withColumnRenamed("lookalike", "supplier_name"), "name"
    )

    forms = lines.select("submission_id").distinct()
    for candidates, field in (
        (lines, "note_number"),
        (suppliers, "supplier_name"),
        (lines, "received_on"),
    ):
        forms = forms.join(_majority_vote(candidates, field), "submission_id", "left")
    return forms
