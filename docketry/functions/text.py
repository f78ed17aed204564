"""Clean and normalize user-entered text for comparison."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C-001F, as inclusive ranges of code points.
_WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(
    chr(code) for first, last in _WHITESPACE_RANGES for code in range(first, last + 1)
)


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace and replace null with an empty string. Spark's `trim` only removes ASCII spaces."""
    return F.coalesce(F.btrim(text, F.lit(WHITESPACE)), F.lit(""))


def _decomposed_lower(text: Column | str) -> Column:
    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFD")

    return F.lower(decompose(text))


def fold(text: Column | str) -> Column:
    """Normalize text to lowercase letters and digits, removing accents, whitespace and punctuation.

    Spark has no built-in Unicode decomposition, so that step runs in an Arrow UDF.
    Apply this to distinct names rather than to every note.
    """
    return F.regexp_replace(_decomposed_lower(text), r"[^\p{L}\p{N}]+", "")


def normalized_words(text: Column | str) -> Column:
    """Tokenize text on whitespace and punctuation into an array of words, normalized as in `fold`."""
    without_accents = F.regexp_replace(_decomposed_lower(text), r"\p{M}+", "")
    return F.regexp_extract_all(without_accents, F.lit(r"[\p{L}\p{N}]+"), 0)
