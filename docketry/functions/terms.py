r"""Search term validation and matching.

Terms are trimmed and matched as case-insensitive, accent-sensitive substrings.
`%` matches any text and `_` matches one character. A backslash escapes `%`, `_`
or another backslash; any other escape sequence makes the term invalid. A blank
term matches all rows. Terms are always passed as values, never interpolated into SQL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.text import WHITESPACE, strip

_ESCAPE_PATTERN = r"\\([\\%_])"
_LITERAL_SEGMENT_PATTERN = r"(?:[^\\%_]++|\\[\\%_])++"


class InvalidTermError(ValueError):
    """Raised when a search term contains an invalid escape sequence."""


def contains_term(field: Column | str, term: str | None) -> Column:
    """Check whether the field matches a single search term. A null field only matches a blank term."""
    trimmed = (term or "").strip(WHITESPACE)
    if not trimmed:
        return F.lit(True)
    pattern = f"%{trimmed}%"
    if "\\" in re.sub(_ESCAPE_PATTERN, "", pattern):
        raise InvalidTermError(
            f"a backslash must be followed by %, _ or another backslash: {term!r}"
        )
    lowercase_pattern = F.lower(F.lit(pattern))
    return matches_pattern(
        F.lower(field),
        extract_plain_substring(lowercase_pattern),
        pattern_regex(lowercase_pattern),
    )


def term_pattern(term: Column | str) -> Column:
    """Convert a column of terms to lowercase LIKE patterns. Blank terms become empty strings."""
    normalized = F.lower(strip(term))
    return F.when(normalized == "", "").otherwise(
        F.concat(F.lit("%"), normalized, F.lit("%"))
    )


def is_valid_pattern(pattern: Column | str) -> Column:
    """Check whether every backslash in the pattern is part of a valid escape sequence."""
    return ~F.regexp_replace(pattern, _ESCAPE_PATTERN, "").contains("\\")


def extract_plain_substring(pattern: Column | str) -> Column:
    """Extract the substring from a `%substring%` pattern. Return null if it has other wildcards or any escapes."""
    return F.regexp_substr(pattern, F.lit(r"(?<=\A%)[^\\%_]++(?=%\z)"))


def pattern_regex(pattern: Column | str) -> Column:
    """Convert a valid LIKE pattern to an equivalent regular expression.

    LIKE is prone to catastrophic backtracking: a term with half a dozen `%` can take hours
    on long text. Atomic groups avoid this by committing to the first match of each segment.
    """
    regex = F.regexp_replace(pattern, r"[\p{Punct}&&[^\\%_]]", r"\\$0")
    for wildcard, replacement in (("_", "."), ("%", ")(?>.*?")):
        regex = F.regexp_replace(
            regex, rf"\G((?:[^\\{wildcard}]++|\\.)*+){wildcard}", f"$1{replacement}"
        )
    return F.concat(F.lit(r"(?s)\A(?>"), regex, F.lit(r"\z)"))


def matches_pattern(
    lowercase_field: Column, substring: Column, regex: Column
) -> Column:
    """Match a lowercase field using the `extract_plain_substring` result, falling back to `pattern_regex` if null."""
    return F.when(
        substring.isNotNull(), F.contains(lowercase_field, substring)
    ).otherwise(F.rlike(lowercase_field, regex))


def extract_literal_segments(pattern: Column | str) -> Column:
    """Extract and unescape the literal segments between wildcards. A matching field contains all of them."""
    segments = F.regexp_extract_all(pattern, F.lit(_LITERAL_SEGMENT_PATTERN), 0)
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, _ESCAPE_PATTERN, "$1")
    )
