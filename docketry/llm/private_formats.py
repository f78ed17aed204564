"""PII and secret formats: detection, validation, and conversion to and from mixed-radix numbers.

Every number with the same radices maps to a valid value with the same layout, so permuting the numbers gives a
format-preserving permutation of the values. Separators are not part of the number and do not affect the mapping.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.llm.expressions import let, interleave_strings


class Format(NamedTuple):
    """The format of one kind of sensitive value.

    `read` returns an array of (`digit`, `radix`) structs; `write` builds a value from the original and new digits.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _symbol(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("int").alias("digit"), F.lit(radix).cast("int").alias("radix")
    )


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _character_format(
    kind: str,
    pattern: str,
    parts_pattern: str,
    mutable_pattern: str = "[0-9]",
    checksum: Callable[[Column], Column] | None = None,
) -> Format:
    """Build a format that replaces the characters matching `mutable_pattern`, preserving their character class.

    `parts_pattern` captures a prefix, body and suffix, and only the body's characters are replaced.
    `checksum` recomputes a value's check digits; a value is valid if this leaves it unchanged.
    """
    checksum = checksum or (lambda value: value)

    def get_ascii_base(character: Column) -> Column:
        return (
            F.when(character <= "9", ord("0"))
            .when(character <= "Z", ord("A"))
            .otherwise(ord("a"))
        )

    def read(value: Column) -> Column:
        characters = _all(F.regexp_extract(value, parts_pattern, 2), mutable_pattern)
        return F.transform(
            characters,
            lambda c: _symbol(
                F.ascii(c) - get_ascii_base(c), F.when(c <= "9", 10).otherwise(26)
            ),
        )

    def write(value: Column, digits: Column) -> Column:
        prefix, body, suffix = (
            F.regexp_extract(value, parts_pattern, group) for group in (1, 2, 3)
        )
        characters = F.zip_with(
            _all(body, mutable_pattern),
            digits,
            lambda c, digit: F.char(get_ascii_base(c) + digit),
        )
        return let(
            F.concat(
                prefix,
                interleave_strings(F.split(body, mutable_pattern), characters),
                suffix,
            ),
            checksum,
        )

    return Format(kind, pattern, read, write, lambda value: checksum(value) == value)


def _with_luhn_digit(card: Column) -> Column:
    body = F.left(card, F.length(card) - 1)
    # Double every other digit and sum the digits of each product.
    weighted = F.transform(
        F.reverse(_all(body, "[0-9]")),
        lambda digit, index: F.when(
            index % 2 == 0, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    total = F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit.cast("int"))
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        _all(F.concat(account, country, F.lit("00")), "[0-9A-Z]"),
        F.lit(0),
        lambda acc, c: (
            acc * F.when(c <= "9", 10).otherwise(100) + F.conv(c, 36, 10).cast("int")
        )
        % 97,
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _read_ssn(value: Column) -> Column:
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    return F.array(
        _symbol(area - 1 - (area > 666).cast("int"), 898),
        _symbol(group - 1, 99),
        _symbol(serial - 1, 9999),
    )


def _write_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _min_octet_value(n_digits: Column) -> Column:
    """Return the lower bound for `n_digits` digits. Octets keep their length, staying in 0-9, 10-99 or 100-255."""
    return F.element_at(F.lit([0, 10, 100, 256]), n_digits)


def _read_ip(value: Column) -> Column:
    def read_octet(octet: Column) -> Column:
        min_value = _min_octet_value(F.length(octet))
        return _symbol(
            octet.cast("int") - min_value,
            _min_octet_value(F.length(octet) + 1) - min_value,
        )

    return F.transform(F.split(value, r"\."), read_octet)


def _write_ip(value: Column, digits: Column) -> Column:
    octets = F.zip_with(
        F.split(value, r"\."),
        digits,
        lambda octet, digit: _min_octet_value(F.length(octet)) + digit,
    )
    return F.array_join(octets.cast("array<string>"), ".")


# The years 1900 to 2099 span 17 x 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


def _date_format(pattern: str, date_format: str) -> Format:
    def parse_date(value: Column) -> Column:
        return F.try_to_date(value, date_format)

    def read(value: Column) -> Column:
        day_offset, (high_radix, low_radix) = (
            F.datediff(parse_date(value), F.lit(_FIRST_DAY)),
            _DAY_RADICES,
        )
        return F.array(
            _symbol(F.floor(day_offset / low_radix), high_radix),
            _symbol(day_offset % low_radix, low_radix),
        )

    def write(_: Column, digits: Column) -> Column:
        new_date = F.date_add(
            F.lit(_FIRST_DAY), digits[0] * _DAY_RADICES[1] + digits[1]
        )
        # Unlike F.date_format, F.to_csv formats a date without converting through the session time zone.
        return F.to_csv(F.struct(new_date), {"dateFormat": date_format, "sep": ";"})

    return Format(
        "date", pattern, read, write, lambda value: parse_date(value).isNotNull()
    )


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ALPHANUMERIC_PATTERN = "[0-9A-Za-z]"

# If two patterns match at the same position, the one listed first takes precedence.
FORMATS = (
    _character_format(
        "email",
        r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        "^()(.*)(@.*)$",
        _ALPHANUMERIC_PATTERN,
    ),
    _character_format(
        "secret",
        r"""(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?[\w+/-]{16,1024}+""",
        "^([^=:]*)(.*)()$",
        _ALPHANUMERIC_PATTERN,
    ),
    _character_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{0,3}\d)",
        "^(....)(.*)()$",
        checksum=_with_iban_digits,
    ),
    _character_format(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        "^(.)(.*)(.)$",
        checksum=_with_luhn_digit,
    ),
    # Preserve the +1 of North American numbers, and the first two digits after the plus sign of all others.
    _character_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
        r"^(\+1|\+\d\D?\d|)(.*)()$",
    ),
    Format(
        "ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _read_ssn, _write_ssn
    ),
    Format("ip", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _read_ip, _write_ip),
    _date_format(rf"{_YEAR_PATTERN}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(rf"\d\d/\d\d/{_YEAR_PATTERN}", "MM/dd/yyyy"),
    _date_format(rf"\d\d\.\d\d\.{_YEAR_PATTERN}", "dd.MM.yyyy"),
    _date_format(rf"{_MONTH_PATTERN} [1-9]\d?, {_YEAR_PATTERN}", "MMMM d, yyyy"),
    _date_format(rf"[1-9]\d? {_MONTH_PATTERN} {_YEAR_PATTERN}", "d MMMM yyyy"),
)
