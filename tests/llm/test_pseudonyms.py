"""Tests for pseudonymization. All numbers, addresses and secrets are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from docketry.llm.pseudonyms import KINDS, pseudonymize
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents

PII_VALUES_BY_TYPE = {
    "email": ["jo.Doe7@mail.example.com"],
    "secret": ['token = "0123456789abcdefABCDEF"'],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+44 20 7946 0958"],
    "ssn": ["665-01-0001", "667-99-9999"],
    "ip": ["192.0.2.15", "255.255.10.0"],
    "date": [
        "2024-02-29",
        "02/29/2024",
        "29.02.2024",
        "February 29, 2024",
        "29 February 2024",
        "1900-01-01",
    ],
}
DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
INVALID_VALUES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "v4.0",
]
ISO_DATES = [str(date(1900, 1, 1) + timedelta(days)) for days in range(1, 73_049, 97)]
SHORT_IPS = [f"{n // 100}.{n // 10 % 10}.{n % 10}.1" for n in range(1000)]
VALID_VALUES = [value for values in PII_VALUES_BY_TYPE.values() for value in values]
LONG_TEXT = "filler " * 50_000 + "; ".join(VALID_VALUES + INVALID_VALUES) + "."
TEXTS = dict(
    enumerate(
        [
            *VALID_VALUES,
            *INVALID_VALUES,
            *ISO_DATES,
            *SHORT_IPS,
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
        ]
    )
)


@pytest.fixture(scope="module")
def result(spark):
    rows_by_id = collect_by_id(
        pseudonymize(documents(spark, TEXTS), "a key"),
        "text",
        *(f"n_{kind}" for kind in KINDS),
    )
    return {
        TEXTS[doc_id]: (text, dict(zip(KINDS, counts)))
        for doc_id, (text, *counts) in rows_by_id.items()
    }


@pytest.fixture(scope="module")
def new(result):
    return {original: text for original, (text, _) in result.items()}


def digits(text):
    return re.sub(r"\D", "", text)


def test_replaces_valid_values_and_preserves_format(result):
    def get_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    for kind, values in PII_VALUES_BY_TYPE.items():
        for value in values:
            text, counts = result[value]
            assert text != value and counts == {other: other == kind for other in KINDS}
            assert (
                get_format_mask(text) == get_format_mask(value) or "February" in value
            )


def test_pseudonyms_pass_validation(new):
    for card in map(new.get, PII_VALUES_BY_TYPE["card"]):
        assert (
            sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(digits(card)[::-1])
            )
            % 10
            == 0
        )
    for iban in map(new.get, PII_VALUES_BY_TYPE["iban"]):
        assert (
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97
            == 1
        )
    assert all(ipaddress.ip_address(new[ip]) for ip in PII_VALUES_BY_TYPE["ip"])
    assert all(1900 <= date.fromisoformat(new[day]).year <= 2099 for day in ISO_DATES)


def test_pseudonyms_are_consistent_and_collision_free(new):
    assert (
        new[LONG_TEXT]
        == "filler " * 50_000
        + "; ".join(map(new.get, VALID_VALUES + INVALID_VALUES))
        + "."
    )
    assert digits(new["4111111111111111"]) == digits(new["4111 1111 1111 1111"])
    assert digits(new["+1 (202) 555-0143"]) == "1" + digits(new["202.555.0143"])
    assert (
        len(
            {
                datetime.strptime(new[day], fmt)
                for day, fmt in zip(PII_VALUES_BY_TYPE["date"], DATE_FORMATS)
            }
        )
        == 1
    )
    assert len(set(map(new.get, ISO_DATES + SHORT_IPS))) == len(ISO_DATES + SHORT_IPS)


def test_non_pii_text_is_unchanged(result):
    for text in INVALID_VALUES + EDGE_CASE_TEXTS:
        assert result[text] == (text or "", dict.fromkeys(KINDS, 0))


def test_pseudonyms_are_reversible_only_with_same_key(spark, new):
    pseudonymized_df = documents(
        spark, {doc_id: new[text] for doc_id, text in TEXTS.items()}
    )
    assert collect_by_id(
        pseudonymize(pseudonymized_df, "a key", reveal=True), "text"
    ) == {i: text or "" for i, text in TEXTS.items()}
    assert not set(VALID_VALUES) & set(
        collect_by_id(
            pseudonymize(pseudonymized_df, "another", reveal=True), "text"
        ).values()
    )
