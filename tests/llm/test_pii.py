"""Test that pseudonyms are valid, consistent and one-to-one. All PII and secrets here are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tapeline.llm import jobs
from tapeline.llm.pii import pseudonymize
from tests.llm.made_up import to_multiset, create_documents_df

KEY = "made-up key"


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def date_validator(date_format: str):
    return lambda text: datetime.strptime(text, date_format)


def regex_validator(pattern: str):
    return re.compile(pattern).fullmatch


VALID_PII = {
    "4111111111111111": ("card", passes_luhn),
    "4111-1111-1111-1111": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89370400440532013000": ("iban", passes_mod_97),
    "GB82 WEST 1234 5698 7654 32": ("iban", passes_mod_97),
    "219-09-9999": (
        "ssn",
        regex_validator(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    ),
    "192.0.2.17": ("ip", ipaddress.ip_address),
    "+1 (017) 555-0113": ("phone", regex_validator(r"\+1 \(\d{3}\) \d{3}-\d{4}")),
    "017-555-0113": ("phone", regex_validator(r"\d{3}-\d{3}-\d{4}")),
    "+44 20 7946 0958": ("phone", regex_validator(r"\+44 \d\d \d{4} \d{4}")),
    "2024-02-29": ("date", date_validator("%Y-%m-%d")),
    "29.02.2024": ("date", date_validator("%d.%m.%Y")),
    "02/29/2024": ("date", date_validator("%m/%d/%Y")),
    "February 29, 2024": ("date", date_validator("%B %d, %Y")),
    "29 February 2024": ("date", date_validator("%d %B %Y")),
    "Zoé.34@mail7.example.com": (
        "email",
        regex_validator(r"[A-Z][a-z][à-þ]\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"),
    ),
    'token = "0123456789abcdef0123456789abcdef"': (
        "secret",
        regex_validator(r'token = "[0-9a-f]{32}"'),
    ),
}
INVALID_PII = [
    "4111111111111112",
    "DE89370400440532013001",
    "666-12-3456",
    "256.1.1.1",
    "01.2.3.4",
    "1.2.3.4.5",
]
INVALID_PII += [
    "2023-02-29",
    "31.04.2020",
    "1850-01-01",
    "version 2.0",
    "+5 3",
    "a@b",
    "token = short1",
    "9" * 5000,
]


def pseudonymize_values(
    spark, values, key: str = KEY
) -> dict[str, tuple[str, list[str]]]:
    rows = [
        (doc_id, f"See {value}, or\n{value}.") for doc_id, value in enumerate(values)
    ]
    result_rows = sorted(
        pseudonymize(create_documents_df(spark, rows), key)
        .select("doc_id", "text", "pii_kinds")
        .collect()
    )
    replacements = [
        (re.fullmatch(r"See (.*), or\n\1\.", row.text)[1], row.pii_kinds)
        for row in result_rows
    ]
    return dict(zip(values, replacements, strict=True))


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, tuple[str, list[str]]]:
    return pseudonymize_values(spark, [*VALID_PII, *INVALID_PII])


@pytest.mark.parametrize("value", VALID_PII)
def test_valid_pii_is_replaced_with_valid_pseudonym(replaced, value):
    (kind, is_valid), (pseudonym, kinds) = VALID_PII[value], replaced[value]
    assert kinds == [kind, kind] and pseudonym != value and is_valid(pseudonym)
    assert "February" in value or re.sub(r"\w", "x", pseudonym) == re.sub(
        r"\w", "x", value
    )


def test_long_secrets_are_fully_replaced(spark):
    secrets = ["a1" * 256, "a1" * 264, "a1" * 100_000, "a" * 599 + "1"]
    replacements = pseudonymize_values(
        spark, [f'secret_key"   =   "{secret}"' for secret in secrets]
    )
    for secret, (pseudonym, kinds) in zip(secrets, replacements.values(), strict=True):
        new_secret = re.fullmatch(r'secret_key"   =   "([0-9a-f]+)"', pseudonym)[1]
        assert kinds == ["secret", "secret"] and len(new_secret) == len(secret)
        assert (
            sum(
                new_secret[end - 16 : end] == secret[end - 16 : end]
                for end in range(len(secret), 15, -16)
            )
            == 0
        )


def test_invalid_pii_is_unchanged(replaced):
    assert [replaced[value] for value in INVALID_PII] == [
        (value, []) for value in INVALID_PII
    ]


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        extract_digits(replaced["4111-1111-1111-1111"][0])
        == replaced["4111111111111111"][0]
    )
    assert extract_digits(replaced["+1 (017) 555-0113"][0]) == "1" + extract_digits(
        replaced["017-555-0113"][0]
    )
    assert (
        len(
            {
                parse(replaced[value][0])
                for value, (kind, parse) in VALID_PII.items()
                if kind == "date"
            }
        )
        == 1
    )


def test_different_key_produces_different_pseudonyms(spark, replaced):
    assert all(
        pseudonym != replaced[value]
        for value, pseudonym in pseudonymize_values(
            spark, VALID_PII, "another key"
        ).items()
    )


def test_pseudonymization_is_a_permutation_within_each_format(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    days = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in [*range(0, 73_049, 37), 73_048]
    ]
    mapping = {
        value: pseudonym
        for value, (pseudonym, _) in pseudonymize_values(
            spark, addresses + days
        ).items()
    }
    assert (
        sorted(map(mapping.get, addresses)) == addresses
        and sum(mapping[value] == value for value in mapping) < 10
    )
    assert len(
        {
            mapping[day]
            for day in days
            if 1900 <= date.fromisoformat(mapping[day]).year < 2100
        }
    ) == len(days)


@pytest.mark.parametrize("corpus", ["odd", "empty"])
def test_text_without_pii_is_unchanged(spark, corpora, corpus):
    rows = [(doc_id, text and text + " 1@") for doc_id, text in corpora[corpus]]
    result_df = pseudonymize(create_documents_df(spark, rows), KEY).select(
        "doc_id", "text", "n_pii", "key"
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(result_df) == to_multiset((*row, 0, "theirs") for row in rows)


def test_pseudonymize_job_replaces_all_pii_in_sample(spark, sample_dir, corpora):
    pii_pattern = re.compile(
        r"\w[\w.]*@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-fA-F]{40}|\b\d{16}\b"
    )
    actual = {
        row.doc_id: row.text
        for row in jobs.pseudonymize_documents(spark, sample_dir).collect()
    }
    for doc_id, text in corpora["sample"]:
        pii_values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in actual[doc_id] for value in pii_values)
        assert len(actual[doc_id]) == len(text) and (
            pii_values or actual[doc_id] == text
        )
