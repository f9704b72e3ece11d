"""Tests for format-preserving pseudonymization. All keys and PII are synthetic."""

import re
from collections import Counter
from datetime import date

import pytest

from linkloom.llm import queries
from linkloom.llm.feistel import Permutation
from linkloom.llm.pseudonyms import pseudonymize, restore
from tests.helpers import collect_by_key, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_text

TEST_KEY = b"a key made up for the tests"

PII_SAMPLES = {
    "4111 1111 1111 1111": "card",
    "4111-1111-1111-1111": "card",
    "4111111111111111": "card",
    "378282246310005": "card",
    "4111111111111112": "account",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "+1 (017) 555-0113": "phone",
    "017-555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.41": "ipv4",
    "1984-02-29": "date",
    "2/29/1984": "date",
    "29.02.1984": "date",
    "February 29, 1984": "date",
    "3/4/2001": "date",
    "Zoë.o-k+7@mail.example.com": "email",
}
NON_PII_TEXTS = [
    "Version 2.0 costs 1,299.00 in 2024, or 3/4 of that.",
    "999.1.1.1 1.2.3.4.5 2023-02-30 000-12-3456 666-12-3456",
    "GB00 WEST 1234 5698 7654 32 and 12345678901234567890123 and @handle",
    "commit 0123456789abcdef0123456789abcdef01234567",
]


def shape(value):
    return re.sub(
        r"\w",
        lambda match: "9" if match[0].isdigit() else "A" if match[0].isupper() else "a",
        value,
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    """Map each PII sample to its detected type and pseudonym when embedded in a sentence."""
    docs_df = make_documents_df(
        spark, enumerate(f"😀\nsee {value}, now." for value in PII_SAMPLES)
    )
    replacements = {}
    for row, value in zip(
        sorted(pseudonymize(docs_df, TEST_KEY).collect()), PII_SAMPLES, strict=True
    ):
        ((pii_type, start, end),) = row.pseudonyms
        assert (row.text[:start], row.text[end:]) == ("😀\nsee ", ", now.")
        replacements[value] = pii_type, row.text[start:end]
    return replacements


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_feistel_permutation_is_invertible_with_no_fixed_points(size):
    outputs = [
        Permutation(TEST_KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    assert [
        Permutation(TEST_KEY, backwards=True).number(output, size, "tweak")
        for output in outputs
    ] == list(range(size))


def test_different_keys_and_tweaks_produce_different_permutations():
    key_tweak_pairs = [(TEST_KEY, "one"), (TEST_KEY, "two"), (TEST_KEY[::-1], "one")]
    assert (
        len(
            {
                Permutation(key).number(5, 10**12, tweak)
                for key, tweak in key_tweak_pairs
            }
        )
        == 3
    )


def test_pseudonyms_are_valid_and_preserve_format_for_each_pii_type(pseudonyms):
    for value, (pii_type, pseudonym) in pseudonyms.items():
        assert pii_type == PII_SAMPLES[value] and pseudonym != value
        assert shape(pseudonym) == shape(value) or value.startswith("February")
        if pii_type in ("card", "account"):
            assert passes_luhn(pseudonym) == (pii_type == "card")
        if pii_type == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in pseudonym[4:] + pseudonym[:4]
                        if char != " "
                    )
                )
                % 97
                == 1
            )
        if pii_type == "ipv4":
            assert max(map(int, pseudonym.split("."))) < 256


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    digits = {
        value: re.sub(r"\D", "", pseudonym)
        for value, (_, pseudonym) in pseudonyms.items()
    }
    assert (
        digits["4111 1111 1111 1111"]
        == digits["4111-1111-1111-1111"]
        == digits["4111111111111111"]
    )
    assert digits["+1 (017) 555-0113"] == "1" + digits["017-555-0113"]
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"][1])
    assert pseudonyms["29.02.1984"][1] == f"{expected_date:%d.%m.%Y}"
    assert (
        pseudonyms["2/29/1984"][1]
        == f"{expected_date.month}/{expected_date.day}/{expected_date.year}"
    )
    assert (
        pseudonyms["February 29, 1984"][1]
        == f"{expected_date:%B} {expected_date.day}, {expected_date.year}"
    )


def test_pseudonymization_round_trips_and_preserves_non_pii_text(spark):
    secret = f'token = "{"0123456789abcdef" * 2}"'
    sensitive_texts = [
        " and ".join(PII_SAMPLES),
        f"{make_random_text(1, 100_000)} 192.0.2.41",
        secret,
        secret,
        "AKIA" + "X" * 16,
    ]
    clean_texts = [*EDGE_CASE_TEXTS, *NON_PII_TEXTS, "7" * 100_000, "a." * 50_000 + "@"]
    rows = [*enumerate(clean_texts), *((None, text) for text in sensitive_texts)]
    pseudonymized_df = pseudonymize(
        make_documents_df(spark, rows, "pseudonyms"), TEST_KEY
    )
    for row in pseudonymized_df.collect():
        assert (row[:2] in rows) == (row.doc_id is not None) == (not row.pseudonyms)
    assert Counter(
        collect_sorted_rows(restore(pseudonymized_df, TEST_KEY).drop("pseudonyms"))
    ) == Counter(rows)


def test_handles_empty_input_and_rejects_short_key(spark):
    assert pseudonymize(make_documents_df(spark, []), TEST_KEY).collect() == []
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(make_documents_df(spark, []), b"short")


def test_replaces_all_pii_in_sample_data(spark, sample_tables, sample_texts):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\d{16}|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+|[0-9a-f]{40}",
        re.IGNORECASE,
    )
    pseudonymized = collect_by_key(queries.pseudonymized_texts(spark, sample_tables))
    assert sum(count for _, count in pseudonymized.values()) > 5
    for doc_id, text in sample_texts.items():
        pii_values = pii_pattern.findall(text)
        assert not any(value in pseudonymized[doc_id][0] for value in pii_values)
        assert pii_values or pseudonymized[doc_id] == (text, 0)
