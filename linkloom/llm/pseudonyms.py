"""Replace personal data (PII) with format-preserving pseudonyms derived from a secret key.

Each value is matched by a regex, validated, and permuted among the valid values of its format. The
pseudonym depends only on the key and the value, not on its separators, so equal values stay linked
across documents and runs without a lookup table or a shuffle, and different values never collide.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import temp_column_name, with_text_columns
from linkloom.llm.feistel import Permutation

_MONTHS = "January February March April May June July August September October November December".split()
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US social security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_HEX_DIGITS = "0123456789abcdef"
_KEY_ID_SYMBOLS = string.ascii_uppercase + string.digits

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
# Every PII value contains a match for this pattern, and no value spans multiple lines.
_PREFILTER_PATTERN = re.compile("[0-9@]|A[KS]IA|[a-fA-F]{16}")


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize `text` and add `pseudonyms`, the (kind, start, end) spans in code points of the new text.

    - `card`: 13 to 19 digits with a valid Luhn check digit. The pseudonym also passes the check.
    - `account`: 16 digits that fail the Luhn check, such as a mistyped card. The pseudonym also fails it.
    - `iban`: an IBAN with valid check digits. The country code is preserved.
    - `ssn`: a US social security number from the issued ranges.
    - `phone`: 8 to 15 digits after a plus, or the ten-digit North American form. The country prefix is preserved.
    - `ipv4`: each octet keeps its number of digits.
    - `date`: a date from 1900 to 2099. Parsed month first with slashes where possible, and day first with dots.
    - `email`: only the local part, before the @, is replaced.
    - `secret`: 16 or more hexadecimal digits assigned to a token, key or password, or a cloud access key id.

    Values that fail validation are left unchanged, as are null texts and texts without PII.
    Rows are processed independently, so duplicate rows produce identical output.
    """
    return _rewrite_documents(docs, Permutation(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` with the same key; `pseudonyms` then holds the spans of the restored values."""
    return _rewrite_documents(docs, Permutation(key, backwards=True))


def _rewrite_documents(docs: DataFrame, permutation: Permutation) -> DataFrame:
    if len(permutation.key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    new_text_col = temp_column_name("text")

    def rewrite_batch(texts: pa.Array) -> dict[str, pa.Array]:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN.pattern), texts, ""
        ).to_pylist()
        results = [_rewrite_text(text, permutation) for text in candidates]
        return {
            new_text_col: pa.array(
                [text if spans else None for text, spans in results], pa.string()
            ),
            "pseudonyms": pa.array(
                [spans for _, spans in results], pa.list_(_SPAN_TYPE)
            ),
        }

    schema = f"{new_text_col} string, pseudonyms array<struct<kind: string, start: long, end: long>>"
    rewritten = with_text_columns(docs, "text", schema, rewrite_batch)
    return rewritten.withColumn("text", F.coalesce(new_text_col, "text")).drop(
        new_text_col
    )


def _rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    segments = []
    spans = []
    input_offset = 0
    output_offset = 0
    line_start = 0
    for line in text.split("\n"):
        for start, end, kind, pseudonym in (
            _find_replacements(line, permutation)
            if _PREFILTER_PATTERN.search(line)
            else ()
        ):
            segments += [text[input_offset : line_start + start], pseudonym]
            output_offset += len(segments[-2]) + len(pseudonym)
            spans.append((kind, output_offset - len(pseudonym), output_offset))
            input_offset = line_start + end
        line_start += len(line) + 1
    return "".join([*segments, text[input_offset:]]), spans


def _find_replacements(
    line: str, permutation: Permutation
) -> list[tuple[int, int, str, str]]:
    """Return sorted (start, end, kind, pseudonym) tuples. If valid matches overlap, `_FORMATS` order sets priority."""
    replacements = []
    replaced_mask = bytearray(len(line))
    for kind, pattern, permute in _FORMATS:
        for match in pattern.finditer(line):
            start, end = match.span("value")
            if not any(replaced_mask[start:end]) and (
                pseudonym := permute(match, permutation)
            ):
                replacements.append((start, end, kind, pseudonym))
                replaced_mask[start:end] = b"\1" * (end - start)
    return sorted(replacements)


def _permute_email(match: re.Match, permutation: Permutation) -> str:
    return (
        _permute_within_char_classes(
            match["name"], permutation, f"email{match['host'].lower()}"
        )
        + match["host"]
    )


def _permute_secret(match: re.Match, permutation: Permutation) -> str:
    value = match["value"]
    pseudonym = "".join(
        permutation.symbols(value.lower(), [_HEX_DIGITS] * len(value), "secret")
    )
    return pseudonym.upper() if value.isupper() else pseudonym


def _permute_key_id(match: re.Match, permutation: Permutation) -> str:
    prefix = match["value"][:4]
    suffix = match["value"][4:]
    return prefix + "".join(
        permutation.symbols(suffix, [_KEY_ID_SYMBOLS] * len(suffix), "key id")
    )


def _permute_iban(match: re.Match, permutation: Permutation) -> str | None:
    iban = match["value"].replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if not 15 <= len(iban) <= 34 or check_digits != _iban_check_digits(
        country, account
    ):
        return None
    account = _permute_within_char_classes(account, permutation, f"iban/{country}")
    return _apply_format(
        match["value"], country + _iban_check_digits(country, account) + account
    )


def _permute_card(match: re.Match, permutation: Permutation, valid: bool) -> str | None:
    number = _extract_digits(match["value"])
    remainder = _luhn_remainder(number)
    if (remainder == 0) != valid or not 13 <= len(number) <= 19:
        return None
    # Keep the first digit (the industry identifier) and choose the check digit to preserve the Luhn remainder.
    payload = number[0] + _permute_within_char_classes(
        number[1:-1], permutation, f"card/{number[0]}/{remainder}"
    )
    return _apply_format(
        match["value"], f"{payload}{(remainder - _luhn_remainder(f'{payload}0')) % 10}"
    )


def _permute_ssn(match: re.Match, permutation: Permutation) -> str | None:
    fields = [int(field) for field in match["value"].split("-")]
    if not all(
        field in valid_values
        for field, valid_values in zip(fields, _SSN_FIELDS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.symbols(fields, _SSN_FIELDS, "ssn"))


def _permute_ipv4(match: re.Match, permutation: Permutation) -> str | None:
    fields = match["value"].split(".")
    if not all(int(field) in _OCTETS[len(field)] for field in fields):
        return None
    octets = permutation.symbols(
        list(map(int, fields)), [_OCTETS[len(field)] for field in fields], "ipv4"
    )
    return ".".join(map(str, octets))


def _permute_phone(match: re.Match, permutation: Permutation) -> str | None:
    number = _extract_digits(match["value"])
    if not 8 <= len(number) <= 15:
        return None
    # Only zones 1 and 7 have one-digit country codes. A number without a plus belongs to zone 1.
    prefix = (
        number[: 1 if number[0] in "17" else 2]
        if match["value"].startswith("+")
        else ""
    )
    return _apply_format(
        match["value"],
        prefix
        + _permute_within_char_classes(
            number[len(prefix) :], permutation, f"phone/{prefix or 1}"
        ),
    )


def _permute_date(match: re.Match, permutation: Permutation) -> str | None:
    month = (
        int(match["month"])
        if match["month"].isdigit()
        else _MONTHS.index(match["month"]) + 1
    )
    try:
        original = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None

    def has_same_format(day_index: int) -> bool:
        """Check that a candidate date has the same field widths and day/month ambiguity as the original."""
        other = date.fromordinal(_DAYS[day_index])
        return (other.month < 10, other.day < 10, other.day <= 12) == (
            original.month < 10,
            original.day < 10,
            original.day <= 12,
        )

    permuted = date.fromordinal(
        _DAYS[
            permutation.number(
                _DAYS.index(original.toordinal()), len(_DAYS), "date", has_same_format
            )
        ]
    )
    fields = (
        (
            str(getattr(permuted, name)).zfill(len(match[name]))
            if match[name].isdigit()
            else _MONTHS[permuted.month - 1]
        )
        for name in sorted(("year", "month", "day"), key=match.start)
    )
    return re.sub(r"\w+", lambda _: next(fields), match["value"])


def _permute_within_char_classes(
    value: str, permutation: Permutation, tweak: str
) -> str:
    """Permute a string so that digits stay digits, letters keep their case and script, and the rest is unchanged."""
    return "".join(
        permutation.symbols(value, [_get_char_class(char) for char in value], tweak)
    )


def _get_char_class(char: str) -> str:
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    category = unicodedata.category(char)
    return "".join(other for other in block if unicodedata.category(other) == category)


def _apply_format(template: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumeric characters of `template` with `symbols`, preserving separators."""
    symbol_iter = iter(symbols)
    return "".join(next(symbol_iter) if char.isalnum() else char for char in template)


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _luhn_remainder(number: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
    )


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02}"


def _compile_standalone_pattern(
    pattern: str, after: str = r"(?![a-zA-Z\d]|[.-]\d)"
) -> re.Pattern:
    """Compile `pattern` so that it does not match inside a longer word or number."""
    return re.compile(
        rf"(?<![a-zA-Z\d])(?<!\d[.-])(?P<value>{pattern}){after}", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS)})"
_SIXTEEN_DIGIT_PATTERN = r"\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4}"
_EMAIL_PATTERN = r"(?<![\w.%+-])(?P<value>(?P<name>[\w.%+-]{1,254}+)(?P<host>@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}))"
_SECRET_PATTERN = r"""(?i:token|secret|key|password)\W{1,12}(?P<value>[0-9a-f]{16,128}|[0-9A-F]{16,128})\b"""
_NANP_PHONE_PATTERN = r"(?<![\w+.-])(?:1[.-])?(?P<value>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w|[.-]\d)"

_FORMATS: tuple[
    tuple[str, re.Pattern, Callable[[re.Match, Permutation], str | None]], ...
] = (
    ("email", re.compile(_EMAIL_PATTERN), _permute_email),
    ("secret", re.compile(_SECRET_PATTERN), _permute_secret),
    ("secret", _compile_standalone_pattern(r"A[KS]IA[A-Z\d]{16}"), _permute_key_id),
    (
        "iban",
        _compile_standalone_pattern(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _permute_iban,
    ),
    (
        "phone",
        _compile_standalone_pattern(
            r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        ),
        _permute_phone,
    ),
    (
        "phone",
        _compile_standalone_pattern(r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"),
        _permute_phone,
    ),
    (
        "card",
        _compile_standalone_pattern(_SIXTEEN_DIGIT_PATTERN),
        partial(_permute_card, valid=True),
    ),
    (
        "account",
        _compile_standalone_pattern(_SIXTEEN_DIGIT_PATTERN),
        partial(_permute_card, valid=False),
    ),
    (
        "card",
        _compile_standalone_pattern(r"[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}"),
        partial(_permute_card, valid=True),
    ),
    ("ssn", _compile_standalone_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    ("phone", re.compile(_NANP_PHONE_PATTERN, re.ASCII), _permute_phone),
    ("ipv4", _compile_standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4),
    (
        "date",
        _compile_standalone_pattern(
            rf"{_YEAR}(?P<gap>[-/]){_MONTH}(?P=gap){_DAY}", after=r"(?![\d]|-\d)"
        ),
        _permute_date,
    ),
    ("date", _compile_standalone_pattern(rf"{_MONTH}/{_DAY}/{_YEAR}"), _permute_date),
    (
        "date",
        _compile_standalone_pattern(rf"{_DAY}(?P<gap>[./-]){_MONTH}(?P=gap){_YEAR}"),
        _permute_date,
    ),
    (
        "date",
        _compile_standalone_pattern(rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}"),
        _permute_date,
    ),
    (
        "date",
        _compile_standalone_pattern(rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _permute_date,
    ),
)
