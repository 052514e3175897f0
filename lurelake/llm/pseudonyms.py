"""Format-preserving pseudonymization of PII.

A value that passes its format's validation is mapped through a keyed permutation of the valid
values. Pseudonyms are therefore valid and collision-free, and equal values get the same pseudonym
across documents regardless of punctuation, without a shared lookup table.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct

from lurelake.llm.batches import map_slices
from lurelake.llm.columns import with_struct_fields
from lurelake.llm.feistel import FeistelCipher

DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_AREAS = [area for area in range(1, 900) if area != 666]
_RESULT_SCHEMA = (
    "text string, pii_spans array<struct<kind: string, start: int, end: int>>"
)


def pseudonymize(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in the full ``text`` with pseudonyms and record the locations in ``pii_spans``.

    :data:`PII_FORMATS` lists the supported kinds. Each span has ``kind``, ``start`` and ``end``
    (0-based code point offsets, end exclusive). Lengths are preserved, so spans apply to both the
    input and output text. If matches overlap, the kind listed first takes precedence. Matches that
    fail validation and null or empty texts are left unchanged. Rows are processed independently,
    including duplicates, and empty input returns an empty DataFrame.

    Anyone with ``key`` can :func:`restore` the texts. Pseudonyms are consistent across texts only
    under the same key.
    """
    slice_fn = partial(_pseudonymize_slice, _get_cipher(key, inverse=False))
    return with_struct_fields(
        docs_df, map_slices(slice_fn, _valid_utf8_text(), _RESULT_SCHEMA)
    )


def restore(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize`, restoring the original values in ``text`` at ``pii_spans``.

    Null texts stay null. A span is skipped if it is null, starts before the previous span ends, or
    does not contain a valid value of its kind. Rows are processed independently, and empty input
    returns an empty DataFrame. A wrong key produces different pseudonyms rather than an error.
    """
    slice_fn = partial(_restore_slice, _get_cipher(key, inverse=True))
    text_and_spans = struct(
        _valid_utf8_text().alias("text"), col("pii_spans").alias("spans")
    )
    return with_struct_fields(
        docs_df, map_slices(slice_fn, text_and_spans, "text string")
    )


def _get_cipher(key: bytes, inverse: bool) -> FeistelCipher:
    if not key:
        raise ValueError("The key must not be empty.")
    return FeistelCipher(key, inverse)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _fill_template(template: str, characters: Iterable[str]) -> str:
    """Replace the alphanumerics in ``template`` with ``characters`` in order, preserving case."""
    char_iter = iter(characters)
    return "".join(
        (
            (next(char_iter).upper() if char.isupper() else next(char_iter))
            if char.isalnum()
            else char
        )
        for char in template
    )


def _permute_preserving_format(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Map ``value`` to a string with the same pattern of letters, digits and other characters."""
    chars = list(filter(str.isalnum, value.lower()))
    alphabets = [
        string.digits if char.isdigit() else string.ascii_lowercase for char in chars
    ]
    return _fill_template(value, cipher.fields(chars, alphabets, tweak))


def _replace_email(value: str, cipher: FeistelCipher) -> str:
    local_part, host = value.split("@")
    domain, tld = host.rsplit(".", 1)
    permuted_host = f"{_permute_preserving_format(domain, cipher, 'domain')}.{tld}"
    plaintext_host = permuted_host if cipher.inverse else host
    return f"{_permute_preserving_format(local_part, cipher, plaintext_host.lower())}@{permuted_host}"


def _replace_iban(value: str, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(bban: str) -> str:
        number = "".join(str(int(char, 36)) for char in bban + iban[:2])
        return f"{98 - int(number) * 100 % 97:02}"

    iban = value.replace(" ", "")
    if len(iban) < 15 or iban[2:4] != compute_check_digits(iban[4:]):
        return None
    bban = _permute_preserving_format(iban[4:], cipher, f"iban {iban[:2]}")
    return _fill_template(value, iban[:2] + compute_check_digits(bban) + bban)


def _luhn_digit(payload: str) -> str:
    digits = enumerate(map(int, reversed(payload)))
    return str(
        -sum(digit if i % 2 else sum(divmod(2 * digit, 10)) for i, digit in digits) % 10
    )


def _replace_card_number(value: str, cipher: FeistelCipher) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 13 <= len(digits) <= 19 or digits[-1] != _luhn_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_preserving_format(
        digits[1:-1], cipher, f"card {digits[0]}"
    )
    return _fill_template(value, payload + _luhn_digit(payload))


def _replace_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = list(map(int, value.split("-")))
    domains = [_SSN_AREAS, range(1, 100), range(1, 10**4)]
    if not all(field in domain for field, domain in zip(fields, domains)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.fields(fields, domains, "ssn"))


def _replace_north_american_phone(value: str, cipher: FeistelCipher) -> str:
    digits = re.sub(r"\D", "", value)
    country_code, number = digits[:-10], digits[-10:]
    alphabets = [string.digits] * 10
    # Real area codes and exchanges never start with 0 or 1. Preserve that to keep numbers valid.
    for i in (0, 3):
        alphabets[i] = "01" if number[i] in "01" else "23456789"
    return _fill_template(
        value, [*country_code, *cipher.fields(number, alphabets, "phone 1")]
    )


def _replace_international_phone(value: str, cipher: FeistelCipher) -> str:
    digits = re.sub(r"\D", "", value)
    return _fill_template(
        value,
        digits[:2]
        + _permute_preserving_format(digits[2:], cipher, f"phone {digits[:2]}"),
    )


def _replace_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    octets = list(map(int, value.split(".")))
    valid_ranges = [_OCTETS_BY_WIDTH[len(octet)] for octet in value.split(".")]
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(map(str, cipher.fields(octets, valid_ranges, "ip")))


def _replace_date(value: str, cipher: FeistelCipher) -> str | None:
    """Replace a date, parsing ambiguous ones month-first if slash-separated, else day-first."""
    fields = re.split(r"\D", value)
    field_orders = (
        ["ymd"] if len(fields[0]) == 4 else ["mdy", "dmy"] if "/" in value else ["dmy"]
    )
    for order in field_orders:
        try:
            parsed_date = date(*(int(fields[order.index(field)]) for field in "ymd"))
        except ValueError:
            continue
        if parsed_date.toordinal() in DATE_ORDINALS:
            parts = dict(zip("ymd", _permute_date(parsed_date, cipher).timetuple()))
            padded = (
                str(parts[field]).zfill(len(raw)) for field, raw in zip(order, fields)
            )
            return _fill_template(value, "".join(padded))
    return None


def _permute_date(value: date, cipher: FeistelCipher) -> date:
    """Map a date to one that fits the same formats, so the pseudonym parses the same way.

    Preserves the digit counts of the month and day, and whether the day is also a valid month.
    """

    def get_format_flags(dt: date) -> tuple[bool, bool, bool]:
        return dt.month > 9, dt.day > 9, dt.day > 12

    permuted = value
    while True:
        permuted = date.fromordinal(
            *cipher.fields([permuted.toordinal()], [DATE_ORDINALS], "date")
        )
        if get_format_flags(permuted) == get_format_flags(value):
            return permuted


class PiiFormat(NamedTuple):
    """A PII format. ``replace`` returns the pseudonym for a match, or None if it is invalid."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[str, FeistelCipher], str | None]


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a word or a longer number."""
    return re.compile(
        rf"(?<![\w+])(?<!\d[.-])(?:{pattern})(?![^\WT]|T\D|[.-]\d)", re.ASCII
    )


PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"(?<![\w%+-])[\w.%+-]{1,64}@(?:[a-z\d-]{1,63}\.){1,8}[a-z]{2,24}",
            re.ASCII | re.I,
        ),
        _replace_email,
    ),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _replace_iban,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(
            r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _replace_card_number,
    ),
    PiiFormat("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _replace_ssn),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        ),
        _replace_north_american_phone,
    ),
    PiiFormat(
        "ip", _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _replace_ip_address
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(r"\d{4}([-/])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4}"),
        _replace_date,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(r"\+[2-9](?:[ .-]?\d){7,14}"),
        _replace_international_phone,
    ),
)


def _pseudonymize_slice(cipher: FeistelCipher, texts: pa.Array) -> tuple[tuple, tuple]:
    """Pseudonymize texts, skipping those that cannot contain PII (no ``@`` or digit cluster)."""
    candidate_mask = pc.match_substring_regex(texts, r"@|\d(\D?\d){3}").to_pylist()
    results = (
        _pseudonymize_text(text, cipher) if is_candidate else (text, [])
        for text, is_candidate in zip(texts.to_pylist(), candidate_mask)
    )
    return tuple(zip(*results))


def _pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    matched_mask = bytearray(len(text))
    replacements = []
    for kind, pattern, replace in PII_FORMATS:
        position = 0
        while match := pattern.search(text, position):
            start, end = match.span()
            position = start + 1
            if not any(matched_mask[start:end]) and (
                pseudonym := replace(match[0], cipher)
            ):
                matched_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, pseudonym))
                position = end
    segments, position = [], 0
    for start, end, _, pseudonym in sorted(replacements):
        segments += [text[position:start], pseudonym]
        position = end
    spans = [(kind, start, end) for start, end, kind, _ in sorted(replacements)]
    return "".join([*segments, text[position:]]), spans


def _restore_slice(
    cipher: FeistelCipher, rows: pa.StructArray
) -> list[list[str | None]]:
    records = zip(rows.field("text").to_pylist(), rows.field("spans").to_pylist())
    return [
        [text and _restore_text(text, spans or [], cipher) for text, spans in records]
    ]


def _restore_text(text: str, spans: list[dict | None], cipher: FeistelCipher) -> str:
    segments, position = [], 0
    for span in spans:
        if (
            not span
            or None in span.values()
            or not position <= span["start"] < span["end"]
        ):
            continue
        value = text[span["start"] : span["end"]]
        for kind, pattern, replace in PII_FORMATS:
            matches_format = kind == span["kind"] and pattern.fullmatch(value)
            if matches_format and (plaintext := replace(value, cipher)):
                segments += [text[position : span["start"]], plaintext]
                position = span["end"]
                break
    return "".join([*segments, text[position:]])
