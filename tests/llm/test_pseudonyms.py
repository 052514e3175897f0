# All PII and keys in this file are synthetic test data.
import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest

from lurelake.llm import queries
from lurelake.llm.feistel import permute
from lurelake.llm.pseudonyms import pseudonymize, restore
from lurelake.session import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)

KEY = b"made-up key"
PII_SAMPLES = {
    "Ann.Lee42@mail.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "219-09-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "(017) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "29/02/2020": "date",
    "5.3.1980": "date",
    "1980-11-5": "date",
}


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(number):
    digits = list(map(int, number))
    return (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0


def get_pseudonyms(spark, key):
    values = list(PII_SAMPLES)
    docs_df = make_documents_df(
        spark, [(doc_id, f"🙂 é {value}. End") for doc_id, value in enumerate(values)]
    )
    rows = pseudonymize(docs_df, key).collect()
    for doc_id, text, spans in rows:
        assert spans == [(PII_SAMPLES[values[doc_id]], 4, 4 + len(values[doc_id]))]
        assert text.startswith("🙂 é ") and text.endswith(". End")
    return {values[doc_id]: text[4:-5] for doc_id, text, _ in rows}


@pytest.mark.parametrize("size", [1, 2, 3, 10, 256, 257, 5000])
def test_feistel_permutation_is_bijective(size):
    assert sorted(permute(value, size, KEY, "t") for value in range(size)) == list(
        range(size)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 256, 257, 5000])
def test_inverse_feistel_permutation_restores_input(size):
    permuted = [permute(value, size, KEY, "t") for value in range(size)]
    assert [permute(value, size, KEY, "t", inverse=True) for value in permuted] == list(
        range(size)
    )


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    pseudonyms = get_pseudonyms(spark, KEY)
    assert all(
        pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        for value in PII_SAMPLES
    )

    assert passes_luhn(pseudonyms["4111111111111111"])
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"])

    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    date_formats = {
        "2020-02-29": "%Y-%m-%d",
        "29.02.2020": "%d.%m.%Y",
        "02/29/2020": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert not set(pseudonyms.values()) & set(
        get_pseudonyms(spark, b"another key").values()
    )


def test_pseudonymizes_cards_with_any_leading_digit(spark):
    candidates = (
        f"{first}23456789012345{last}" for first in range(10) for last in range(10)
    )
    cards = list(filter(passes_luhn, candidates))
    cards += [" ".join(re.findall("....", card)) for card in cards]
    pseudonymized_df = pseudonymize(make_documents_df(spark, enumerate(cards)), KEY)
    for doc_id, text, spans in pseudonymized_df.collect():
        assert spans == [("card", 0, len(cards[doc_id]))]
        assert text != cards[doc_id] and passes_luhn(extract_digits(text))
    assert [
        row.text for row in sorted(restore(pseudonymized_df, KEY).collect())
    ] == cards


def test_date_pseudonyms_are_unique_across_formats_and_consistent_across_padding(spark):
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(3650)]
    padded_dates = {
        day.strftime(fmt) for day in days for fmt in ("%m/%d/%Y", "%d/%m/%Y")
    }

    def strip_padding(value):
        return re.sub(r"\b0", "", value)

    values = sorted(padded_dates | set(map(strip_padding, padded_dates)))
    actual = pseudonymize(make_documents_df(spark, enumerate(values)), KEY).collect()
    pseudonyms = {values[row.doc_id]: row.text for row in actual}
    assert len(set(pseudonyms.values())) == len(values)
    assert all(
        pseudonyms[strip_padding(value)] == strip_padding(pseudonyms[value])
        for value in padded_dates
    )


def test_restore_recovers_text_only_with_correct_key(spark):
    rng = random.Random(5)
    fragments = [*PII_SAMPLES, "4111", "@", "🙂", *" " * 20, *".-/\n"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    texts += [*PII_SAMPLES, None, "", f"{random_text(0, 400_000)} 192.0.2.17"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    pseudonymized_df = pseudonymize(
        with_conflicting_columns(make_documents_df(spark, rows), "spans"), KEY
    )
    actual = restore(pseudonymized_df, KEY).collect()
    assert sorted_rows((row.doc_id, row.text) for row in actual) == sorted_rows(rows)
    assert_columns_preserved(actual)
    assert not {
        row.text for row in restore(pseudonymized_df, b"another key").collect()
    } & set(PII_SAMPLES)


def test_restore_skips_invalid_and_duplicate_spans(spark):
    pseudonymized_df = pseudonymize(
        make_documents_df(spark, [(1, "at 192.0.2.17")]), KEY
    )
    text = pseudonymized_df.first().text
    schema = pseudonymized_df.schema.toDDL()
    invalid_spans = [
        None,
        ("ip", None, 13),
        ("ip", 0, 2),
        ("card", 3, 13),
        ("ip", -10, 13),
        ("ip", 50, 60),
    ]
    rows = [
        (0, text, None),
        (1, text, invalid_spans),
        (2, None, invalid_spans),
        (3, text, invalid_spans + [("ip", 3, 13)] * 2),
    ]
    actual = sorted(restore(create_local_df(spark, rows, schema), KEY).collect())
    assert [row.text for row in actual] == [text, text, None, "at 192.0.2.17"]


def test_pii_near_misses_and_edge_cases_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "999.1.1.1",
        "1.2.3.4.5",
        "2021-02-29",
        "000-12-3456",
        "in 1999",
    ]
    texts += [
        "GB00 WEST 1234 5698 7654 32",
        "ab4111111111111111",
        "1" * 100_000,
        "",
        None,
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "pii_spans"
    )
    actual = pseudonymize(docs_df, KEY).collect()
    texts_and_spans = [(row.text, row.pii_spans) for row in actual]
    assert sorted_rows(texts_and_spans) == sorted_rows((text, []) for text in texts)
    assert_columns_preserved(actual)


def test_pseudonyms_are_consistent_across_long_and_short_texts(spark):
    rows = [(1, f"{random_text(0, 400_000)} 192.0.2.17"), (2, "192.0.2.17")]
    long_doc, short_doc = sorted(
        pseudonymize(make_documents_df(spark, rows), KEY).collect()
    )
    assert long_doc.text == rows[0][1][:-10] + short_doc.text != rows[0][1]


def test_empty_input_returns_no_rows(spark):
    pseudonymized_df = pseudonymize(make_documents_df(spark, []), KEY)
    assert pseudonymized_df.collect() == restore(pseudonymized_df, KEY).collect() == []


def test_round_trip_preserves_sample_corpus(spark, sample_dir, sample, settings):
    settings({queries.PSEUDONYM_KEY_SETTING: KEY.decode()})
    restored_df = restore(queries.pii_pseudonyms(spark, sample_dir), KEY).select(
        "doc_id", "text"
    )
    assert sorted_rows(restored_df.collect()) == sorted_rows(
        sample("documents", "doc_id", "text")
    )


def test_query_replaces_only_pii(spark, sample_dir, sample):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\b\d{16}\b|(?:\d+\.){3}\d+"
    )
    texts = dict(sample("documents", "doc_id", "text"))
    actual = queries.pii_pseudonyms(spark, sample_dir).collect()
    assert len(actual) == len(texts) and any(row.pii_spans for row in actual)
    for doc_id, text, _ in actual:
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])
        for original, replacement in zip(
            pii_pattern.findall(texts[doc_id]), pii_pattern.findall(text), strict=True
        ):
            is_invalid_card = original.isdigit() and not passes_luhn(original)
            assert (replacement == original) == is_invalid_card
