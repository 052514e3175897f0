import random
from hashlib import sha256

import pytest

from lurelake.llm import queries
from lurelake.llm.piece_codec import build_chunk_table, decode, encode, round_trip
from lurelake.session import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)

SYMBOLS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\t",
    "\0",
    "the",
    "é",
    "漢",
    "🙂",
    "<s>",
    "�",
    "—",
    "1",
]


@pytest.fixture(scope="module")
def model():
    return queries.piece_model()


@pytest.mark.parametrize("table_size", [0, 20, 10_000])
def test_codec_matches_sentencepiece_for_any_chunk_table_size(spark, model, table_size):
    rng = random.Random(3)
    texts = ["".join(rng.choices(SYMBOLS, k=rng.randint(1, 12))) for _ in range(600)]
    rows = [
        *enumerate([*texts, *SYMBOLS, None, "", "x" * 3000]),
        (None, "a"),
        (1, "a"),
        (1, "a"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "ids", "decoded")
    chunk_table = build_chunk_table(docs_df, model, table_size)
    assert len(set(chunk_table["chunk"].to_pylist())) == len(chunk_table) <= table_size
    actual = decode(encode(docs_df, model, chunk_table), model).collect()
    assert len(actual) == len(rows)
    assert all(row.ids == model.encode(row.text or "") for row in actual)
    assert all(
        row.decoded == (model.decode(row.ids) if row.ids else "") for row in actual
    )
    assert_columns_preserved(actual)


def test_round_trip_preserves_long_text(spark, model):
    text = random_text(0, 20_000) * 20
    docs_df = make_documents_df(spark, [(1, text), (2, "short")])
    actual = (
        round_trip(docs_df, model, build_chunk_table(docs_df, model))
        .filter("doc_id = 1")
        .first()
    )
    assert (actual.ids, actual.decoded) == (model.encode(text), text)


def test_invalid_utf8_decodes_to_replacement_character(spark, model):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        round_trip(docs_df, model, build_chunk_table(docs_df, model))
        .select("decoded")
        .first()[0]
        == "a�b"
    )


def test_decode_skips_null_and_out_of_range_ids(spark, model):
    token_ids = model.encode("word")
    ids_df = create_local_df(
        spark, [(None,), ([],), ([None, -1, 10**6, *token_ids],)], "ids array<bigint>"
    )
    assert [row.decoded for row in decode(ids_df, model).collect()] == ["", "", "word"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_and_null_input(spark, model, rows):
    docs_df = make_documents_df(spark, rows)
    actual = round_trip(docs_df, model, build_chunk_table(docs_df, model)).collect()
    assert [(row.ids, row.decoded) for row in actual] == [([], "")] * len(rows)


def test_query_matches_sentencepiece(spark, model, sample_dir, sample):
    def expected_row(doc_id, text):
        ids = model.encode(text or "")
        hash_inputs = (",".join(map(str, ids)), model.decode(ids) if ids else "")
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    actual = queries.piece_round_trip(spark, sample_dir).collect()
    rows = sample("documents", "doc_id", "text")
    assert sorted_rows(actual) == sorted_rows(expected_row(*row) for row in rows)
