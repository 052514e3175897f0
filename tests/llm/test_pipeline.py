from string import ascii_lowercase

import pytest

import corpus_pipeline
from lurelake.llm import queries
from lurelake.llm.scratch import materialize_result
from lurelake.session import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    clean_texts = {
        doc_id: f"{random_text(doc_id, 60)}\n{random_text(-doc_id - 1000, 60)}"
        for doc_id in range(80)
    }
    clean_texts |= {80: random_text(80, 50_000), None: random_text("no id", 60)}
    dirty_texts = {
        100: random_text(100, 80, "абвгдеж"),
        101: None,
        102: "",
        103: clean_texts[0],
        104: f"{random_text(104, 60)}\n{random_text(1, 60)}",
        105: clean_texts[2].replace("\n", " abc "),
        106: f"{random_text(106, 60)} {BENCHMARK_ITEM}",
    }
    rows = [
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in dirty_texts.items()
    ] + [rows[3]]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), "ids", "rejected"
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = {*clean_texts, *dirty_texts}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_result(stage(spark, docs_df, folder))
        actual = docs_df.collect()
        dropped_by_stage[name] = remaining_ids - (
            remaining_ids := {row.doc_id for row in actual}
        )

    assert dropped_by_stage == {
        "language_id": {100, 101, 102},
        "line_dedup": {103},
        "jaccard_join": {105},
        "decontamination": {106},
        "sentencepiece": set(),
    }
    expected = [*clean_texts.items(), (104, random_text(104, 60))]
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(expected)
    model = queries.piece_model()
    assert all(row.ids == model.encode(row.text) and row.restores for row in actual)
    assert all(row.n_chars == len(row.text) for row in actual)
    assert_columns_preserved(actual)


@pytest.mark.parametrize("rare", [[], [(200, random_text(200, 60, "აბგდევ"), "rare")]])
def test_language_filter_drops_mislabeled_foreign_text_and_noise(spark, folder, rare):
    # The foreign-language text and noise are synthetic.
    alphabets = [
        "абвгдеж",
        "的一是不了人我在",
        "αβγδεζηθ",
        ascii_lowercase,
        "AQgw019+/=",
    ]
    clean_rows = [
        (doc_id, random_text(doc_id, 80), "xx") for doc_id in range(100)
    ] + rare
    mislabeled_rows = [
        (300 + i, random_text(i, 200, alphabet), "xx")
        for i, alphabet in enumerate(alphabets)
    ]
    docs_df = create_local_df(
        spark,
        [*clean_rows, *mislabeled_rows, *mislabeled_rows],
        "doc_id bigint, text string, lang string",
    )
    actual = corpus_pipeline.keep_known_languages(spark, docs_df, folder).collect()
    assert sorted(row.doc_id for row in actual) == [doc_id for doc_id, *_ in clean_rows]


def test_empty_input_returns_no_rows(spark, folder):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
