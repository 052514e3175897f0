import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lurelake.llm import queries
from lurelake.llm.char_models import (
    CODE_POINTS,
    fit_char_models,
    kneser_ney,
    witten_bell,
)
from lurelake.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from lurelake.session import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "aeklmnost", "bb": "aiéklpruv"}
LABELLED_SCHEMA = "text string, lang string"


def reference_kneser_ney(texts, order, eval_text):
    """Compute bits per character for ``eval_text`` using the recursive Kneser-Ney definition."""

    def get_ngrams(text):
        padded = "^" * (order - 1) + text.lower()
        return [padded[i : i + order] for i in range(len(text))]

    counts = {order: Counter(ngram for text in texts for ngram in get_ngrams(text))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / CODE_POINTS
        ngram_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        n1, n2 = (list(ngram_counts.values()).count(count) for count in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        backoff = discount * len(context_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff) / sum(context_counts)

    return sum(-math.log2(probability(ngram)) for ngram in get_ngrams(eval_text)) / len(
        eval_text
    )


def make_single_label_df(spark, texts):
    return create_local_df(
        spark, [("x", text) for text in texts], "label string, text string"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(i, 20 + i, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for i in range(150)
    ]
    rows += [(None, "aa"), ("", "aa"), ("123", "cc"), ("no language", None), rows[0]]
    return fit_language_model(
        with_conflicting_columns(create_local_df(spark, rows, LABELLED_SCHEMA), "label")
    )


def test_kneser_ney_smoothing_matches_reference(spark):
    texts = [random_text(seed, 30, "abcé🙂") for seed in range(6)] + ["A\0"]
    models, _ = fit_char_models(
        make_single_label_df(spark, texts), 3, kneser_ney, 10**6
    )
    eval_texts = [texts[0], "ab zz🙂É", "b"]
    expected = [reference_kneser_ney(texts, 3, eval_text) for eval_text in eval_texts]
    assert models.cross_entropy(pa.array(eval_texts))[0][:, 0] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("smoothing", [kneser_ney, witten_bell])
def test_pruned_model_probabilities_sum_to_one(spark, smoothing):
    texts = [random_text(seed, 50, "abcde") for seed in range(8)]
    models, _ = fit_char_models(
        make_single_label_df(spark, texts), 3, smoothing, most_grams=200
    )
    assert 0 < len(models.models[0].grams.keys) <= 200
    ngrams = np.full((CODE_POINTS, 3), ord("a"), np.uint32)
    ngrams[:, -1] = np.arange(CODE_POINTS)
    assert models.probabilities(ngrams).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_other_text(spark, model):
    mixed_text = (
        random_text(1, 2000, ALPHABETS["aa"])
        + random_text(2, 4000, ALPHABETS["bb"]) * 100
    )
    cases = {
        random_text(900, 40, ALPHABETS["aa"]): ("aa", False),
        random_text(901, 40, ALPHABETS["bb"]).upper(): ("bb", False),
        mixed_text: ("bb", False),
        None: ("und", True),
        "": ("und", True),
        "12 + 34 🙂": ("und", True),
    }
    unknown_lang_text = random_text(902, 40, "абвгдеж")
    rows = [(None, text) for text in [*cases, unknown_lang_text, unknown_lang_text]]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "score", "rejected")
    result = identify_languages(docs, model).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    predictions = {row.text: (row.lang_pred, row.rejected) for row in result}
    assert predictions.pop(unknown_lang_text) in [("aa", True), ("bb", True)]
    assert predictions == cases
    filtered = drop_rejected(docs, model)
    assert filtered.columns == docs.columns and filtered.count() == 3
    assert_columns_preserved(result)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_local_df(spark, [("same", "zz"), ("same", "yy")], LABELLED_SCHEMA)
    )
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "same")]), tied_model
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("yy", 0.5, False)


def test_empty_training_set_or_corpus(spark, model):
    untrained_model = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "text")]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, False)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir, sample):
    true_labels = dict(sample("documents", "doc_id", "lang"))
    result = queries.language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    held_out = [row for row in result if row.held_out]
    assert len(result) == len(true_labels)
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert np.mean([row.rejected for row in held_out]) < 0.03
