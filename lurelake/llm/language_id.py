"""Language identification using one interpolated Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy in bits per character. It is
rejected if that value is far above what is typical for the language, as happens with gibberish or
a language missing from the training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    element_at,
    expr,
    least,
    lit,
    struct,
)

from lurelake.llm.batches import map_slices
from lurelake.llm.char_models import (
    CharModels,
    fit_char_models,
    assign_fold,
    held_out_entropies,
    kneser_ney,
)
from lurelake.llm.columns import sanitize_text, with_struct_fields
from lurelake.llm.scratch import scratch_tables

UNDETERMINED = "und"

# Cross-entropy variance decreases with text length, up to about this many characters.
REFERENCE_LENGTH = 400

# Outlier rejection is disabled for languages with fewer calibration examples than this.
MIN_CALIBRATION_EXAMPLES = 10

# The variance excludes examples above this multiple of their language's median cross-entropy.
TRIM_THRESHOLD = 1.5

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


class LanguageModel(NamedTuple):
    """Character models, with each language's median cross-entropy and allowed excess over it."""

    characters: CharModels
    usual: np.ndarray
    allowed_excess: np.ndarray
    by_fold: Sequence[CharModels] = ()


def fit_language_model(
    examples: DataFrame,
    order: int = 4,
    tolerance: float = 6.0,
    max_ngrams: int = 2_000_000,
) -> LanguageModel:
    """Train on all ``text, lang`` rows that have a non-null language and at least one letter.

    Rejection thresholds are calibrated on out-of-fold scores. A text is rejected if its
    cross-entropy is more than ``tolerance`` standard deviations above the median of the language's
    correctly classified examples. The deviation is trimmed so that noisy examples do not inflate
    it. ``max_ngrams`` limits the model size. Training rows are not deduplicated.
    """
    train_df = examples.select(
        expr("string(lang) AS label"), sanitize_text().alias("text")
    )
    train_df = train_df.filter(col("label").isNotNull() & col("text").rlike(_LETTER))
    char_models, fold_models = fit_char_models(train_df, order, kneser_ney, max_ngrams)
    labels = char_models.labels
    label_position = array_position(
        lit(labels).cast("array<string>"), col("label")
    ).cast("int")
    scored = (
        held_out_entropies(train_df, fold_models)
        .withColumn("bits", element_at("entropies", label_position))
        .filter("bits = array_min(entropies)")
        .select("label", "bits", least("length", lit(REFERENCE_LENGTH)).alias("weight"))
    )
    medians = np.zeros(len(labels))
    allowed_excess = np.full(len(labels), np.inf)
    for label, median, num_examples, variance in _entropy_stats_by_label(scored):
        if num_examples >= MIN_CALIBRATION_EXAMPLES:
            label_index = labels.index(label)
            medians[label_index] = median
            allowed_excess[label_index] = tolerance * max(variance, 1.0) ** 0.5
    return LanguageModel(char_models, medians, allowed_excess, fold_models)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` based on the full ``text``.

    The score is the posterior probability among the trained languages, with ties broken
    alphabetically. Rejected texts still report their most likely language. Texts that are null or
    have no letters are labeled ``und`` and rejected, with score 0 and null cross-entropy. A model
    trained on no examples also labels all other texts ``und``, but does not reject them. Rows are
    scored independently, and empty input returns an empty result.
    """
    return with_struct_fields(docs, _prediction_column(model))


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject, unchanged."""
    return docs.filter(~_prediction_column(model)["rejected"])


def drop_rejected_examples(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Like :func:`drop_rejected`, but for the ``text, lang`` rows that ``model`` was trained on.

    To avoid data leakage, each text is scored by the other fold's models, which were not trained on
    any copy of it. A language with too few examples to calibrate keeps all its own rows that
    contain a letter, and its model is ignored when scoring other rows.
    """
    text = sanitize_text()
    rows = struct(
        text.alias("text"),
        assign_fold(text).alias("fold"),
        expr("string(lang) AS lang"),
    )
    out_of_fold_models = [
        model._replace(characters=char_models, by_fold=())
        for char_models in reversed(model.by_fold)
    ]
    return docs.filter(
        ~map_slices(
            partial(_flag_rejected, out_of_fold_models), rows, "rejected boolean"
        )["rejected"]
    )


def _entropy_stats_by_label(scored: DataFrame) -> list[Row]:
    """Return the median, count and trimmed variance of ``bits`` for each label.

    Rounding bounds the distinct values the median aggregate keeps in memory, at any row count.
    """
    with scratch_tables(scored.sparkSession) as save:
        scored = save(scored)
        medians = scored.groupBy("label").agg(expr("median(round(bits, 3)) AS usual"))
        is_inlier = f"round(bits, 3) <= {TRIM_THRESHOLD} * usual"
        variance = expr(
            f"avg(weight * pow(bits - usual, 2)) FILTER (WHERE {is_inlier})"
        )
        scored_with_median = scored.join(broadcast(medians), "label")
        return (
            scored_with_median.groupBy("label", "usual")
            .agg(count("*"), variance)
            .collect()
        )


def _prediction_column(model: LanguageModel) -> Column:
    return map_slices(
        partial(_identify_slice, model._replace(by_fold=())),
        sanitize_text(),
        _PREDICTION_SCHEMA,
    )


def _flag_rejected(
    judges: Sequence[LanguageModel], rows: pa.StructArray
) -> list[np.ndarray]:
    texts, folds, langs = rows.flatten()
    rejected = _is_blank(texts)
    for fold, model in enumerate(judges):
        is_uncalibrated = np.isinf(model.allowed_excess)
        if is_uncalibrated.all():
            continue
        is_exempt = pc.is_in(
            langs, pa.array(model.characters.labels).filter(is_uncalibrated)
        )
        indices = np.flatnonzero(
            (folds.to_numpy() == fold) & ~is_exempt.to_numpy(zero_copy_only=False)
        )
        entropies, lengths = model.characters.cross_entropy(texts.take(indices))
        rejected[indices] |= _is_outlier(
            model, np.where(is_uncalibrated, np.inf, entropies), lengths
        )
    return [rejected]


def _is_blank(texts: pa.Array) -> np.ndarray:
    return ~pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)


def _is_outlier(
    model: LanguageModel, entropies: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    best_index = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    excess = (min_entropy - model.usual[best_index]) * np.sqrt(
        lengths.clip(max=REFERENCE_LENGTH)
    )
    return excess > model.allowed_excess[best_index]


def _identify_slice(model: LanguageModel, texts: pa.Array) -> tuple:
    is_blank = _is_blank(texts)
    if not model.characters.labels:
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            [None] * len(texts),
            is_blank,
        )
    entropies, lengths = model.characters.cross_entropy(texts)
    best_index = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    capped_lengths = lengths.clip(max=REFERENCE_LENGTH)
    posterior = 1 / np.exp2(
        (min_entropy[:, None] - entropies) * capped_lengths[:, None]
    ).sum(axis=1)
    return (
        pc.if_else(
            is_blank, UNDETERMINED, pa.array(model.characters.labels).take(best_index)
        ),
        np.where(is_blank, 0.0, posterior),
        pa.array(min_entropy, mask=is_blank),
        is_blank | _is_outlier(model, entropies, lengths),
    )
