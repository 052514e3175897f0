"""Interpolated character n-gram models, trained in Spark and stored in sorted lookup arrays.

A model defines ``P(c | context) = weight(context + c) + backoff(context) * P(c | shorter context)``
with a uniform distribution over code points as the base case. A context's backoff is 1 minus the
sum of its weights, so probabilities still sum to 1 after rare n-grams are pruned.

Texts are lowercased for modeling and assigned to two folds by hash. Each label gets one model
trained on all its texts and one per fold, so every text can be scored for calibration by models
that were not trained on it or any of its duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from lurelake.llm.balance import top_rows_by_weight
from lurelake.llm.batches import Batches, matrix_to_list_array, map_batches, iter_slices
from lurelake.llm.hashing import chain
from lurelake.llm.scratch import scratch_tables

MAX_LABELS = 1000
CODE_POINTS = 0x110000

# Start-of-text padding. It is uppercase, so it never occurs in lowercased text.
_START = "S"
_BLOCK_CHARS = 2**20
_FOLDS = (0, 1)
_BOTH_FOLDS = 2
_MODEL_KEY = ("label", "fold")
_ROLLING_HASH_BASE = np.uint64(0xD1342543DE82EF95)


class SortedTable(NamedTuple):
    """Lookup table sorted by 64-bit key in ascending order."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


class CharModel(NamedTuple):
    """Lookup tables of n-gram weights and their per-context sums."""

    grams: SortedTable
    contexts: SortedTable


class CharModels(NamedTuple):
    """One model per label, in the order of ``labels``."""

    order: int
    labels: list[str]
    models: list[CharModel]

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and model (0 if empty), and the text lengths."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for block in _iter_ngram_blocks(texts, self.order):
            lengths[block.owners] += block.sum_by_text(block.is_text.astype(np.int64))
            for model_idx, probs in enumerate(self.probabilities(block.grams)):
                bits[block.owners, model_idx] += block.sum_by_text(
                    -np.log2(probs) * block.is_text
                )
        return bits / lengths.clip(1)[:, None], lengths

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return per-model probabilities of each n-gram's last code point given its context."""
        probs = np.full((len(self.models), len(ngrams)), 1 / CODE_POINTS)
        for length in range(1, self.order + 1):
            keys, key_idx = np.unique(
                _hash_ngrams(ngrams[:, -length:]), return_inverse=True
            )
            contexts, context_idx = np.unique(
                _hash_ngrams(ngrams[:, -length:-1]), return_inverse=True
            )
            for prob, model in zip(probs, self.models):
                prob *= (1 - model.contexts.get(contexts)).clip(np.finfo(float).eps)[
                    context_idx
                ]
                prob += model.grams.get(keys)[key_idx]
        return probs


Smoothing = Callable[[DataFrame, int], DataFrame]


def kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """Apply Kneser-Ney smoothing: absolute discounting with lower-order continuation counts."""
    suffixes = counts.select(
        *_MODEL_KEY, _explode_suffixes(range(2, order + 1))
    ).distinct()
    continuations = suffixes.groupBy(
        *_MODEL_KEY, F.slice("gram", 2, order).alias("gram")
    ).count()
    discount = expr("(once + 1) / (once + 2 * twice + 2)")
    weight = (col("count") - discount) / col("context_count")
    return _with_totals(counts.unionByName(continuations)).withColumn("weight", weight)


def witten_bell(
    counts: DataFrame, order: int, least_context_count: int = 3
) -> DataFrame:
    """Apply Witten-Bell smoothing. Rare contexts are dropped and back off to shorter ones."""
    suffixes = counts.select(
        *_MODEL_KEY, _explode_suffixes(range(1, order + 1)), "count"
    )
    ngrams = _with_totals(
        suffixes.groupBy(*_MODEL_KEY, "gram").agg(F.sum("count").alias("count"))
    )
    weight = col("count") / (col("context_count") + col("successors"))
    return ngrams.filter(col("context_count") >= least_context_count).withColumn(
        "weight", weight
    )


def fit_char_models(
    examples: DataFrame, order: int, smoothing: Smoothing, most_grams: int
) -> tuple[CharModels, list[CharModels]]:
    """Fit n-gram models on non-null ``label, text`` rows. Return the full and per-fold models.

    At most ``most_grams`` n-grams are retained in total, ranked by relative frequency in a model.
    """
    if order < 2:
        raise ValueError("order must be at least 2.")
    schema = "label string, fold int, gram array<int>, count bigint"
    fold_counts = (
        map_batches(partial(_count_ngrams, order), _with_fold(examples), schema)
        .groupBy("label", "gram")
        .agg(
            array(*(expr(f"sum(if(fold = {i}, count, 0))") for i in _FOLDS)).alias(
                "counts"
            )
        )
        .select(
            "label",
            "gram",
            expr(
                "posexplode(array_append(counts, counts[0] + counts[1])) AS (fold, count)"
            ),
        )
        .filter("count > 0")
    )
    with scratch_tables(examples.sparkSession) as save:
        counts = save(fold_counts)
        labels = sorted(
            row[0] for row in counts.select("label").distinct().take(MAX_LABELS + 1)
        )
        if len(labels) > MAX_LABELS:
            raise ValueError(f"The examples have more than {MAX_LABELS} labels.")
        weights = save(
            smoothing(counts, order).select(*_MODEL_KEY, "gram", "weight", "share")
        )
        top_ngrams = (
            top_rows_by_weight(weights, "share", most_grams).drop("share").toArrow()
        )

    def build_fold_models(fold: int) -> CharModels:
        fold_ngrams = top_ngrams.filter(pc.field("fold") == fold)
        tables = (fold_ngrams.filter(pc.field("label") == label) for label in labels)
        return CharModels(
            order, labels, [_build_char_model(table, order) for table in tables]
        )

    return build_fold_models(_BOTH_FOLDS), [build_fold_models(fold) for fold in _FOLDS]


def assign_fold(text: Column) -> Column:
    """Assign a fold by text hash, so duplicates always share a fold."""
    return pmod(xxhash64(text), lit(len(_FOLDS))).cast("int")


def held_out_entropies(
    examples: DataFrame, fold_models: Sequence[CharModels]
) -> DataFrame:
    """Return each example's ``label``, ``length`` and out-of-fold ``entropies``."""

    def score_batches(batches: Batches) -> Batches:
        for label, fold, texts in _slices_by_model(batches):
            entropies, lengths = fold_models[1 - fold].cross_entropy(texts)
            columns = [
                pa.repeat(label, len(texts)),
                lengths,
                matrix_to_list_array(entropies),
            ]
            yield pa.record_batch(columns, ["label", "length", "entropies"])

    schema = "label string, length bigint, entropies array<double>"
    return map_batches(score_batches, _with_fold(examples), schema)


class _NgramBlock(NamedTuple):
    """Dictionary-encoded block of text: distinct n-grams and the n-gram index at each position."""

    grams: np.ndarray
    gram_at: np.ndarray
    owners: slice
    starts: np.ndarray

    @property
    def is_text(self) -> np.ndarray:
        return self.grams[:, -1] != ord(_START)

    def sum_by_text(self, ngram_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(ngram_values.take(self.gram_at), self.starts)


def _iter_ngram_blocks(texts: pa.Array, order: int) -> Iterator[_NgramBlock]:
    """Yield fixed-size n-gram blocks over the padded texts. A text may span several blocks."""
    padded = [_START * (order - 1) + text for text in pc.utf8_lower(texts).to_pylist()]
    starts = np.cumsum([0, *map(len, padded[:-1])])
    stream = "".join(padded)
    for offset in range(0, len(stream) - order + 1, _BLOCK_CHARS):
        utf32_bytes = stream[offset : offset + _BLOCK_CHARS + order - 1].encode(
            "utf-32-le"
        )
        windows = sliding_window_view(np.frombuffer(utf32_bytes, np.uint32), order)
        keys = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            keys += column
            keys *= _ROLLING_HASH_BASE
        encoded_keys = pa.array(keys).dictionary_encode()
        ngram_idx = encoded_keys.indices.to_numpy().astype(np.intp)
        unique_idx = np.empty(len(encoded_keys.dictionary), np.intp)
        unique_idx[ngram_idx] = np.arange(len(ngram_idx))
        low, high = np.searchsorted(
            starts, [offset, offset + len(windows) - 1], "right"
        )
        text_slice = slice(low - 1, high)
        yield _NgramBlock(
            windows[unique_idx],
            ngram_idx,
            text_slice,
            (starts[text_slice] - offset).clip(0),
        )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = chain(hashes, column)
    return hashes


def _with_fold(examples: DataFrame) -> DataFrame:
    return examples.select("label", assign_fold(col("text")).alias("fold"), "text")


def _slices_by_model(batches: Batches) -> Iterator[tuple[str, int, pa.Array]]:
    for batch in batches:
        for label, fold in set(
            zip(batch["label"].to_pylist(), batch["fold"].to_pylist())
        ):
            model_mask = pc.and_(
                pc.equal(batch["label"], label), pc.equal(batch["fold"], fold)
            )
            texts = batch["text"].filter(model_mask)
            for row_slice in iter_slices(texts):
                yield label, fold, texts[row_slice]


def _count_ngrams(order: int, batches: Batches) -> Batches:
    for label, fold, texts in _slices_by_model(batches):
        for block in _iter_ngram_blocks(texts, order):
            counts = {
                "label": pa.repeat(label, len(block.grams)),
                "fold": np.full(len(block.grams), fold, np.int32),
                "gram": matrix_to_list_array(block.grams.astype(np.int32)),
                "count": np.bincount(block.gram_at),
            }
            yield pa.record_batch(counts).filter(block.is_text)


def _explode_suffixes(lengths: range) -> Column:
    return explode(array(*(F.slice("gram", -size, size) for size in lengths))).alias(
        "gram"
    )


def _with_totals(ngrams: DataFrame) -> DataFrame:
    """Add each model's count aggregates per context and per n-gram length."""
    with_length = ngrams.withColumn("length", F.size("gram"))
    length_totals = with_length.groupBy(*_MODEL_KEY, "length").agg(
        F.sum("count").alias("total"),
        expr("count_if(count = 1) AS once"),
        expr("count_if(count = 2) AS twice"),
    )
    context_window = Window.partitionBy(*_MODEL_KEY, expr("slice(gram, 1, length - 1)"))
    return with_length.join(
        broadcast(length_totals), [*_MODEL_KEY, "length"]
    ).withColumns(
        {
            "share": col("count") / col("total"),
            "context_count": F.sum("count").over(context_window),
            "successors": count("*").over(context_window),
        }
    )


def _build_char_model(weights: pa.Table, order: int) -> CharModel:
    ngram_keys, context_keys, values = [], [], []
    for length in range(1, order + 1):
        subset = weights.filter(pc.equal(pc.list_value_length(weights["gram"]), length))
        ngrams = (
            pc.list_flatten(subset["gram"])
            .to_numpy()
            .astype(np.uint32)
            .reshape(-1, length)
        )
        ngram_keys.append(_hash_ngrams(ngrams))
        context_keys.append(_hash_ngrams(ngrams[:, :-1]))
        values.append(subset["weight"].to_numpy())
    keys, sort_idx = np.unique(np.concatenate(ngram_keys), return_index=True)
    sorted_weights = np.concatenate(values)[sort_idx]
    contexts, context_idx = np.unique(
        np.concatenate(context_keys)[sort_idx], return_inverse=True
    )
    context_sums = np.bincount(context_idx, sorted_weights)
    return CharModel(
        SortedTable(keys, sorted_weights), SortedTable(contexts, context_sums)
    )
