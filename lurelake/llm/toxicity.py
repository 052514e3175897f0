"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed unigrams, bigrams, and skip-grams with a gap of one or two words. Training is
data-parallel: in each epoch, every shard starts from the same state and Spark averages the updates
per coordinate. L1 regularization leaves most weights at exactly zero, which keeps the model sent
to the scoring tasks small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, pmod, xxhash64

from lurelake.llm.balance import broadcast_if_small
from lurelake.llm.batches import Batches, map_slices, iter_slices
from lurelake.llm.columns import sanitize_text, with_struct_fields
from lurelake.llm.hashing import chain, word_hashes
from lurelake.llm.scratch import Save, scratch_tables

SHARD_BYTES = 2**23

_WORD_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_PAIR_DISTANCES = (1, 2, 3)
_BIAS_INDEX = 0

# A shard drops updates for coordinates whose sum of squared gradients is below this threshold.
_NEGLIGIBLE = 0.1


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    passes: int = 3
    hash_bits: int = 21

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class ToxicityModel(NamedTuple):
    """A sparse model: the non-zero weights and their indices among ``2 ** hash_bits`` features."""

    hash_bits: int
    coordinates: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    learner: FtrlConfig = FtrlConfig(),
    max_examples: int = 500_000,
) -> ToxicityModel:
    """Train on full documents (``doc_id, text``) with 0/1 labels (``doc_id, toxic``).

    At most ``max_examples`` labelled IDs are used, sampled by hash. Null IDs and labels other than
    0 or 1 are ignored, multiple labels for an ID are averaged, and examples are deduplicated. With
    no examples, all weights are zero. The model does not depend on input partitioning.
    """
    state = np.zeros((2, 2**learner.hash_bits), np.float32)
    with scratch_tables(docs_df.sparkSession) as save:
        shards_df = save(_build_shards(docs_df, labels_df, max_examples, save))
        for _ in range(learner.passes):
            indices, *deltas = (
                shards_df.mapInArrow(
                    partial(_train_shards, learner, state), "at int, z float, n float"
                )
                .groupBy("at")
                .agg(avg("z").cast("float"), avg("n").cast("float"))
                .toArrow()
                .columns
            )
            state[:, indices.to_numpy()] += [delta.to_numpy() for delta in deltas]
    weights = learner.weights(*state)
    return ToxicityModel(
        learner.hash_bits, np.flatnonzero(weights), weights[weights != 0]
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the full ``text`` is toxic.

    Null or empty texts are scored using only the bias term. Rows are scored independently,
    including duplicates, and empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs_df,
        map_slices(partial(_score_slice, model), sanitize_text(), "score double"),
    )


def _build_shards(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int, save: Save
) -> DataFrame:
    """Group examples into shards of about ``SHARD_BYTES``, one per row, each ordered by hash."""
    targets_df = save(
        labels_df.select("doc_id", col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("toxic").alias("target"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples_df = (
        docs_df.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast_if_small(targets_df), "doc_id")
        .selectExpr("xxhash64(doc_id, text) AS draw", "text", "target")
    )
    sizes_df = examples_df.selectExpr(
        "draw", "octet_length(text) + 1 AS size"
    ).distinct()
    num_shards = math.ceil(
        (sizes_df.selectExpr("sum(size)").first()[0] or 1) / SHARD_BYTES
    )
    sorted_examples = expr(
        "sort_array(collect_set(struct(draw, text, target))) AS examples"
    )
    return (
        examples_df.groupBy(pmod("draw", lit(num_shards)))
        .agg(sorted_examples)
        .select("examples")
    )


def _train_shards(learner: FtrlConfig, start: np.ndarray, batches: Batches) -> Batches:
    """Run one online training pass per shard and yield its ``z`` and ``n`` deltas."""
    for batch in batches:
        for shard in batch["examples"]:
            z, n = state = start.copy()
            for indices, target in _iter_examples(shard.values, learner.hash_bits):
                old_z, old_n = z[indices], n[indices]
                weights = learner.weights(old_z, old_n)
                gradient = _sigmoid(weights.sum()) - target
                n[indices] = new_n = old_n + gradient**2
                z[indices] = (
                    old_z
                    + gradient
                    - (new_n**0.5 - old_n**0.5) / learner.alpha * weights
                )
            state -= start
            updated_idx = np.flatnonzero(n >= _NEGLIGIBLE).astype(np.int32)
            yield pa.record_batch(
                {"at": updated_idx, "z": z[updated_idx], "n": n[updated_idx]}
            )


def _iter_examples(
    shard: pa.StructArray, hash_bits: int
) -> Iterator[tuple[np.ndarray, float]]:
    texts = shard.field("text")
    targets = shard.field("target")
    for row_slice in iter_slices(texts):
        indices, offsets = _hash_features(texts[row_slice], hash_bits)
        for (start, end), target in zip(
            pairwise(offsets), targets[row_slice].to_pylist()
        ):
            yield indices[start:end], target


def _score_slice(model: ToxicityModel, texts: pa.Array) -> list[np.ndarray]:
    weights = np.zeros(2**model.hash_bits, np.float32)
    weights[model.coordinates] = model.weights
    indices, offsets = _hash_features(texts, model.hash_bits)
    return [_sigmoid(np.add.reduceat(weights[indices], offsets[:-1], dtype=np.float64))]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _hash_features(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices, and the per-text offsets."""
    unigrams, offsets = word_hashes(pc.utf8_lower(texts), _WORD_SEPARATORS)
    row_keys = np.arange(len(texts) + 1, dtype=np.uint64) << hash_bits
    word_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
    keys = [row_keys[:-1] + _BIAS_INDEX, word_row_keys + (unigrams >> 64 - hash_bits)]
    for distance in _PAIR_DISTANCES:
        pair_hashes = chain(unigrams[:-distance] + distance, unigrams[distance:])
        is_same_row = word_row_keys[:-distance] == word_row_keys[distance:]
        keys.append(
            (word_row_keys[distance:] + (pair_hashes >> 64 - hash_bits))[is_same_row]
        )
    unique_keys = np.unique_counts(np.concatenate(keys)).values
    return (unique_keys % 2**hash_bits).astype(np.intp), np.searchsorted(
        unique_keys, row_keys
    )
