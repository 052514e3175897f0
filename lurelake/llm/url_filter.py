"""Rule-based URL filtering with a character-level likelihood ratio classifier as fallback.

One variable-order Markov model is trained on allowed URLs and another on blocked URLs. The
difference in per-character log-likelihood is calibrated to a block probability, which determines
the verdict for URLs that match no rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    struct,
    var_samp,
    when,
)

from lurelake.llm.batches import map_slices
from lurelake.llm.char_models import (
    CharModels,
    fit_char_models,
    held_out_entropies,
    witten_bell,
)
from lurelake.llm.columns import lower_ascii, sanitize_text, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host (including subdomains) and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Two character models and a linear calibration from log-likelihood ratio to block log-odds."""

    characters: CharModels
    midpoint: float
    slope: float


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. A URL that is null or lacks ``://``
    gets an empty host and path. The longest matching rule takes precedence, with block rules
    winning ties. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
    )
    rule_exprs = [
        when(_matches_rule(rule), _verdict_struct(rule.name, rule.verdict))
        for rule in sorted_rules
    ]
    parsed_df = pages_df.withColumns({"host": lower_ascii(host), "path": path})
    return with_struct_fields(
        parsed_df, coalesce(*rule_exprs, _verdict_struct(None, None))
    )


def fit_url_model(
    examples_df: DataFrame, order: int = 6, max_ngrams: int = 2_000_000
) -> UrlModel:
    """Train on all rows with a non-empty ``url`` and a ``verdict`` of allow or block.

    Calibration fits one Gaussian per class to the out-of-fold log-likelihood ratios, with equal
    priors. If the ratios do not separate the classes, e.g. when a class has fewer than two
    examples, every URL gets probability 0.5. ``max_ngrams`` limits the model size.
    """
    train_df = examples_df.select(
        col("verdict").alias("label"), sanitize_text("url").alias("text")
    )
    train_df = train_df.filter(col("label").isin(ALLOW, BLOCK) & (col("text") != ""))
    char_models, fold_models = fit_char_models(train_df, order, witten_bell, max_ngrams)
    log_ratio = get("entropies", 0) - get("entropies", 1)
    class_stats = (
        held_out_entropies(train_df, fold_models)
        .groupBy("label")
        .agg(avg(log_ratio).alias("mean"), var_samp(log_ratio).alias("variance"))
        .dropna()
        .collect()
    )
    if len(class_stats) < 2:
        return UrlModel(char_models, 0.0, 0.0)
    allow_stats, block_stats = sorted(class_stats)
    variance = max((allow_stats.variance + block_stats.variance) / 2, _MIN_VARIANCE)
    slope = max(block_stats.mean - allow_stats.mean, 0.0) / variance
    return UrlModel(char_models, (allow_stats.mean + block_stats.mean) / 2, slope)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    block_threshold: float = 0.9,
) -> DataFrame:
    """Run :func:`apply_rules`, add ``block_chance``, and fill in ``verdict`` for unmatched URLs.

    An unmatched URL is blocked if its probability exceeds ``block_threshold`` and is allowed
    otherwise. Null or empty URLs get probability 0.5. Rows are classified independently using the
    full URL, and empty input returns an empty DataFrame.
    """
    prediction = map_slices(
        partial(_predict_block_probabilities, model),
        sanitize_text("url"),
        "block_chance double",
    )
    model_verdict = when(col("block_chance") > block_threshold, BLOCK).otherwise(ALLOW)
    scored_df = with_struct_fields(apply_rules(pages_df, rules), prediction)
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))


def _matches_rule(rule: Rule) -> Column:
    matches_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    return matches_host & col("path").startswith(rule.path)


def _verdict_struct(rule_name: str | None, verdict: str | None) -> Column:
    return struct(lit(rule_name), lit(verdict)).cast(
        "struct<rule: string, verdict: string>"
    )


def _predict_block_probabilities(model: UrlModel, urls: pa.Array) -> list[np.ndarray]:
    if not model.slope:
        return [np.full(len(urls), 0.5)]
    entropies, lengths = model.characters.cross_entropy(urls)
    log_odds = (
        model.slope
        * (entropies[:, 0] - entropies[:, 1] - model.midpoint)
        * (lengths > 0)
    )
    return [(1 + np.tanh(log_odds / 2)) / 2]
