"""Queries that run each operator on its full input table, called as ``query(spark, sf_dir)``.

``sf_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as
``<name>.parquet``. Long arrays are reported as SHA-256 digests so that runs are cheap to compare.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, sha2, size, sort_array
from sentencepiece import SentencePieceProcessor

from lurelake.llm.decontamination import find_contamination
from lurelake.llm.embedding_dedup import find_near_duplicate_vectors
from lurelake.llm.jaccard_join import find_similar_documents
from lurelake.llm.language_id import fit_language_model, identify_languages
from lurelake.llm.line_dedup import remove_repeated_lines
from lurelake.llm.piece_codec import build_chunk_table, load_piece_model, round_trip
from lurelake.llm.pseudonyms import pseudonymize
from lurelake.llm.secret_scan import find_secrets
from lurelake.llm.toxicity import fit_toxicity_model, score_toxicity
from lurelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)

# Equivalent DuckDB statements for results expressible in SQL, each named after its query.
SQL_FOLDER = Path(__file__).parent / "sql"

PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
PSEUDONYM_KEY_SETTING = "spark.lurelake.pseudonyms.secret"
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

_DEMO_KEY = "a public key for trial runs"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def piece_model(folder: str | None = None) -> SentencePieceProcessor:
    """Load the SentencePiece model from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return load_piece_model(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's same-label neighbours (cosine >= 0.93) and its connected component."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its IDs and decoded text."""
    docs_df = read_table(spark, sf_dir, "documents")
    model = piece_model()
    return round_trip(docs_df, model, build_chunk_table(docs_df, model)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(_join_with_commas(col("ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs_df = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    model = fit_language_model(docs_df.filter("NOT held_out"))
    columns = ["doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"]
    return identify_languages(docs_df, model).select(*columns)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the documents from training."""
    docs_df = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(
        docs_df, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(docs_df, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by rule, falling back to a model trained on the rules' verdicts."""
    pages_df = read_table(spark, sf_dir, "pages")
    model = fit_url_model(apply_rules(pages_df, URL_RULES))
    columns = ["page_id", "host", "path", "rule", "verdict", "block_chance"]
    return classify_urls(pages_df, URL_RULES, model).select(*columns)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of strong matches, plus all spans."""

    def format_spans(spans_sql: str) -> Column:
        return _join_with_commas(
            expr(f"transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end))")
        )

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans("filter(spans, s -> NOT s.is_weak)"), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs_df, benchmark_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(
        docs_df.select("doc_id", "text"), benchmark_df, width=10
    ).select(
        "doc_id",
        col("n_words").cast("bigint"),
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_join_with_commas(sorted_item_ids), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their line numbers."""
    return remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    return find_similar_documents(
        read_table(spark, sf_dir, "documents"), width=4, percent=85
    )


def pii_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        log.warning(
            "Anyone can undo these pseudonyms: %s is not set.", PSEUDONYM_KEY_SETTING
        )
    docs_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs_df, key.encode())


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def _join_with_commas(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",")
