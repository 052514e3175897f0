"""Corpus pipeline: raw documents to deduplicated, decontaminated SentencePiece token ids.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents``
schema. Stage outputs are materialized as Parquet, so losing an executor recomputes at most part of
one stage. ``sf_dir`` is the directory containing ``documents.parquet`` and ``benchmark.parquet``.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SF_DIR OUTPUT

Every stage accepts empty input and passes extra columns through, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, size

from lurelake import build_session
from lurelake.llm.decontamination import drop_contaminated
from lurelake.llm.jaccard_join import drop_near_duplicates
from lurelake.llm.language_id import drop_rejected_examples, fit_language_model
from lurelake.llm.line_dedup import deduplicate_lines
from lurelake.llm.piece_codec import build_chunk_table, round_trip
from lurelake.llm.queries import piece_model, read_table
from lurelake.llm.scratch import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or are rejected by language ID models fit on the corpus.

    Each text is scored by models that were not trained on it. Rows with a null ``lang`` are
    excluded from training but still scored.
    """
    return drop_rejected_examples(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed from the remaining text. Null and empty texts pass through unchanged.
    """
    return deduplicate_lines(docs).withColumn("n_chars", length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group (Jaccard similarity >= 80% on 5-word shingles).

    Exact duplicate rows are kept once. Texts with no words and rows with a null id are all kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, their count ``n_tokens``, and the lossless round-trip flag ``restores``.

    Null text is treated as empty.
    """
    model = piece_model()
    encoded = round_trip(docs, model, build_chunk_table(docs, model))
    is_lossless = expr("decoded = coalesce(text, '')")
    return encoded.withColumns({"n_tokens": size("ids"), "restores": is_lossless}).drop(
        "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "sf_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.sf_dir).write.parquet(arguments.output)
