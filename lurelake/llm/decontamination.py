"""Benchmark decontamination using broadcast n-gram hashes and native Spark expressions.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
benchmark n-gram is ``width`` consecutive words of an item, or the entire item if it is shorter.
Document n-grams of the same lengths are hashed and filtered with a broadcast semi join, so the
corpus is not shuffled. The few remaining candidates are then verified by exact match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    when,
    xxhash64,
)

from lurelake.llm.balance import salted_join, broadcast_if_small
from lurelake.llm.columns import (
    document_key,
    lower_ascii,
    sanitize_text,
    join_document_results,
    drop_array_positions,
)
from lurelake.llm.scratch import materialize_result, scratch_tables

# Benchmarks with more n-grams than this are split across multiple corpus scans.
HASHES_PER_SCAN = 4_000_000

_WORD_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_WORD_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Annotate ``doc_id, text`` rows with their overlap with benchmark ``item_id, text`` rows.

    Scans each full text and adds ``n_words``, ``hit_words`` (sorted zero-based positions of words
    in any matching n-gram) and ``item_ids`` (sorted ids of the matching benchmark items).

    Null or empty texts have no words, and items without words have no n-grams. Duplicate item ids
    are listed once; items with a null id still match but are not listed. Each row is matched on its
    own text, even if its id is null or duplicated. An empty benchmark matches nothing, and empty
    ``docs`` produces an empty result.
    """
    hits = _hits_by_document(docs, benchmark, width)
    row = col("row").withField(
        "n_words", regexp_count(sanitize_text("row.text"), lit(_WORD))
    )
    for col_name in ("hit_words", "item_ids"):
        row = row.withField(col_name, coalesce(col_name, array()))
    return join_document_results(docs, hits).select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Drop rows matched by :func:`find_contamination` and return the rest unchanged."""
    hits = _hits_by_document(docs, benchmark, width)
    return join_document_results(docs, hits, "left_anti").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Remove each matched word and its preceding whitespace and punctuation from ``text``."""
    hits = _hits_by_document(docs, benchmark, width)
    tokens = regexp_extract_all(
        "row.text", lit(f"[{_WORD_SEPARATORS}]*+(?:{_WORD})?"), 0
    )
    cleaned_text = array_join(drop_array_positions(tokens, col("hit_words")), "")
    text = when(isnull("hit_words"), col("row.text")).otherwise(cleaned_text)
    cleaned_row = col("row").withField("text", text)
    return (
        join_document_results(docs, hits)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower_ascii(sanitize_text()), lit(_WORD), 0).alias(
        "words"
    )


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams (``stretch``) of size ``length`` with ``start`` offsets."""
    starts_sql = (
        "if(length BETWEEN 1 AND size(words), sequence(0, size(words) - length), NULL)"
    )
    exploded = rows.withColumn("start", explode(expr(starts_sql)))
    return exploded.withColumn("stretch", expr("slice(words, start + 1, length)")).drop(
        "words"
    )


def _benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    tokenized = benchmark.select("item_id", _tokenize())
    items = tokenized.withColumn("length", least(size("words"), lit(width)))
    return (
        _explode_ngrams(items)
        .groupBy("stretch")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _candidate_ngrams(
    docs: DataFrame, hashes: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return the document n-grams whose hash is in ``hashes``."""
    tokenized = docs.select(document_key().alias("key"), _tokenize())
    with_length = tokenized.withColumn(
        "length", explode(lit(list(lengths)).cast("array<int>"))
    )
    join_condition = xxhash64("stretch") == col("hash")
    return _explode_ngrams(with_length).join(
        broadcast(hashes), join_condition, "left_semi"
    )


def _hits_by_document(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each document ``key`` with at least one match."""
    if width < 1:
        raise ValueError("width must be at least 1.")
    with scratch_tables(docs.sparkSession) as save:
        ngrams = save(_benchmark_ngrams(benchmark, width))
        num_ngrams, lengths = ngrams.selectExpr(
            "count(*)", "collect_set(size(stretch))"
        ).first()
        hashes = ngrams.selectExpr("xxhash64(stretch) AS hash")
        num_scans = max(1, math.ceil(num_ngrams / HASHES_PER_SCAN))
        shards = (
            hashes.filter(f"pmod(hash, {num_scans}) = {scan}")
            for scan in range(num_scans)
        )
        candidates = reduce(
            DataFrame.union,
            (save(_candidate_ngrams(docs, shard, lengths)) for shard in shards),
        )
        matches = salted_join(candidates, ngrams, "stretch", ["key", "start"])
        hits = materialize_result(
            matches.groupBy("key").agg(
                _sorted_union("sequence(start, start + length - 1)").alias("hit_words"),
                _sorted_union("item_ids").alias("item_ids"),
            )
        )
    return broadcast_if_small(
        hits, expr("4L * size(hit_words) + 8L * length(string(item_ids))")
    )


def _sorted_union(array_sql: str) -> Column:
    return expr(f"sort_array(array_distinct(flatten(collect_set({array_sql}))))")
