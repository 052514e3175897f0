"""Deduplicate runs of consecutive lines using a suffix array over sequences of line ids.

A unique line cannot be part of a repeated run, so only the spans of repeated lines between unique
lines are indexed. Lines are hashed during the scan, so indexing never shuffles their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnull,
    length,
    md5,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from lurelake.llm.balance import salted_join, broadcast_if_small
from lurelake.llm.columns import (
    document_key,
    join_document_results,
    drop_array_positions,
)
from lurelake.llm.scratch import Save, materialize_result, scratch_tables
from lurelake.llm.suffix_array import longest_previous_factors, suffix_array


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_count: int = 5
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier in the corpus.

    Lines are split on line feeds and compared exactly. A run must have at least ``min_chars``
    characters, counting one per line ending, so short coincidental matches are kept. A repeated run
    of any length is removed if it contains boilerplate: a line with a letter or digit that occurs
    at least ``min_count`` times. Formatting-only lines, such as a blank line or a closing brace,
    are removed only as part of a qualifying run.

    Occurrences are ordered by ``doc_id``, then line number. The added ``removed_lines`` column
    lists the removed zero-based line numbers in ascending order. A text becomes empty if all its
    lines are removed.

    Null and empty texts are unchanged. Null ids sort first, and texts with the same id are ordered
    by hash. Rows with the same id and text are treated as one document and get the same result.
    Empty input returns an empty result.
    """
    row = _row_without_removed_lines().withField(
        "removed_lines", coalesce("removed_lines", array())
    )
    removals = _find_lines_to_remove(docs, min_chars, min_count)
    return (
        join_document_results(docs, removals).select(row.alias("row")).select("row.*")
    )


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 40, min_count: int = 5
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but omit ``removed_lines`` and rows that become blank."""
    return (
        join_document_results(docs, _find_lines_to_remove(docs, min_chars, min_count))
        .withColumn("row", _row_without_removed_lines())
        .filter(isnull("removed_lines") | col("row.text").rlike(r"\S"))
        .select("row.*")
    )


def _row_without_removed_lines() -> Column:
    remaining_lines = drop_array_positions(
        split("row.text", "\n"), col("removed_lines")
    )
    text = when(isnull("removed_lines"), col("row.text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    return col("row").withField("text", text)


def _find_lines_to_remove(docs: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """Return ``key, removed_lines`` for documents with at least one line to remove."""
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1.")
    with scratch_tables(docs.sparkSession) as save:
        # A boilerplate line meets the min_chars threshold regardless of its actual length.
        boilerplate_chars = when(
            col("has_word") & (col("count") >= min_count), min_chars
        )
        lines = _find_repeated_lines(docs, save).withColumn(
            "chars", greatest(boilerplate_chars, "chars")
        )
        symbols = save(_build_line_sequences(lines, min_chars))
        match_lengths = longest_previous_factors(suffix_array(symbols, save), save)
        run_end = expr("if(copied >= fewest_lines, pos + copied, NULL)")
        removals = materialize_result(
            symbols.join(match_lengths, "pos")
            .withColumn(
                "removed_to",
                F.max(run_end).over(Window.partitionBy("key").orderBy("pos")),
            )
            .filter("pos < removed_to")
            .groupBy("key")
            .agg(sort_array(collect_list("line_no")).alias("removed_lines"))
        )
    return broadcast_if_small(removals, 4 * size("removed_lines"))


def _find_repeated_lines(docs: DataFrame, save: Save) -> DataFrame:
    """Return every occurrence of lines with ``count`` above 1, with the line id as ``symbol``."""
    digests = transform(
        split("text", "\n"),
        lambda line: struct(
            unhex(md5(line)).alias("digest"),
            length(line).alias("length"),
            line.rlike(r"[\p{L}\p{N}]").alias("has_word"),
        ),
    )
    lines = save(
        docs.filter("text != ''")
        .select(document_key().alias("key"), digests.alias("lines"))
        .distinct()
        .selectExpr("key", "posexplode(lines) AS (line_no, line)")
        .selectExpr(
            "key", "line_no", "line.digest", "line.length + 1 AS chars", "line.has_word"
        )
    )
    repeated_digests = lines.groupBy("digest").count().filter("count > 1")
    line_ids = save(
        repeated_digests.withColumn("symbol", monotonically_increasing_id())
    )
    return salted_join(lines, line_ids, "digest", ["key", "line_no"]).drop("digest")


def _build_line_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Group consecutive lines into sequences and assign positions in corpus order.

    ``fewest_lines`` is the minimum number of lines a run starting at this position needs to reach
    ``min_chars``, or null if the rest of the sequence is too short.
    """
    sequence_window = Window.partitionBy("key", "shift")
    lookahead_window = sequence_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    is_long_enough = F.sum("chars").over(lookahead_window) >= min_chars
    return (
        lines.repartitionByRange("key")
        .sortWithinPartitions("key", "line_no")
        .withColumn("pos", monotonically_increasing_id())
        .withColumn("shift", col("pos") - col("line_no"))
        .withColumn(
            "offset", F.sum("chars").over(sequence_window.orderBy("pos")) - col("chars")
        )
        .select(
            *("key", "line_no", "pos", "symbol"),
            F.min("pos").over(sequence_window).alias("start"),
            (F.max("pos").over(sequence_window) + 1).alias("stop"),
            when(is_long_enough, count("*").over(lookahead_window)).alias(
                "fewest_lines"
            ),
        )
    )
