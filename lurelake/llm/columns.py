"""Column helpers that let operators handle DataFrames with arbitrary extra columns."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from lurelake.functions.evaluation import evaluate_once


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash to disambiguate null or duplicate ids.

    The key sorts by ``doc_id``, with nulls first.
    """
    return struct(col("doc_id"), xxhash64(sanitize_text()).alias("text_hash"))


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Nest the columns of ``docs`` in a ``row`` struct and join ``results`` on document ``key``."""
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    return keyed_docs.join(results, "key", how)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    tmp_name = "_" * max(map(len, df.columns)) + "fields"
    tmp_df = df.withColumn(tmp_name, struct_col)
    columns = {
        field: col(tmp_name)[field] for field in tmp_df.schema[tmp_name].dataType.names
    }
    return tmp_df.withColumns(columns).drop(tmp_name)


def drop_array_positions(array_col: Column, positions: Column) -> Column:
    """Remove the elements at the given zero-based positions from a non-empty array."""
    return evaluate_once(
        array_col,
        lambda array: transform(
            array_except(sequence(lit(0), size(array) - 1), positions),
            lambda position: array[position],
        ),
    )
