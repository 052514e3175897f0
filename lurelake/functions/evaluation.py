"""Helpers to avoid evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column without letting the optimizer inline its expression into downstream filters.

    Exploding a single-element array acts as a predicate pushdown barrier for the column.
    """
    return df.select("*", explode(array(expr)).alias(name))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return transform(array(expr), func)[0]
