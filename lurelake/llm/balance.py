"""Salted joins for skewed keys, and the size checks applied before every broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 200
MAX_SALTED_KEYS = 1000

_BYTES_PER_ROW = 96


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame is small enough; otherwise joins shuffle.

    ``extra_bytes`` is the per-row payload size beyond a few numeric columns.
    """
    size_bytes = df.select(F.sum(lit(_BYTES_PER_ROW) + extra_bytes)).first()[0] or 0
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join, salting the hottest keys to spread them across tasks.

    Each hot key gets salts in proportion to its row count in ``skewed_df``, and only its row in
    ``lookup_df`` is replicated. Row counts come from the ``count`` column of ``lookup_df`` if
    present, and are computed otherwise.
    """
    key_counts = (
        lookup_df if "count" in lookup_df.columns else skewed_df.groupBy(key).count()
    )
    max_salts = 4 * int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = least(ceil(col("count") / ROWS_PER_SALT), lit(max_salts))
    hot_keys = broadcast(
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, salts_per_key.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = skewed_df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_columns), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def top_rows_by_weight(df: DataFrame, weight: str, limit: int) -> DataFrame:
    """Return at most ``limit`` of the highest-weight rows of a materialized DataFrame.

    The cutoff comes from a log-scale histogram of ``weight``, which must be positive. This avoids
    sorting the rows.
    """
    bucket_expr = floor(8 * log2(weight))
    cumulative_count = 0
    for bucket, count in sorted(
        df.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return df.filter(bucket_expr > bucket)
    return df
