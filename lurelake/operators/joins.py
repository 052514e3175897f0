"""Skew-resistant joins between attackers, sessions and events.

Most operators pre-aggregate events per session or attacker, so their joins are one-to-one. These
helpers are for joins that must preserve individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from lurelake.schemas import UNKNOWN
from lurelake.session import materialize

# Salt keys that account for this fraction of rows. Adaptive query execution handles milder skew.
HOT_KEY_THRESHOLD = 0.02

BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ENTRY = 48
_SAMPLE_FRACTION = 0.01

Prefilter = Callable[[DataFrame], DataFrame]


def fill_null_country(attackers: DataFrame) -> DataFrame:
    """Replace null countries with Unknown. Empty strings are left unchanged."""
    return attackers.withColumn("country", F.expr(f"coalesce(country, '{UNKNOWN}')"))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to ``1 / HOT_KEY_THRESHOLD`` hot values of ``key``, possibly with false positives.

    Hot keys are estimated from a sample, without shuffling rows. An inaccurate estimate can slow
    a join down but cannot change its result.
    """
    sampled_keys = df.select(key).sample(_SAMPLE_FRACTION, seed=0).dropna()
    return sampled_keys.freqItems([key], HOT_KEY_THRESHOLD).first()[0]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Run a many-to-one join, salting hot keys to distribute them across partitions.

    Rows of ``left`` with a hot or null join key are salted by hashing the ``salt_by`` columns,
    which should distinguish those rows. Only the rows of ``right`` with a hot key are replicated,
    once per salt. ``how`` must be inner or any left join type, and keys must be strings or numbers.
    If ``hot_keys`` is not given, they are detected from ``left``.
    """
    is_hot = col(key).isin(find_hot_keys(left, key) if hot_keys is None else hot_keys)
    num_salts = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = when(is_hot | isnull(key), pmod(F.hash(*salt_by), lit(num_salts))).otherwise(
        0
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated = right.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return (
        left.withColumn("_salt", salt)
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def join_sessions_to_attackers(
    sessions: DataFrame, attackers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each session to its attacker on ``ip_id``."""
    return salted_join(sessions, attackers, "ip_id", ["session_id"], how)


def join_events_to_attackers(
    events: DataFrame, id_column: str, sessions: DataFrame, attackers: DataFrame
) -> DataFrame:
    """Join each event to its attacker through its session, dropping unmatched events."""
    session_attackers = join_sessions_to_attackers(
        sessions.select("session_id", "ip_id"), attackers
    )
    return salted_join(events, session_attackers, "session_id", [id_column])


def broadcast_size_expr(*string_exprs: str) -> str:
    """Return a SQL aggregate that estimates the broadcast size of ``string_exprs`` in bytes."""
    lengths = " + ".join(f"coalesce(octet_length({expr}), 0)" for expr in string_exprs)
    return f"coalesce(sum({lengths} + {_BYTES_PER_ENTRY}), 0)"


def lookup_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: Sequence[str], size_bytes: int
) -> DataFrame:
    """Left join, broadcasting ``right`` if ``size_bytes`` is within the limit, or else salting."""
    if size_bytes > BROADCAST_BYTES:
        return salted_join(left, right, key, salt_by, "left")
    return left.join(broadcast(right), key, "left")


def materialize_distinct_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct ``keys`` and return them with their estimated broadcast bytes."""
    distinct_keys = materialize(keys.distinct())
    size_expr = broadcast_size_expr(*(f"string({name})" for name in keys.columns))
    return distinct_keys, distinct_keys.selectExpr(size_expr).first()[0]


def build_prefilter(keys: DataFrame) -> Prefilter:
    """Build a best-effort filter that prunes a DataFrame to the rows matching ``keys``.

    If the distinct keys fit the broadcast limit, a broadcast semi join prunes rows at the scan.
    Otherwise the filter is a no-op and leaves matching to the caller's shuffle join. If ``keys`` is
    empty, the scan is skipped.
    """
    distinct_keys, size_bytes = materialize_distinct_keys(keys)
    if not size_bytes:
        return lambda df: df.limit(0)
    if size_bytes > BROADCAST_BYTES:
        return lambda df: df
    return lambda df: df.join(broadcast(distinct_keys), keys.columns, "left_semi")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys``, shuffling only if the keys are too large to broadcast."""
    distinct_keys, size_bytes = materialize_distinct_keys(keys)
    right = distinct_keys if size_bytes > BROADCAST_BYTES else broadcast(distinct_keys)
    return df.join(right, keys.columns, "left_semi")


def build_exclusion_filter(keys: DataFrame) -> Prefilter:
    """Build an anti join filter on single-column ``keys``: broadcast if small, otherwise salted."""
    distinct_keys, size_bytes = materialize_distinct_keys(keys)
    (key,) = keys.columns
    if size_bytes > BROADCAST_BYTES:
        return lambda df: salted_join(df, distinct_keys, key, df.columns, "left_anti")
    return lambda df: df.join(broadcast(distinct_keys), key, "left_anti")
