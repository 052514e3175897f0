"""Approximate aggregations using mergeable sketches, where exact ones would shuffle too much."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit

from lurelake.functions.numbers import double_literal, require_between
from lurelake.operators.joins import fill_null_country
from lurelake.operators.scaling import CAP_QUANTILE
from lurelake.schemas import FEATURES

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def approx_attacker_counts(
    sessions: DataFrame, attackers: DataFrame, days: int = 7
) -> DataFrame:
    """Count sessions and estimate daily and rolling distinct attackers per day and country.

    Each day's HyperLogLog sketch is built once; the trailing ``days`` window unions those sketches.
    """
    require_between("days", days, 1)
    daily_sessions = (
        sessions.filter("start_time IS NOT NULL")
        .groupBy("ip_id", expr("CAST(start_time AS date) AS day"))
        .agg(expr("count(*) AS sessions"))
    )
    daily_sketches = (
        daily_sessions.join(fill_null_country(attackers), "ip_id")
        .groupBy("day", "country")
        .agg(
            expr("sum(sessions) AS sessions"),
            hll_sketch_agg("ip_id", _HLL_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(expr("date_add(day, age) AS attack_day"), "country")
        .agg(
            expr("max(sessions) FILTER (WHERE age = 0) AS attack_sessions"),
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS attacker_ips"
            ),
            expr(f"hll_sketch_estimate(hll_union_agg(sketch)) AS attacker_ips_{days}d"),
        )
        .filter("attack_sessions IS NOT NULL")
    )


def approx_feature_caps(
    features: DataFrame, quantile: float = CAP_QUANTILE, accuracy: int = 10_000
) -> DataFrame:
    """Return each feature's approximate cap (rank error within ``1 / accuracy``), its maximum,
    and the exact number of attackers above that cap. Scans ``features`` twice."""
    caps = features.selectExpr(
        *(
            f"percentile_approx(double({name}), {quantile}, {accuracy})"
            for name in FEATURES
        )
    ).first()
    summaries = (
        f"""struct('{name}' AS feature, count(*) AS attackers, double(max({name})) AS max_value,
                   {cap} AS cap, count_if({name} > {cap}) AS above_cap)"""
        for name, cap in zip(FEATURES, (double_literal(cap or 0) for cap in caps))
    )
    return features.selectExpr(f"inline(array({', '.join(summaries)}))").filter(
        "attackers > 0"
    )


def approx_top_credentials(attempts: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the credential pairs with at least ``share`` of all attempts in a single pass.

    Pairs below ``share / 2`` are never reported, and the count error is at most ``share / 4`` of
    all attempts. Only frequent-item sketches are shuffled, regardless of the pairs' cardinality.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be from 0.0001 to 1, not {share}.")
    # A sketch that tracks m items has a count error below 3.5 / m of the total.
    max_items_tracked = math.ceil(3.5 / (share / 4))
    sketches = (
        attempts.selectExpr(
            "concat(length(username), ':', username, password) AS pair",
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
            expr("count(*) AS attempts"),
        )
    )
    return (
        # Combining zero sketches fails, so group by a constant: empty input then yields no group.
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(attempts) AS total_attempts"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))",
            "total_attempts",
        )
        .filter(f"count >= {0.75 * share}D * total_attempts")
        .selectExpr(
            "int(substring_index(item, ':', 1)) AS split",
            "substring(item, instr(item, ':') + 1) AS both",
            "count",
            "total_attempts",
        )
        .selectExpr(
            "left(both, split) AS username",
            "substring(both, split + 1) AS password",
            "count AS attempts",
            "total_attempts",
        )
    )
