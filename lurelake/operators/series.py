"""Hourly time series of login attempts.

Every operator takes ``keys``, such as country or attacker, and processes one series per key in
parallel. Without keys there is a single series. A series has at most one row per clock hour
regardless of the number of attempts, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, explode, expr, greatest

from lurelake.functions.numbers import require_between
from lurelake.functions.times import (
    add_hours,
    bucket_start,
    hour_literal,
    hours_between,
)
from lurelake.operators.joins import fill_null_country
from lurelake.session import materialize

WINDOW_HOURS = 24

_BLOCK_HOURS = 256
_SPAN_AGGREGATES = {"first_hour": "min(hour_start)", "last_hour": "max(hour_start)"}


def hourly_counts(attempts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count attempts as ``attack_volume`` per ``keys`` and ``hour_start``, omitting empty hours."""
    hour = bucket_start("event_time").alias("hour_start")
    return attempts.groupBy(*keys, hour).agg(expr("count(*) AS attack_volume"))


def hourly_counts_by_attacker(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count attempts per hour and their session's ``ip_id``, pre-aggregating before the join."""
    by_session = hourly_counts(attempts, ["session_id"])
    session_ips = sessions.filter("ip_id IS NOT NULL").select("session_id", "ip_id")
    return roll_up(by_session.join(session_ips, "session_id"), ["ip_id"])


def hourly_counts_by_country(
    attempts: DataFrame, sessions: DataFrame, attackers: DataFrame
) -> DataFrame:
    """Count attempts per hour and the country of their session's attacker."""
    countries = fill_null_country(attackers.select("ip_id", "country"))
    by_attacker = hourly_counts_by_attacker(attempts, sessions)
    return roll_up(by_attacker.join(countries, "ip_id"), ["country"])


def roll_up(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum finer-grained hourly counts into one series per ``keys``."""
    return hourly.groupBy(*keys, "hour_start").agg(
        expr("sum(attack_volume) AS attack_volume")
    )


def with_series_aggregates(
    series: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add the named SQL ``aggregates`` as columns, computed over each row's entire series."""
    if keys:
        window = Window.partitionBy(*keys)
        return series.withColumns(
            {name: expr(sql).over(window) for name, sql in aggregates.items()}
        )
    series = materialize(series)
    fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    values = series.selectExpr(f"struct({fields})").scalar()
    return series.withColumns({name: values[name] for name in aggregates})


def with_ages(hourly: DataFrame, now: datetime, keys: Sequence[str] = ()) -> DataFrame:
    """Add each row's ``age``: the number of hours between it and the last hour of its series.

    Also adds the series' ``last_hour`` and its length in ``hours``. A series runs from its first
    hour to at least the hour of ``now``.
    """
    with_bounds = with_series_aggregates(hourly, keys, **_SPAN_AGGREGATES)
    last_hour = greatest("last_hour", hour_literal(now))
    return with_bounds.withColumns(
        {
            "last_hour": last_hour,
            "hours": hours_between(col("first_hour"), last_hour) + 1,
            "age": hours_between(col("hour_start"), last_hour),
        }
    ).drop("first_hour")


def fill_missing_hours(
    hourly: DataFrame, now: datetime, keys: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill the gaps in each series, from its first hour to at least the hour of ``now``.

    Each series is split into blocks of hours that are filled after the shuffle. This avoids
    shuffling empty hours and spreads a centuries-long range, caused by a bad date, over all tasks.
    """
    # A series' first row also emits a placeholder for every later block, so empty blocks exist.
    row_block = f"age div {_BLOCK_HOURS}"
    blocks = (
        f"explode(sequence(if(age = hours - 1, 0, {row_block}), {row_block})) AS block"
    )
    observed = (
        f"collect_list(struct(age, attack_volume)) FILTER (WHERE block = {row_block})"
    )
    ages = f"sequence(block * {_BLOCK_HOURS}, least((block + 1) * {_BLOCK_HOURS}, hours) - 1)"
    num_partitions = int(hourly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_ages(hourly, now, keys)
        .selectExpr("*", blocks)
        .repartition(num_partitions, *keys, "block")
        .groupBy(*keys, "block", "last_hour", "hours")
        .agg(expr(f"map_from_entries({observed}) AS volumes"))
        .withColumn("age", explode(expr(ages)))
        .select(
            *keys,
            add_hours(col("last_hour"), -col("age")).alias("hour_start"),
            expr("coalesce(volumes[age], 0L) AS attack_volume"),
        )
    )


def hourly_seasonality(
    hourly: DataFrame, now: datetime, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean volume per hour of day, including hours with no attempts."""
    return (
        fill_missing_hours(hourly, now, keys)
        .groupBy(*keys, expr("hour(hour_start) AS hour_of_day"))
        .agg(expr("count(*) AS hours"), expr("avg(attack_volume) AS mean_volume"))
    )


def explode_lookback(series: DataFrame, hours: int) -> DataFrame:
    """Repeat each row, with its ``age``, per ``origin_hour`` whose lookback of ``hours`` covers it.

    Grouping by origin then produces sliding windows that are distributed across all tasks.
    """
    exploded = series.selectExpr("*", f"explode(sequence(0, {hours - 1})) AS age")
    return exploded.withColumn("origin_hour", add_hours(col("hour_start"), col("age")))


def volume_windows(series: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Build a sliding window for each row of a gap-free series with ``length`` preceding hours.

    ``volumes`` holds the volumes of those hours, oldest first, followed by the current hour's.
    """
    require_between("length", length, 1)
    if keys:
        frame = Window.partitionBy(*keys).orderBy("hour_start").rowsBetween(-length, 0)
        windows = series.withColumn(
            "volumes", collect_list("attack_volume").over(frame)
        )
    else:
        # An unpartitioned window function would move the whole series into a single partition.
        sorted_volumes = (
            "sort_array(collect_list(struct(age, attack_volume)), false).attack_volume"
        )
        origin_cols = (
            expr(f"max({c}) FILTER (WHERE age = 0) AS {c}") for c in series.columns
        )
        windows = (
            explode_lookback(series, length + 1)
            .groupBy("origin_hour")
            .agg(*origin_cols, expr(f"{sorted_volumes} AS volumes"))
            .drop("origin_hour")
        )
    return windows.filter(f"size(volumes) = {length + 1}")


def training_windows(
    series: DataFrame,
    keys: Sequence[str] = (),
    length: int = WINDOW_HOURS,
    scale_on: str = "true",
) -> DataFrame:
    """Pair each ``length``-hour ``history`` of a gap-free series with the next hour as ``label``.

    Volumes are min-max scaled so that ``low`` is 0 and ``high`` is 1. These bounds come from the
    rows matching the SQL condition ``scale_on``, which keeps holdout data from leaking into the
    scaling. Each row also includes its series' ``first_hour`` and ``last_hour``.
    """
    volume = f"if({scale_on}, attack_volume, NULL)"
    bounds = {"low": f"min({volume})", "high": f"max({volume})", **_SPAN_AGGREGATES}
    scaled = "transform(volumes, volume -> (volume - low) / greatest(high - low, 1))"
    return (
        volume_windows(with_series_aggregates(series, keys, **bounds), keys, length)
        .withColumn("volumes", expr(scaled))
        .selectExpr(
            *keys,
            "hour_start",
            f"slice(volumes, 1, {length}) AS history",
            f"volumes[{length}] AS label",
            *bounds,
        )
    )
