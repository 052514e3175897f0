"""Monitors over streams of sessions, login attempts and commands.

Each monitor maintains a dashboard panel's table under ``folder``. Running counts are stored in
keyed state, and a micro-batch rewrites only the affected hours or windows. For ``attackers``
lookups, a DataFrame is treated as static, while a Store is re-read for each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number, window

from lurelake.functions.times import bucket_start
from lurelake.operators.threats import country_totals
from lurelake.schemas import TableSpec
from lurelake.session import run_concurrently
from lurelake.sources.store import Store
from lurelake.streaming.runner import REFRESH_INTERVAL, Monitor, start_monitor
from lurelake.streaming.tables import MonitorTable

TOP_USERNAMES = TableSpec(
    "top_usernames",
    {
        "hour_start": "timestamp_ntz",
        "row_no": "bigint",
        "username": "string",
        "attempts": "bigint",
    },
    key=("hour_start", "row_no"),
)

SUCCESSFUL_LOGINS = TableSpec(
    "successful_logins",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "successful_logins": "bigint",
    },
    key=("window_start",),
)

ATTACKER_HOURS = TableSpec(
    "attacker_hours",
    {"hour_start": "timestamp_ntz", "ip_id": "bigint", "sessions": "bigint"},
    key=("hour_start", "ip_id"),
    time_column="hour_start",
)

COUNTRY_TOTALS = TableSpec(
    "country_totals",
    {
        "hour_start": "timestamp_ntz",
        "country": "string",
        "attacker_ips": "bigint",
        "attack_sessions": "bigint",
        "avg_risk": "decimal(5,2)",
    },
    key=("hour_start", "country"),
)

_SESSION_HOUR_COLUMNS = {
    "session_id": "string",
    "hour_start": "timestamp_ntz",
    "sessions_started": "bigint",
    "commands_run": "bigint",
    "last_activity": "timestamp_ntz",
}

MATCHED_SESSION_HOURS = TableSpec(
    "owned_hours",
    {**_SESSION_HOUR_COLUMNS, "ip_id": "bigint"},
    key=("session_id", "hour_start"),
    time_column="hour_start",
)

PENDING_SESSION_HOURS = TableSpec(
    "waiting_hours",
    {**_SESSION_HOUR_COLUMNS, "is_waiting": "boolean"},
    key=("session_id", "hour_start"),
)

ACTIVE_THREATS = TableSpec(
    "active_threats",
    {
        "hour_start": "timestamp_ntz",
        "ip_address": "string",
        "risk_score": "decimal(5,2)",
        "sessions_started": "bigint",
        "commands_run": "bigint",
        "last_activity": "timestamp_ntz",
    },
    key=("hour_start", "ip_address"),
    time_column="hour_start",
)


def stream_top_usernames(
    attempts: DataFrame, folder: str, follow: bool = True, limit: int = 10
) -> Monitor:
    """Maintain the top ``limit`` usernames by login attempts for each hour.

    Counts only increase, so it is enough to rank an hour's previous top usernames together with
    those updated in this batch. Rows are keyed by rank, so a username that drops out is
    overwritten.
    """
    output = MonitorTable(attempts.sparkSession, folder, TOP_USERNAMES)
    rank_window = Window.partitionBy("hour_start").orderBy(desc("attempts"), "username")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_top = output.latest_matching(
            batch_df, ["hour_start"], before=batch_id
        ).drop("row_no")
        ranked = (
            batch_df.unionByName(previous_top)
            .groupBy("hour_start", "username")
            .agg(expr("max(attempts) AS attempts"))
            .withColumn("row_no", row_number().over(rank_window))
        )
        output.write(ranked.filter(f"row_no <= {limit}"), batch_id)

    hour_start = bucket_start("event_time").alias("hour_start")
    counts = attempts.groupBy(hour_start, "username").agg(expr("count(*) AS attempts"))
    return start_monitor(counts, folder, process_batch, follow, [output])


def stream_successful_logins(
    attempts: DataFrame,
    folder: str,
    follow: bool = True,
    width: str = "5 minutes",
    slide: str = REFRESH_INTERVAL,
) -> Monitor:
    """Maintain the successful login count for each sliding window that has at least one."""
    output = MonitorTable(attempts.sparkSession, folder, SUCCESSFUL_LOGINS)
    counts = (
        attempts.filter("is_success")
        .groupBy(window("event_time", width, slide))
        .agg(expr("count(*) AS successful_logins"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "successful_logins",
        )
    )
    return start_monitor(counts, folder, output.write, follow, [output])


def stream_country_totals(
    sessions: DataFrame, attackers: DataFrame | Store, folder: str, follow: bool = True
) -> Monitor:
    """Maintain hourly session counts, distinct attacker counts and mean risk per country.

    State holds a session count per hour and attacker. Counting those rows gives the exact number
    of distinct attackers without storing a country's full attacker set in a single state value.
    """
    attacker_hours_table = MonitorTable(sessions.sparkSession, folder, ATTACKER_HOURS)
    output = MonitorTable(sessions.sparkSession, folder, COUNTRY_TOTALS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        attacker_hours_table.write(batch_df, batch_id)
        active_attackers = _join_attackers(
            attacker_hours_table.latest_in_hours(batch_df), attackers
        )
        output.write(country_totals(active_attackers, "hour_start"), batch_id)

    counts = (
        sessions.filter("ip_id IS NOT NULL")
        .groupBy(bucket_start("start_time").alias("hour_start"), "ip_id")
        .agg(expr("count(*) AS sessions"))
    )
    return start_monitor(
        counts, folder, process_batch, follow, [attacker_hours_table, output]
    )


def stream_active_threats(
    sessions: DataFrame,
    commands: DataFrame,
    attackers: DataFrame | Store,
    folder: str,
    follow: bool = True,
) -> Monitor:
    """Maintain each hour's active attackers from the session and command streams.

    A stream-stream join would retain every command indefinitely and skew state by putting all of
    a large session's commands in one partition. Instead, state holds each session's ``ip_id`` and
    hourly counts. Counts that arrive before their session are buffered in a pending table until
    the session arrives.
    """
    spark = sessions.sparkSession
    matched_table = MonitorTable(spark, folder, MATCHED_SESSION_HOURS)
    pending_table = MonitorTable(spark, folder, PENDING_SESSION_HOURS)
    output = MonitorTable(spark, folder, ACTIVE_THREATS)
    agg_exprs = [
        expr("sum(sessions_started) AS sessions_started"),
        expr("sum(commands_run) AS commands_run"),
        expr("max(last_activity) AS last_activity"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        known_sessions = batch_df.filter("hour_start IS NULL AND sessions_started > 0")
        session_hours = batch_df.filter("hour_start IS NOT NULL").select(
            *_SESSION_HOUR_COLUMNS
        )
        resolved = pending_table.latest_matching(
            known_sessions, ["session_id"], batch_id
        ).filter("is_waiting")
        resolved = resolved.select(*_SESSION_HOUR_COLUMNS)
        unchanged = resolved.join(
            session_hours, list(PENDING_SESSION_HOURS.key), "left_anti"
        )
        matched = session_hours.union(unchanged).join(
            known_sessions.select("session_id", "ip_id"), "session_id"
        )
        unmatched = session_hours.join(
            known_sessions, "session_id", "left_anti"
        ).selectExpr("*", "true is_waiting")
        written, _ = run_concurrently(
            spark,
            [
                lambda: matched_table.write(
                    matched.filter("ip_id IS NOT NULL"), batch_id
                ),
                lambda: pending_table.write(
                    unmatched.union(resolved.selectExpr("*", "false")), batch_id
                ),
            ],
        )
        affected_keys = written.select("hour_start", "ip_id")
        by_attacker = (
            matched_table.latest_in_hours(affected_keys)
            .groupBy(*affected_keys.columns)
            .agg(*agg_exprs)
        )
        active_attackers = _join_attackers(
            by_attacker.join(affected_keys.distinct(), affected_keys.columns), attackers
        )
        output.write(
            active_attackers.withColumnRenamed("src_ip", "ip_address"), batch_id
        )

    session_starts = sessions.selectExpr(
        "session_id", "ip_id", "start_time AS last_activity", "1 AS sessions_started"
    )
    command_events = commands.filter("session_id IS NOT NULL").selectExpr(
        "session_id", "event_time AS last_activity", "1 AS commands_run"
    )
    activity = session_starts.unionByName(
        command_events, allowMissingColumns=True
    ).fillna(0, ["sessions_started", "commands_run"])
    # Each row also updates a session-level aggregate (null hour_start), so the session's ip_id is
    # emitted in the same micro-batch.
    counts = (
        activity.withColumn("hour_start", bucket_start("last_activity"))
        .unionByName(activity, allowMissingColumns=True)
        .groupBy("session_id", "hour_start")
        .agg(*agg_exprs, expr("max(ip_id) AS ip_id"))
    )
    return start_monitor(
        counts, folder, process_batch, follow, [matched_table, pending_table, output]
    )


def _join_attackers(hours: DataFrame, attackers: DataFrame | Store) -> DataFrame:
    return hours.join(
        attackers.attackers if isinstance(attackers, Store) else attackers, "ip_id"
    )
