"""Denormalized views over the store's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lurelake.operators.features import session_activity
from lurelake.operators.joins import (
    join_sessions_to_attackers,
    join_events_to_attackers,
)
from lurelake.schemas import Snapshot


def attack_logs(
    attempts: DataFrame, sessions: DataFrame, attackers: DataFrame, lazy: bool = False
) -> DataFrame:
    """Return each login attempt with its session's source IP.

    A ``lazy`` view reads nothing until it is queried, and relies on AQE to handle skewed keys.
    """
    if lazy:
        joined = attempts.join(sessions.join(attackers, "ip_id"), "session_id")
    else:
        joined = join_events_to_attackers(attempts, "attempt_id", sessions, attackers)
    return joined.select("event_time", "src_ip", "username", "password")


def ip_geolocation(attackers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return country and session count per IP, with null coordinates for backward compatibility."""
    return attackers.join(session_counts(sessions), "ip_id").selectExpr(
        "src_ip AS ip",
        "country",
        "CAST(NULL AS decimal(10,6)) AS latitude",
        "CAST(NULL AS decimal(10,6)) AS longitude",
        "sessions AS attack_count",
    )


def session_details(tables: Snapshot) -> DataFrame:
    """Return each session with its attacker, if any, and its attempt and command counts."""
    joined = join_sessions_to_attackers(tables.sessions, tables.attackers, "left")
    return session_activity(joined, tables.auth_attempts, tables.commands).select(
        "session_id",
        "src_ip",
        "country",
        "start_time",
        "end_time",
        "duration_seconds",
        "attempts",
        "commands",
    )


def attacker_totals(
    tables: Snapshot, columns: Sequence[str] = ("src_ip", "country", "last_seen")
) -> DataFrame:
    """Return the given ``columns`` for each attacker, with totals across its sessions."""
    aggregates = {
        "sessions": "count(*)",
        "closed_sessions": "count(end_time)",
        "total_duration": "sum(duration_seconds)",
        "attempts": "sum(attempts)",
        "commands": "sum(commands)",
    }
    by_attacker = (
        session_activity(tables.sessions, tables.auth_attempts, tables.commands)
        .groupBy("ip_id")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
    )
    return tables.attackers.join(by_attacker, "ip_id", "left").selectExpr(
        *columns, *(f"coalesce({name}, 0) AS {name}" for name in aggregates)
    )


def session_marks(sessions: DataFrame, commands: DataFrame) -> DataFrame:
    """Return each session's ``ip_id``, start time and last command time.

    ``active_at`` is the later of the two times. Orphaned commands get a row with a null
    ``active_at``, in case their session arrives late.
    """
    last_commands = commands.groupBy("session_id").agg(
        expr("max(event_time) AS last_command")
    )
    active_at = expr("if(is_known, greatest(start_time, last_command), NULL)")
    known = sessions.selectExpr("session_id", "ip_id", "start_time", "true AS is_known")
    return known.join(last_commands, "session_id", "full").withColumn(
        "active_at", active_at
    )


def session_counts(sessions: DataFrame) -> DataFrame:
    """Count sessions per ``ip_id``. Pre-aggregating to one row per attacker avoids join skew."""
    return sessions.groupBy("ip_id").agg(expr("count(*) AS sessions"))
