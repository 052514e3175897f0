"""Attacker activity reports: sessions over time, login attempts and commands."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collate, desc, expr

from lurelake.functions.numbers import require_between
from lurelake.functions.times import Period, bucket_start
from lurelake.operators.entities import IGNORE_CASE_COLLATION
from lurelake.operators.joins import fill_null_country, join_events_to_attackers
from lurelake.operators.numbering import top_n
from lurelake.session import materialize

MAX_FEED_ROWS = 1000

# Candidate rows to fetch per feed row before falling back to joining the whole period.
_OVERFETCH_FACTOR = 10


def attacks_over_time(
    sessions: DataFrame, period: Period, width: str = "5 minutes"
) -> DataFrame:
    """Count session starts per clock-aligned time bucket. Empty buckets are omitted."""
    return count_session_starts(period.restrict(sessions, "start_time"), width)


def count_session_starts(sessions: DataFrame, width: str = "5 minutes") -> DataFrame:
    bucket = bucket_start("start_time", width).alias("bucket_start")
    return sessions.groupBy(bucket).agg(expr("count(*) AS attacks"))


def recent_successful_logins(
    attempts: DataFrame, now: datetime, minutes: int = 5
) -> DataFrame:
    """Return a single row with the number of successful logins in the last ``minutes``."""
    recent = Period.since(now, minutes).restrict(attempts, "event_time")
    return recent.filter("is_success").selectExpr(
        f"count(*) AS successful_logins_last_{minutes}m"
    )


def top_usernames(
    attempts: DataFrame, period: Period, limit: int = 10, ignore_case: bool = False
) -> DataFrame:
    """Return the period's most attempted usernames, optionally ignoring case and accents."""
    in_period = period.restrict(attempts, "event_time")
    counts = (
        count_usernames_ignore_case(in_period)
        if ignore_case
        else _username_counts(in_period)
    )
    return top_n(
        counts.select("username", "attempts"), [desc("attempts"), "username"], limit
    )


def count_usernames_ignore_case(attempts: DataFrame) -> DataFrame:
    """Count attempts per username, ignoring case and accents.

    Each group is labelled with its most frequent spelling. Attempts are pre-aggregated by exact
    spelling, so the expensive collation runs only once per spelling.
    """
    return (
        _username_counts(attempts)
        .groupBy(collate("username", IGNORE_CASE_COLLATION).alias("folded"))
        .agg(
            expr("min(struct(-attempts, username)).username AS username"),
            expr("count(*) AS spellings"),
            expr("sum(attempts) AS attempts"),
            expr("sum(successes) AS successes"),
        )
        .drop("folded")
    )


def latest_logins(
    attempts: DataFrame,
    sessions: DataFrame,
    attackers: DataFrame,
    period: Period,
    limit: int = 20,
) -> DataFrame:
    """Return the period's latest login attempts that match an attacker, with their outcome."""
    tie_breakers = ["session_id", "username", "password", "is_success", "attempt_id"]
    return _get_latest_events(
        attempts, sessions, attackers, period, tie_breakers, limit
    ).selectExpr(
        "row_no",
        "event_time",
        "src_ip",
        "country",
        "username",
        "password",
        "if(is_success, 'success', 'failed') AS result",
    )


def latest_commands(
    commands: DataFrame,
    sessions: DataFrame,
    attackers: DataFrame,
    period: Period,
    limit: int = 30,
) -> DataFrame:
    """Return the period's latest commands that match an attacker, with their full text."""
    tie_breakers = ["session_id", "input_text", "cmd_id"]
    return _get_latest_events(
        commands, sessions, attackers, period, tie_breakers, limit
    ).selectExpr("row_no", "event_time", "src_ip", "country", "input_text AS command")


def _username_counts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("username").agg(
        expr("count(*) AS attempts"), expr("count_if(is_success) AS successes")
    )


def _get_latest_events(
    events: DataFrame,
    sessions: DataFrame,
    attackers: DataFrame,
    period: Period,
    tie_breakers: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the latest events that match an attacker, avoiding a sessions shuffle if possible.

    ``tie_breakers`` order events with equal timestamps and must end with the event id column.

    Nearly every event matches an attacker and a session from the last day, so the latest events
    are first joined to recent sessions only. If that falls short, a larger candidate set is joined
    to all sessions. Candidates are broadcast, and unique session and attacker ids prevent join
    fan-out. The result is exact if enough candidates match or they cover every event in the
    period. Otherwise, fall back to joining the whole period.
    """
    require_between("limit", limit, 1, MAX_FEED_ROWS)
    order = [desc("event_time"), *tie_breakers]
    events = period.restrict(events, "event_time").filter("session_id IS NOT NULL")
    attackers = fill_null_country(attackers.select("ip_id", "src_ip", "country"))
    recent = Period(period.start - timedelta(days=1), period.end).restrict(
        sessions, "start_time"
    )
    for fetch_size, sessions_df in (
        (limit, recent),
        (limit * _OVERFETCH_FACTOR, sessions),
    ):
        candidates = materialize(events.orderBy(*order).limit(fetch_size))
        fetched = candidates.count()
        session_keys = sessions_df.select("session_id", "ip_id")
        matched = session_keys.join(broadcast(candidates), "session_id")
        feed = materialize(
            top_n(attackers.join(broadcast(matched), "ip_id"), order, limit)
        )
        if feed.count() == min(fetched, limit) or (
            sessions_df is sessions and fetched < fetch_size
        ):
            return feed
    return top_n(
        join_events_to_attackers(events, tie_breakers[-1], sessions, attackers),
        order,
        limit,
    )
