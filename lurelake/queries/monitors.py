"""Queries that run a streaming monitor over all input in a folder and return its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelake.operators.events import LOGIN_KINDS, events_of_kinds, valid_events
from lurelake.operators.features import with_bigint_totals
from lurelake.schemas import AUTH_ATTEMPTS, COMMANDS, FEATURES, IP_RANGES, SESSIONS
from lurelake.session import create_scratch_folder
from lurelake.sources.logs import read_log_table
from lurelake.sources.store import Store
from lurelake.sources.tables import follow_plain, read_plain
from lurelake.streaming import log_monitors, table_monitors


def stream_attack_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count new sessions in the log per five-minute window."""
    return log_monitors.stream_attack_rate(
        _read_event_stream(spark, folder), **_run_once_kwargs(spark)
    ).result()


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct login attempts and successes in the log per hour."""
    logins = events_of_kinds(read_log_table(spark, folder, as_stream=True), LOGIN_KINDS)
    return log_monitors.stream_hourly_volume(logins, **_run_once_kwargs(spark)).result()


def stream_attack_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each distinct login attempt in the log with its session's source IP and country."""
    events = _read_event_stream(spark, folder)
    ip_ranges = read_plain(spark, folder, IP_RANGES)
    return log_monitors.stream_attack_logs(
        events, ip_ranges, **_run_once_kwargs(spark)
    ).result()


def stream_attacker_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each attacker's six features from the log."""
    monitor = log_monitors.stream_attacker_features(
        _read_event_stream(spark, folder), **_run_once_kwargs(spark)
    )
    features_df = monitor.result().select("src_ip", *FEATURES)
    return with_bigint_totals(features_df, "total_duration", "total_commands")


def stream_top_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten usernames by login attempts for each hour."""
    attempts = follow_plain(spark, folder, AUTH_ATTEMPTS)
    return table_monitors.stream_top_usernames(
        attempts, **_run_once_kwargs(spark)
    ).result()


def stream_successful_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful logins per five-minute window, sliding every ten seconds."""
    attempts = follow_plain(spark, folder, AUTH_ATTEMPTS)
    return table_monitors.stream_successful_logins(
        attempts, **_run_once_kwargs(spark)
    ).result()


def stream_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute session count, distinct attackers and mean risk score by hour and country."""
    sessions = follow_plain(spark, folder, SESSIONS)
    attackers = Store(spark, folder).attackers
    return table_monitors.stream_country_totals(
        sessions, attackers, **_run_once_kwargs(spark)
    ).result()


def stream_active_threats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attackers that started a session or ran a command in each hour."""
    streams = [follow_plain(spark, folder, spec) for spec in (SESSIONS, COMMANDS)]
    attackers = Store(spark, folder).attackers
    return table_monitors.stream_active_threats(
        *streams, attackers, **_run_once_kwargs(spark)
    ).result()


def _read_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    return valid_events(read_log_table(spark, folder, as_stream=True))


def _run_once_kwargs(spark: SparkSession) -> dict:
    """Return kwargs for a monitor that starts with no state and stops at the end of its input."""
    return {"folder": create_scratch_folder(spark, "monitor"), "follow": False}
