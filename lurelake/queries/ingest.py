"""Queries that parse the log or ingest it into a working copy of the store."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lurelake.operators import entities, events
from lurelake.operators.joins import join_sessions_to_attackers
from lurelake.plans import cycle, ingest
from lurelake.queries import STORE_NOW
from lurelake.schemas import (
    ATTACKERS,
    AUTH_ATTEMPTS,
    COMMANDS,
    GEO_RESPONSES,
    IP_RANGES,
    TableSpec,
)
from lurelake.session import run_concurrently
from lurelake.sources.logs import read_log_table
from lurelake.sources.store import Store
from lurelake.sources.tables import read_plain


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the fields used for ingestion from each line that is exactly one JSON object."""
    return events.parse_log(read_log_table(spark, folder).drop("file_name"))


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid events with their kind and parsed timestamp, including duplicates."""
    return _read_events(spark, folder).select(
        "seq", "kind", "session_id", "src_ip", "event_time"
    )


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count routed, unrouted, invalid and malformed lines per log file."""
    return events.ingest_counts(read_log_table(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed and invalid lines with their rejection reasons."""
    return events.rejected_lines(read_log_table(spark, folder))


def build_attackers(spark: SparkSession, folder: str) -> DataFrame:
    """Build attacker records from the log only, without geolocation or scoring."""
    attackers = entities.build_attackers(_read_events(spark, folder))
    return attackers.selectExpr("src_ip", "* EXCEPT (src_ip, isp)")


def build_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Build session records from the log only."""
    return entities.build_sessions(_read_events(spark, folder))


def build_auth_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Build deduplicated login attempts from the log only."""
    return entities.build_auth_attempts(_read_logins(spark, folder))


def build_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Build deduplicated commands from the log only."""
    return entities.build_commands(_read_commands(spark, folder)).drop("input_key")


def merge_attackers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log and return the attackers. Inserted rows have a null ``stored_id``."""
    store = Store(spark, folder).working_copy()
    ip_events = _read_events(spark, folder).select("src_ip", "event_time")
    ingest.merge_attackers(store, ip_events, read_plain(spark, folder, IP_RANGES))
    return _mask_new_ids(store, ATTACKERS).selectExpr("src_ip", "* EXCEPT (src_ip)")


def merge_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log and return the sessions, each marked as inserted, updated or unchanged."""
    store = Store(spark, folder).working_copy()
    required_columns = [
        "seq",
        "kind",
        "session_id",
        "src_ip",
        "event_time",
        "duration_seconds",
    ]
    with ingest.as_batch(
        spark, _read_events(spark, folder).select(*required_columns)
    ) as batch:
        ingest.merge_sessions(store, batch)
    close_struct = "struct(end_time, duration_seconds)"
    previous_sessions = store.base.sessions.selectExpr(
        "session_id", f"{close_struct} AS old"
    )
    return (
        join_sessions_to_attackers(store.sessions, store.attackers, "left")
        .join(previous_sessions, "session_id", "left")
        .selectExpr(
            "session_id",
            "src_ip",
            "start_time",
            "end_time",
            "duration_seconds",
            f"""CASE WHEN old IS NULL THEN 'inserted'
                     WHEN old = {close_struct} THEN 'unchanged'
                     ELSE 'updated' END AS outcome""",
        )
    )


def merge_auth_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log and return the login attempts. Inserted rows have a null ``stored_id``."""
    store = Store(spark, folder).working_copy()
    with ingest.as_batch(spark, _read_logins(spark, folder)) as batch:
        ingest.merge_auth_attempts(store, batch)
    return _mask_new_ids(store, AUTH_ATTEMPTS)


def merge_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log and return the commands. Inserted rows have a null ``stored_id``."""
    store = Store(spark, folder).working_copy()
    with ingest.as_batch(spark, _read_commands(spark, folder)) as batch:
        ingest.merge_commands(store, batch)
    return _mask_new_ids(store, COMMANDS)


def ingest_any_case(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and return attempts and commands, with case- and accent-insensitive deduplication."""
    store = Store(spark, folder).working_copy()
    input_events = events.events_of_kinds(
        read_log_table(spark, folder), [*events.LOGIN_KINDS, "command"]
    )
    with ingest.as_batch(spark, input_events) as batch:
        merges = (ingest.merge_auth_attempts, ingest.merge_commands)
        run_concurrently(
            spark, [partial(merge, store, batch, ignore_case=True) for merge in merges]
        )
    attempts, commands = (
        _mask_new_ids(store, spec).selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in (AUTH_ATTEMPTS, COMMANDS)
    )
    return attempts.unionByName(commands, allowMissingColumns=True)


def ingest_enrich_score(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Run a full cycle of ingestion, geolocation and scoring, and return the attackers."""
    store = Store(spark, folder).working_copy()
    ip_ranges = read_plain(spark, folder, IP_RANGES)
    responses = read_plain(spark, folder, GEO_RESPONSES)
    cycle.ingest_enrich_score(
        store, read_log_table(spark, folder), ip_ranges, responses, now
    )
    return store.attackers.select(
        "src_ip", "country", "isp", "last_seen", "risk_score", "cluster_group"
    )


def _read_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.valid_events(read_log_table(spark, folder))


def _read_logins(spark: SparkSession, folder: str) -> DataFrame:
    return events.events_of_kinds(read_log_table(spark, folder), events.LOGIN_KINDS)


def _read_commands(spark: SparkSession, folder: str) -> DataFrame:
    return events.events_of_kinds(read_log_table(spark, folder), ["command"])


def _mask_new_ids(store: Store, spec: TableSpec) -> DataFrame:
    """Return a working copy's table with its key as ``stored_id``, set to null for new rows.

    New rows are those with an ID above the base table's maximum.
    """
    (key,) = spec.key
    max_base_id = store.base.table(spec).read().selectExpr(f"max({key})").scalar()
    df = spec.conform(getattr(store, spec.name)).withColumn("highest", max_base_id)
    return df.selectExpr(
        f"if({key} <= highest, {key}, NULL) AS stored_id", f"* EXCEPT ({key}, highest)"
    )
