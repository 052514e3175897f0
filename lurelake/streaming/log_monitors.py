"""Monitors that run directly on the log stream, without a store.

Each takes a stream of valid events with ``seq`` and incrementally updates a table under ``folder``.
They use no streaming state. Attempts and commands are persisted in Parquet, partitioned by day, and
each micro-batch is deduplicated against only the partitions it touches. Sessions have no such time
bound, so their table is scanned for the micro-batch's session IDs. When several micro-batches could
open a session, the earliest one takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex

from lurelake.functions.times import bucket_start
from lurelake.operators import entities, features
from lurelake.operators.activity import count_session_starts
from lurelake.operators.events import IS_LOGIN
from lurelake.operators.geo import lookup_country
from lurelake.operators.joins import salted_join
from lurelake.schemas import TableSpec
from lurelake.streaming.runner import Monitor, add_to_totals, start_monitor
from lurelake.streaming.tables import MonitorTable

SEEN_SESSIONS = TableSpec(
    "seen_sessions",
    {"session_id": "string", "src_ip": "string", "start_time": "timestamp_ntz"},
    key=("session_id",),
)

SEEN_ACTIONS = TableSpec(
    "seen_actions",
    {
        "session_id": "string",
        "event_time": "timestamp_ntz",
        "digest": "binary",
        "kind": "string",
    },
    key=("session_id", "event_time", "digest"),
    time_column="event_time",
)

ATTACK_RATE = TableSpec(
    "attack_rate",
    {"bucket_start": "timestamp_ntz", "attacks": "bigint"},
    key=("bucket_start",),
)

HOURLY_VOLUME = TableSpec(
    "hourly_volume",
    {"hour_start": "timestamp_ntz", "attack_volume": "bigint", "successes": "bigint"},
    key=("hour_start",),
)

ATTACK_LOGS = TableSpec(
    "attack_logs",
    {
        "session_id": "string",
        "event_time": "timestamp_ntz",
        "username": "string",
        "password": "string",
        "result": "string",
        "src_ip": "string",
        "country": "string",
    },
    key=("session_id", "event_time", "username", "password", "result"),
    time_column="event_time",
)

SESSION_ACTIVITY = TableSpec(
    "session_activity",
    {
        "session_id": "string",
        "src_ip": "string",
        "start_time": "timestamp_ntz",
        "duration_seconds": "int",
        "attempts": "bigint",
        "successes": "bigint",
        "commands": "bigint",
    },
    key=("session_id",),
)

ATTACKER_FEATURES = TableSpec(
    "attacker_features",
    {
        "src_ip": "string",
        "total_sessions": "bigint",
        "success_rate": "double",
        "total_duration": "decimal(38,0)",
        "total_commands": "decimal(38,0)",
        "attack_frequency": "double",
        "night_activity_ratio": "double",
        **dict.fromkeys(features.TOTAL_SUMS, "decimal(38,0)"),
        **dict.fromkeys(features.RATIO_SUMS, "double"),
        "first_start": "timestamp_ntz",
        "last_start": "timestamp_ntz",
    },
    key=("src_ip",),
)


def stream_attack_rate(events: DataFrame, folder: str, follow: bool = True) -> Monitor:
    """Maintain the count of new sessions per five-minute window."""
    seen_table, output_table = tables = _create_monitor_tables(
        events, folder, SEEN_SESSIONS, ATTACK_RATE
    )

    def process_batch(sessions: DataFrame, batch_id: int) -> None:
        add_to_totals(
            output_table,
            count_session_starts(seen_table.write_unseen(sessions, batch_id)),
            batch_id,
        )

    return start_monitor(
        events, folder, process_batch, follow, tables, entities.build_sessions
    )


def stream_hourly_volume(
    events: DataFrame, folder: str, follow: bool = True
) -> Monitor:
    """Maintain hourly counts of distinct login attempts and successful logins."""
    seen_table, output_table = tables = _create_monitor_tables(
        events, folder, SEEN_ACTIONS, HOURLY_VOLUME
    )

    def extract_distinct_attempts(batch_df: DataFrame) -> DataFrame:
        return _extract_actions(
            entities.project_session_events(batch_df.filter(IS_LOGIN))
        ).distinct()

    def process_batch(attempts: DataFrame, batch_id: int) -> None:
        hour_start = bucket_start("event_time").alias("hour_start")
        new_attempts = seen_table.write_unseen(attempts, batch_id)
        counts = new_attempts.groupBy(hour_start).agg(
            expr("count(*) AS attack_volume"),
            expr("count_if(kind = 'login_success') AS successes"),
        )
        add_to_totals(output_table, counts, batch_id)

    return start_monitor(
        events, folder, process_batch, follow, tables, extract_distinct_attempts
    )


def stream_attack_logs(
    events: DataFrame, ip_ranges: DataFrame | None, folder: str, follow: bool = True
) -> Monitor:
    """Append deduplicated login attempts, enriched with their session's source IP and country."""
    seen_table, output_table = tables = _create_monitor_tables(
        events, folder, SEEN_SESSIONS, ATTACK_LOGS
    )

    def process_batch(marks: DataFrame, batch_id: int) -> None:
        known_sessions = seen_table.latest_matching(marks, ["session_id"], batch_id)
        new_sessions = seen_table.write(
            _extract_sessions(marks).join(known_sessions, "session_id", "left_anti"),
            batch_id,
        )
        session_ips = known_sessions.union(new_sessions).select("session_id", "src_ip")
        countries = lookup_country(session_ips.select("src_ip").distinct(), ip_ranges)
        enriched_sessions = salted_join(
            session_ips, countries, "src_ip", ["session_id"]
        )
        result = expr("if(kind = 'login_success', 'success', 'failed')")
        attempts = marks.filter(IS_LOGIN).withColumn("result", result)
        key_cols = list(ATTACK_LOGS.key)
        new_attempts = attempts.join(
            output_table.latest_matching(attempts, key_cols, batch_id),
            key_cols,
            "left_anti",
        )
        output_table.write(
            salted_join(new_attempts, enriched_sessions, "session_id", key_cols),
            batch_id,
        )

    return start_monitor(
        events, folder, process_batch, follow, tables, entities.distinct_marks
    )


def stream_attacker_features(
    events: DataFrame, folder: str, follow: bool = True
) -> Monitor:
    """Maintain each attacker's six features and the running sums they are derived from.

    When a session changes, its previous contribution to the sums is retracted and the new one is
    added. The attacker's other sessions are not re-read.
    """
    tables = _create_monitor_tables(
        events, folder, SEEN_ACTIONS, SESSION_ACTIVITY, ATTACKER_FEATURES
    )
    seen_table, activity_table, output_table = tables

    def process_batch(marks: DataFrame, batch_id: int) -> None:
        new_actions = seen_table.write_unseen(_extract_actions(marks), batch_id)
        before = activity_table.latest_matching(marks, ["session_id"], batch_id)
        after = activity_table.write(
            _merge_session_activity(before, _extract_sessions(marks), new_actions),
            batch_id,
        )
        deltas = features.session_contributions(after, "src_ip").unionByName(
            features.negate_contributions(
                features.session_contributions(before, "src_ip")
            )
        )
        previous_sums = output_table.latest_matching(
            after, ["src_ip"], batch_id
        ).select(*deltas.columns)
        sums = features.sum_contributions(deltas.unionByName(previous_sums), "src_ip")
        passthrough_cols = [name for name in sums.columns if name != "total_sessions"]
        output_table.write(
            sums.select(*passthrough_cols, *features.features_from_sums()), batch_id
        )

    return start_monitor(
        events, folder, process_batch, follow, tables, entities.distinct_marks
    )


def _create_monitor_tables(
    events: DataFrame, folder: str, *specs: TableSpec
) -> list[MonitorTable]:
    return [MonitorTable(events.sparkSession, folder, spec) for spec in specs]


def _extract_sessions(marks: DataFrame) -> DataFrame:
    boundaries = marks.groupBy("session_id").agg(*entities.session_boundary_aggs())
    return boundaries.select("session_id", *entities.SESSION_FIELDS)


def _extract_actions(marks: DataFrame) -> DataFrame:
    digest = unhex(
        sha2(to_json(struct("kind", "username", "password", "input_key")), 256)
    )
    return SEEN_ACTIONS.conform(
        marks.filter("kind IS NOT NULL").withColumn("digest", digest)
    )


def _merge_session_activity(
    before: DataFrame, sessions: DataFrame, new_actions: DataFrame
) -> DataFrame:
    """Merge a micro-batch's ``sessions`` and ``new_actions`` into the prior activity, ``before``."""
    counts = new_actions.groupBy("session_id").agg(*entities.action_count_aggs())
    return (
        sessions.join(counts, "session_id", "left")
        .join(
            before.select("session_id", struct("*").alias("old")), "session_id", "left"
        )
        .selectExpr(
            "session_id",
            *(
                f"coalesce(old.{name}, {name}) AS {name}"
                for name in ("src_ip", "start_time")
            ),
            "nvl2(end_time, duration_seconds, old.duration_seconds) AS duration_seconds",
            *(
                f"nvl({name}, 0) + nvl(old.{name}, 0) AS {name}"
                for name in counts.columns[1:]
            ),
        )
    )
