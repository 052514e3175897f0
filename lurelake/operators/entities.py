"""Build attackers, sessions, login attempts and commands from valid events.

Each entity is built with map-side partial aggregation, so a burst of events from one IP address or
of duplicate lines is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, lit, min_by, struct

from lurelake.functions.times import bucket_start
from lurelake.operators.events import IS_CLOSE, IS_COMMAND, IS_LOGIN, IS_ROUTED
from lurelake.operators.numbering import with_surrogate_ids
from lurelake.schemas import ATTACKERS, NOT_CLUSTERED, UNKNOWN

# Truncation lengths, in code points, for usernames, passwords and command deduplication keys.
USERNAME_LENGTH = 100
PASSWORD_LENGTH = 255
COMMAND_KEY_LENGTH = 255

IGNORE_CASE_COLLATION = "UNICODE_CI_AI"

ATTEMPT_KEY = ["session_id", "event_time", "username", "password", "is_success"]
COMMAND_KEY = ["session_id", "event_time", "input_key"]

# Columns of project_session_events() that identify an attempt or a command within a session.
ACTION_KEY = ["kind", "event_time", "username", "password", "input_key"]

# Session fields nested in the structs produced by session_boundary_aggs().
SESSION_FIELDS = [
    "opening.src_ip",
    "opening.start_time",
    "closing.end_time",
    "closing.duration_seconds",
]

_TEXT_KEY_COLUMNS = ("username", "password", "input_key")
_USERNAME = f"substring(coalesce(username, ''), 1, {USERNAME_LENGTH})"
_PASSWORD = f"substring(coalesce(password, ''), 1, {PASSWORD_LENGTH})"
_INPUT_KEY = f"substring(coalesce(input_text, ''), 1, {COMMAND_KEY_LENGTH})"
_SESSION_BOUNDARY_EXPRS = [
    "struct(seq, src_ip, event_time AS start_time) AS opening",
    f"if({IS_CLOSE}, struct(seq, event_time AS end_time, duration_seconds), NULL) AS closing",
]


def first_last_seen_by_ip(events: DataFrame) -> DataFrame:
    """When each address was first and last seen. Unrouted events count too."""
    return events.groupBy("src_ip").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )


def build_new_attackers(addresses: DataFrame, id_offset: Column | int = 0) -> DataFrame:
    """Build unscored attackers from geolocated addresses, with unique ids above ``id_offset``."""
    unscored = addresses.selectExpr(
        "*", f"{NOT_CLUSTERED} AS cluster_group", "0 AS risk_score"
    )
    return ATTACKERS.conform(
        with_surrogate_ids(unscored, "ip_id", ["src_ip"], id_offset)
    )


def build_attackers(events: DataFrame) -> DataFrame:
    """Build one unscored attacker with an unknown country for each IP address in ``events``."""
    return build_new_attackers(
        first_last_seen_by_ip(events).withColumn("country", lit(UNKNOWN))
    )


def build_sessions(events: DataFrame, **aggregates: str) -> DataFrame:
    """Build one row per session from its first routed event and last close, in arrival order.

    Any routed event can open a session, since the connect event may have been logged before the
    reader started. The session is attributed to the opening event's IP address. ``aggregates``
    maps additional column names to SQL aggregates over the session's routed events.
    """
    return (
        events.filter(IS_ROUTED)
        .selectExpr("*", *_SESSION_BOUNDARY_EXPRS)
        .groupBy("session_id")
        .agg(
            *session_boundary_aggs(),
            *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
        )
        .select("session_id", *SESSION_FIELDS, *aggregates)
    )


def build_auth_attempts(events: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Deduplicate login attempts by session, event time (to the second), credentials and outcome.

    With ``ignore_case``, credentials that differ only in case or accents are duplicates, and the
    spelling of the first to arrive is kept.
    """
    attempts = events.filter(IS_LOGIN).withColumns(
        {
            "username": F.expr(_USERNAME),
            "password": F.expr(_PASSWORD),
            "is_success": F.expr("kind = 'login_success'"),
        }
    )
    if not ignore_case:
        return attempts.select(*ATTEMPT_KEY).distinct()
    return (
        attempts.groupBy(*dedup_key_columns(ATTEMPT_KEY, ignore_case))
        .agg(min_by(struct("username", "password"), "seq").alias("spelling"))
        .select("session_id", "event_time", "spelling.*", "is_success")
    )


def build_commands(events: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Deduplicate commands, keeping the ``input_key`` and full text of the first to arrive.

    With ``ignore_case``, keys that differ only in case or accents are duplicates.
    """
    return with_input_key(
        with_input_key(events.filter(IS_COMMAND))
        .groupBy(*dedup_key_columns(COMMAND_KEY, ignore_case))
        .agg(F.expr("min_by(coalesce(input_text, ''), seq) AS input_text"))
    )


def dedup_key_columns(key_columns: Sequence[str], ignore_case: bool) -> list[Column]:
    """Return the deduplication key columns, collating text columns if ``ignore_case`` is set."""
    return [
        (
            collate(name, IGNORE_CASE_COLLATION).alias(name)
            if ignore_case and name in _TEXT_KEY_COLUMNS
            else col(name)
        )
        for name in key_columns
    ]


def with_input_key(commands: DataFrame) -> DataFrame:
    """Add ``input_key``, the prefix of ``input_text`` used to deduplicate commands."""
    return commands.withColumn("input_key", F.expr(_INPUT_KEY))


def build_session_activity(events: DataFrame) -> DataFrame:
    """Build sessions with distinct attempt, success and command counts in a single log scan."""
    return (
        distinct_marks(events)
        .groupBy("session_id")
        .agg(*session_boundary_aggs(), *action_count_aggs())
        .select("session_id", *SESSION_FIELDS, "attempts", "successes", "commands")
    )


def build_hourly_attempts(events: DataFrame) -> DataFrame:
    """Count distinct login attempts by hour and session source IP in a single log scan.

    Sessions are pre-aggregated to one row per hour before the window that resolves their source IP.
    """
    attempt = f"if({IS_LOGIN}, struct(kind, event_time, {_USERNAME}, {_PASSWORD}), NULL) AS attempt"
    hour = bucket_start("event_time").alias("hour_start")
    return (
        events.filter(IS_ROUTED)
        .groupBy("session_id", hour, F.expr(attempt))
        .agg(F.expr("min(struct(seq, src_ip)) AS opening"))
        .groupBy("session_id", "hour_start")
        .agg(F.expr("min(opening) AS opening"), F.expr("count(attempt) AS attempts"))
        .withColumn(
            "src_ip", F.min("opening").over(Window.partitionBy("session_id"))["src_ip"]
        )
        .filter("attempts > 0")
        .groupBy("src_ip", "hour_start")
        .agg(F.expr("sum(attempts) AS attack_volume"))
    )


def project_session_events(events: DataFrame) -> DataFrame:
    """What each routed event says about its session.

    ``opening`` and ``closing`` hold the values that the event would open and close the session
    with. The columns of :data:`ACTION_KEY` are null unless it is a login attempt or a command.
    """
    is_action = f"{IS_LOGIN} OR {IS_COMMAND}"
    return events.filter(IS_ROUTED).selectExpr(
        "session_id",
        f"if({is_action}, kind, NULL) AS kind",
        f"if({is_action}, event_time, NULL) AS event_time",
        f"if({IS_LOGIN}, {_USERNAME}, NULL) AS username",
        f"if({IS_LOGIN}, {_PASSWORD}, NULL) AS password",
        f"if({IS_COMMAND}, {_INPUT_KEY}, NULL) AS input_key",
        *_SESSION_BOUNDARY_EXPRS,
    )


def distinct_marks(events: DataFrame) -> DataFrame:
    """Deduplicate :func:`project_session_events` to one row per attempt or command.

    Each session's remaining events are aggregated into a single row.
    """
    return (
        project_session_events(events)
        .groupBy("session_id", *ACTION_KEY)
        .agg(*session_boundary_aggs())
    )


def session_boundary_aggs() -> list[Column]:
    """Return aggregates for the first ``opening`` and the last ``closing`` in arrival order."""
    return [F.min("opening").alias("opening"), F.max("closing").alias("closing")]


def action_count_aggs() -> list[Column]:
    """Return aggregates that count attempts, successes and commands by ``kind``."""
    return [
        F.expr(f"count_if({IS_LOGIN}) AS attempts"),
        F.expr("count_if(kind = 'login_success') AS successes"),
        F.expr(f"count_if({IS_COMMAND}) AS commands"),
    ]
