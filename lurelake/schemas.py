"""Schemas for the store's tables and job inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lurelake.functions.times import time_pruning_columns

UNKNOWN = "Unknown"
NOT_CLUSTERED = -1

FEATURES = (
    "total_sessions",
    "success_rate",
    "total_duration",
    "total_commands",
    "attack_frequency",
    "night_activity_ratio",
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key columns.

    A table with a ``time_column`` is partitioned by that column's date and sorted by the column.
    A row's ``time_column`` value must not change once it is written.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    time_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def derived_columns(self) -> dict[str, str]:
        """The stored table's derived column names, mapped to their SQL expressions."""
        return time_pruning_columns(self.time_column) if self.time_column else {}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns from ``df``, filling missing columns with null."""
        existing_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def with_derived(self, df: DataFrame) -> DataFrame:
        derived_exprs = [
            f"{expr} AS {name}" for name, expr in self.derived_columns.items()
        ]
        return df.selectExpr("*", *derived_exprs) if derived_exprs else df

    def changes(self, name: str, *value_columns: str) -> TableSpec:
        """Return the spec of a table that records updates to this table's ``value_columns``."""
        return TableSpec(
            name,
            {column: self.columns[column] for column in self.key + value_columns},
            self.key,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0)).limit(0)


class Snapshot(NamedTuple):
    """A point-in-time view of the six tables. Later writes to the store are not visible."""

    attackers: DataFrame
    sessions: DataFrame
    auth_attempts: DataFrame
    commands: DataFrame
    attacker_geolocation: DataFrame
    predictions: DataFrame


ATTACKERS = TableSpec(
    "attackers",
    {
        "ip_id": "bigint",
        "src_ip": "string",
        "country": "string",
        "isp": "string",
        "cluster_group": "bigint",
        "risk_score": "decimal(5,2)",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    },
    key=("ip_id",),
)

SESSIONS = TableSpec(
    "sessions",
    {
        "session_id": "string",
        "ip_id": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "duration_seconds": "int",
    },
    key=("session_id",),
    time_column="start_time",
)

AUTH_ATTEMPTS = TableSpec(
    "auth_attempts",
    {
        "attempt_id": "bigint",
        "session_id": "string",
        "event_time": "timestamp_ntz",
        "username": "string",
        "password": "string",
        "is_success": "boolean",
    },
    key=("attempt_id",),
    time_column="event_time",
)

COMMANDS = TableSpec(
    "commands",
    {
        "cmd_id": "bigint",
        "session_id": "string",
        "event_time": "timestamp_ntz",
        "input_text": "string",
    },
    key=("cmd_id",),
    time_column="event_time",
)

ATTACKER_GEOLOCATION = TableSpec(
    "attacker_geolocation",
    {
        "src_ip": "string",
        "country": "string",
        "country_code": "string",
        "city": "string",
        "latitude": "decimal(10,6)",
        "longitude": "decimal(10,6)",
        "isp": "string",
        "organization": "string",
        "asn": "string",
        "updated_at": "timestamp_ntz",
    },
    key=("src_ip",),
)

PREDICTIONS = TableSpec(
    "predictions",
    {
        "prediction_id": "bigint",
        "forecast_run_id": "string",
        "horizon_hours": "int",
        "hour_target": "timestamp_ntz",
        "predicted_volume": "bigint",
        "model_name": "string",
        "confidence_lower": "bigint",
        "confidence_upper": "bigint",
        "risk_level": "string",
        "note": "string",
        "created_at": "timestamp_ntz",
    },
    key=("prediction_id",),
)

STORE_TABLES = (
    ATTACKERS,
    SESSIONS,
    AUTH_ATTEMPTS,
    COMMANDS,
    ATTACKER_GEOLOCATION,
    PREDICTIONS,
)

ATTACKER_SEEN_UPDATES = ATTACKERS.changes(
    "attacker_sightings", "first_seen", "last_seen"
)
ATTACKER_GEO_UPDATES = ATTACKERS.changes("attacker_places", "country", "isp")
ATTACKER_SCORE_UPDATES = ATTACKERS.changes(
    "attacker_scores", "cluster_group", "risk_score"
)
SESSION_CLOSE_UPDATES = SESSIONS.changes(
    "session_closes", "end_time", "duration_seconds"
)

# A session's attacker ID, start time and latest command time so far. Partitioned by the date of
# active_at, the later of the two timestamps.
SESSION_MARKS = TableSpec(
    "session_marks",
    {
        "session_id": "string",
        "ip_id": "bigint",
        "start_time": "timestamp_ntz",
        "last_command": "timestamp_ntz",
        "active_at": "timestamp_ntz",
    },
    time_column="active_at",
)

LOG_LINES = TableSpec(
    "log_lines", {"seq": "bigint", "file_name": "string", "line": "string"}
)

IP_RANGES = TableSpec("ip_ranges", {"network": "string", "country": "string"})

GEO_RESPONSES = TableSpec(
    "geo_responses",
    {
        "response_id": "bigint",
        "query_ip": "string",
        "status": "string",
        "message": "string",
        "country": "string",
        "country_code": "string",
        "city": "string",
        "lat": "double",
        "lon": "double",
        "isp": "string",
        "org": "string",
        "as_name": "string",
    },
)

CLUSTER_MODEL = TableSpec(
    "cluster_model",
    {
        "cluster_group": "bigint",
        **{
            f"{prefix}_{feature}": "double"
            for prefix in ("mean", "scale", "center")
            for feature in FEATURES
        },
    },
    key=("cluster_group",),
)
