"""Timestamp expressions.

All timestamps are TIMESTAMP_NTZ in UTC. Unlike ``date_trunc`` and ``timestampdiff``, these helpers
never use the session time zone, so daylight-saving gaps cannot shift a timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    replace,
    substring_index,
    when,
    window,
)

_LOG_TIME_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\z"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(timezone.utc)).replace(microsecond=0)


def time_literal(dt: datetime) -> Column:
    return expr(_time_sql(dt))


def hour_literal(dt: datetime) -> Column:
    """Return a timestamp literal for ``dt`` truncated to the hour."""
    return time_literal(to_naive_utc(dt).replace(minute=0, second=0, microsecond=0))


def parse_event_time(text: Column) -> Column:
    """Parse a log timestamp at second precision, returning null if it is invalid.

    Any ``Z`` and everything after the first ``.`` are ignored.
    """
    truncated = replace(substring_index(text, ".", 1), lit("Z"))
    return when(truncated.rlike(_LOG_TIME_PATTERN), truncated.try_cast("timestamp_ntz"))


def bucket_start(timestamp: Column | str, duration: str = "1 hour") -> Column:
    """Return the tumbling window start for ``timestamp``. Rows where it is null are dropped."""
    return window(timestamp, duration)["start"]


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL '1' HOUR"))


def add_hours(timestamp: Column, hours: Column) -> Column:
    return timestamp + expr("INTERVAL '1' HOUR") * hours


def day_column(time_column: str) -> str:
    """Return the name of the day partition column for ``time_column``."""
    return f"{time_column}_day"


def minute_column(time_column: str) -> str:
    """Return the name of the epoch-minute column for ``time_column``."""
    return f"{time_column}_minute"


def time_pruning_columns(
    time_column: str, time_expr: str | None = None
) -> dict[str, str]:
    """Map each pruning column stored with ``time_column`` to SQL deriving it from ``time_expr``.

    Spark cannot skip Parquet row groups using a TIMESTAMP_NTZ filter. The day column enables
    partition pruning, and the epoch-minute column enables row group skipping within a day.
    """
    time_expr = time_expr or time_column
    since_epoch = f"({time_expr} - TIMESTAMP_NTZ '1970-01-01')"
    return {
        minute_column(time_column): f"{since_epoch} div INTERVAL '1' MINUTE",
        day_column(time_column): f"CAST({time_expr} AS date)",
    }


def distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Return the sorted distinct dates in ``df``. One value per day is small enough to collect."""
    days = df.selectExpr(f"collect_set(CAST({time_column} AS date))").first()[0]
    return sorted(days)


def filter_day_partitions(
    df: DataFrame, time_column: str, days: Iterable[date]
) -> DataFrame:
    """Read only the given day partitions of a stored table."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return df.filter(
        f"{day_column(time_column)} IN ({date_literals})" if date_literals else "false"
    )


@dataclass(frozen=True)
class Period:
    """An inclusive time range, with no upper bound if ``end`` is None."""

    start: datetime
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.end is not None and to_naive_utc(self.end) < to_naive_utc(self.start):
            raise ValueError(
                f"The period ends ({self.end}) before it starts ({self.start})."
            )

    @classmethod
    def ending(cls, now: datetime, minutes: int = 60) -> Period:
        """Return the period covering the last ``minutes``, up to and including ``now``."""
        return cls(now - timedelta(minutes=minutes), now)

    @classmethod
    def since(cls, now: datetime, minutes: int) -> Period:
        """Return a period from ``minutes`` before ``now``, open-ended for sensor clock skew."""
        return cls(now - timedelta(minutes=minutes))

    def contains(self, time_column: str) -> Column:
        timestamp = col(time_column)
        start_filter = timestamp >= time_literal(self.start)
        return (
            start_filter
            if self.end is None
            else start_filter & (timestamp <= time_literal(self.end))
        )

    def restrict(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter ``df`` to this period, pruning partitions and row groups for stored tables."""
        df = df.filter(self.contains(time_column))
        lower_bounds = time_pruning_columns(time_column, _time_sql(self.start))
        upper_bounds = time_pruning_columns(
            time_column, _time_sql(self.end or datetime.max)
        )
        for name in sorted(lower_bounds.keys() & df.columns):
            df = df.filter(
                f"{name} >= {lower_bounds[name]} AND {name} <= {upper_bounds[name]}"
            )
        return df


def _time_sql(dt: datetime) -> str:
    return f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'"
