"""Parse raw log lines into typed events.

Every operator takes a batch or streaming DataFrame with a ``line`` column and passes its other
columns, such as ``seq`` and ``file_name``, through.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)

from lurelake.functions.evaluation import with_column_no_pushdown
from lurelake.functions.times import parse_event_time

EVENT_PREFIX = "honeypot."

# Maps each event type handled by ingestion, without its prefix, to its kind.
ROUTES = {
    "session.connect": "connect",
    "login.failed": "login_failed",
    "login.success": "login_success",
    "command.input": "command",
    "session.closed": "closed",
}

LOGIN_KINDS = ("login_failed", "login_success")

# SQL predicates on an event's kind.
IS_VALID = "kind NOT IN ('malformed', 'invalid')"
IS_ROUTED = "kind NOT IN ('malformed', 'invalid', 'unrouted')"
IS_LOGIN = f"kind IN {LOGIN_KINDS}"
IS_COMMAND = "kind = 'command'"
IS_CLOSE = "kind = 'closed'"

# Maps the log's JSON keys to column names.
_FIELDS = {
    "eventid": "eventid",
    "session": "session_id",
    "src_ip": "src_ip",
    "timestamp": "raw_timestamp",
    "username": "username",
    "password": "password",
    "input": "input_text",
    "duration": "duration",
}

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Randomly generated so that it does not collide with any key or value in the log.
_SENTINEL = f"mark{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _SENTINEL,
}

# Matches strings the parser may have coerced from a number or a nested value containing numbers.
_MAYBE_COERCED_PATTERN = r"^(?:[\[{]|(?:0|-?\d++\.\d++(?:E-?\d++)?|\W*+Infinity\W?)\z)"

# Captures the JSON text before the next unquoted number, and then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse log lines into fields, dropping any line that is not exactly one JSON object."""
    return _parse_json_fields(lines).filter("is_object").drop("line", "is_object")


def classify_lines(lines: DataFrame, prefix: str = EVENT_PREFIX) -> DataFrame:
    """Parse every line into typed fields and classify it by ``kind``.

    ``kind`` is ``malformed`` if the line is not one JSON object, ``invalid`` if a required field
    is missing or the timestamp does not parse, one of :data:`ROUTES`, or else ``unrouted``.
    ``duration_seconds`` is a close event's duration in whole seconds, or 0 if the field is absent.
    """
    # Reparse only the rare close events without a usable duration, to tell missing from null.
    duration = expr(
        f"""CASE WHEN NOT {IS_CLOSE} THEN NULL
                 WHEN duration IS NOT NULL THEN try_cast(round(duration) AS int)
                 WHEN NOT array_contains(json_object_keys(line), 'duration') THEN 0 END"""
    )
    return (
        _with_kind(lines, prefix)
        .withColumn("duration_seconds", duration)
        .drop("line", "is_object", "eventid", "raw_timestamp", "duration")
    )


def valid_events(lines: DataFrame, prefix: str = EVENT_PREFIX) -> DataFrame:
    """The routed and unrouted events among ``lines``, repeats included."""
    return classify_lines(lines, prefix).filter(IS_VALID)


def events_of_kinds(
    lines: DataFrame, kinds: Collection[str], prefix: str = EVENT_PREFIX
) -> DataFrame:
    """Return valid events of the given routed ``kinds``, prefiltering lines before parsing.

    A matching line contains either the literal event type or a ``\\u`` escape, so the substring
    filter has no false negatives and is much cheaper than parsing (Palkar et al., 2018).
    """
    line = col("line")
    predicates = (line.contains(name) for name, kind in ROUTES.items() if kind in kinds)
    candidates = lines.filter(reduce(or_, predicates, line.contains("\\u")))
    return classify_lines(candidates, prefix).filter(col("kind").isin(*kinds))


def ingest_counts(lines: DataFrame, prefix: str = EVENT_PREFIX) -> DataFrame:
    """Return line counts by outcome and the time range of valid events for each file."""
    return (
        classify_lines(lines, prefix)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS lines"),
            expr(f"count_if({IS_ROUTED}) AS routed"),
            expr("count_if(kind = 'unrouted') AS unrouted"),
            expr("count_if(kind = 'invalid') AS invalid"),
            expr("count_if(kind = 'malformed') AS malformed"),
            expr(f"min(event_time) FILTER (WHERE {IS_VALID}) AS first_event"),
            expr(f"max(event_time) FILTER (WHERE {IS_VALID}) AS last_event"),
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ingestion, each with the first ``reason`` that applies."""
    null_checks = " ".join(
        f"WHEN ({_FIELDS[key]} <> '') IS NOT TRUE THEN 'no {key}'"
        for key in ("eventid", "session", "src_ip", "timestamp")
    )
    reason = f"CASE WHEN NOT is_object THEN 'not one object' {null_checks} ELSE 'bad timestamp' END"
    rejected = _with_kind(lines, EVENT_PREFIX).filter(f"NOT ({IS_VALID})")
    return rejected.selectExpr(*lines.columns, f"{reason} AS reason")


def _with_kind(lines: DataFrame, prefix: str) -> DataFrame:
    """Add the parsed JSON fields, ``event_time`` and ``kind``."""
    is_complete = (
        "eventid <> '' AND session_id <> '' AND src_ip <> '' AND event_time IS NOT NULL"
    )
    kind = when(expr("NOT is_object"), "malformed")
    kind = kind.when(expr(f"({is_complete}) IS NOT TRUE"), "invalid")
    event_type = col("eventid")
    for name, routed_kind in ROUTES.items():
        kind = kind.when(event_type == prefix + name, routed_kind)
    parsed = with_column_no_pushdown(
        _parse_json_fields(lines), "event_time", parse_event_time(col("raw_timestamp"))
    )
    return with_column_no_pushdown(parsed, "kind", kind.otherwise("unrouted"))


def _parse_json_fields(lines: DataFrame) -> DataFrame:
    """Add the ``is_object`` flag and the parsed JSON fields."""
    schema = ", ".join(f"`{key}` string" for key in [*_FIELDS, _SENTINEL])
    parsed = lines.withColumns(
        {
            "parsed": from_json("line", schema, _STRICT_JSON_OPTIONS),
            "is_whole": _has_no_trailing_content(),
        }
    )
    is_object = expr(f"parsed IS NOT NULL AND parsed.{_SENTINEL} IS NULL AND is_whole")
    string_keys = [key for key in _FIELDS if key != "duration"]
    sentinel_pattern = f'"?<{_SENTINEL}|{_SENTINEL}>"?'
    field_exprs = (
        f"coalesce(regexp_replace(logged.`{key}`, '{sentinel_pattern}', ''), parsed.`{key}`) AS {_FIELDS[key]}"
        for key in string_keys
    )
    duration = col("duration")
    return (
        with_column_no_pushdown(parsed, "is_object", is_object)
        .withColumn("logged", _parse_preserving_numbers(string_keys))
        .selectExpr(
            "* EXCEPT (parsed, logged, is_whole)", *field_exprs, "parsed.duration"
        )
        .withColumn(
            "duration", when(duration.rlike(_DECIMAL_PATTERN), duration.cast("double"))
        )
    )


def _parse_preserving_numbers(keys: Collection[str]) -> Column:
    """Reparse ``keys`` with numeric literals preserved as strings wrapped in sentinels.

    ``from_json`` converts numbers through a double, which would make the passwords 1.10 and 1.1
    equal. Only the rare lines that may have a number in one of ``keys`` are reparsed.
    """
    maybe_coerced = reduce(
        or_, (col("parsed")[key].rlike(_MAYBE_COERCED_PATTERN) for key in keys)
    )
    quoted = regexp_replace(
        "line", _NEXT_NUMBER_PATTERN, f'$1"<{_SENTINEL}$2{_SENTINEL}>"'
    )
    schema = f"array<struct<{', '.join(f'`{key}`: string' for key in keys)}>>"
    return when(col("is_object") & maybe_coerced, get(from_json(quoted, schema), 0))


def _has_no_trailing_content() -> Column:
    """Check that nothing follows a line's first JSON object, as ``from_json`` would ignore it.

    Lines with no closing brace before the last byte pass immediately. Other lines are reparsed as
    the first element of an array, and pass only if the appended sentinel is the second element.
    """
    is_flat = expr(
        "NOT contains(left(binary(line), octet_length(line) - 1), binary('}'))"
    )
    as_array = concat(lit("["), "line", lit(f',"{_SENTINEL}"]'))
    second_item = get(from_json(as_array, "array<string>", _STRICT_JSON_OPTIONS), 1)
    return is_flat | second_item.eqNullSafe(_SENTINEL)
