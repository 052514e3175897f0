"""Compute six behavioural features per attacker and derive a risk score from them.

By default, each session is weighted by its attempt count times its command count, so interactive
sessions dominate the profile. Weights are computed without join fan-out: events are pre-aggregated
per session, so every join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Sessions starting between hour 0 and this hour, inclusive, count as night sessions.
LAST_NIGHT_HOUR = 6

# Weight of each component in the risk score.
RISK_WEIGHTS = {"session_score": 0.4, "command_score": 0.3, "success_rate": 0.3}

# Per-session contributions to an attacker's sums. Attempts are weighted by command count and
# commands by attempt count. The products can overflow 64 bits for very large sessions, so totals
# are summed as decimals. Sums used only in ratios are doubles, which are much cheaper.
TOTAL_SUMS = {
    "command_sum": "CAST(commands AS decimal(18,0)) * per_attempt",
    "duration_sum": "CAST(coalesce(duration_seconds, 0) AS decimal) * per_attempt * per_command",
}
RATIO_SUMS = {
    "success_sum": "double(successes) * per_command",
    "attempt_sum": "double(attempts) * per_command",
    "weight": "double(per_attempt) * per_command",
    "night_weight": "if(at_night, double(per_attempt) * per_command, 0)",
}
FEATURE_SUMS = {**TOTAL_SUMS, **RATIO_SUMS}


def session_activity(
    sessions: DataFrame, attempts: DataFrame, commands: DataFrame
) -> DataFrame:
    """Add ``attempts``, ``successes`` and ``commands`` counts to each session."""
    login_counts = attempts.groupBy("session_id").agg(
        F.expr("count(*) AS attempts"), F.expr("count_if(is_success) AS successes")
    )
    command_counts = commands.groupBy("session_id").agg(F.expr("count(*) AS commands"))
    return (
        sessions.join(login_counts, "session_id", "left")
        .join(command_counts, "session_id", "left")
        .fillna(0, ["attempts", "successes", "commands"])
    )


def attacker_features(
    attackers: DataFrame,
    sessions: DataFrame,
    attempts: DataFrame,
    commands: DataFrame,
    weighted: bool = True,
) -> DataFrame:
    """Compute features for each attacker with a session. Disable ``weighted`` for raw totals."""
    features = features_by(
        session_activity(sessions, attempts, commands), "ip_id", weighted
    )
    return attackers.select("ip_id", "src_ip").join(features, "ip_id")


def features_by(
    activity: DataFrame, group_key: str, weighted: bool = True
) -> DataFrame:
    """Compute features from the sessions in ``activity``, grouped by ``group_key``."""
    sums = sum_contributions(
        session_contributions(activity, group_key, weighted), group_key
    )
    return sums.select(group_key, *features_from_sums())


def session_contributions(
    activity: DataFrame, group_key: str, weighted: bool = True
) -> DataFrame:
    """Compute each session's contribution to the feature sums for its ``group_key``."""
    factors = {
        "per_attempt": F.expr("greatest(attempts, 1)" if weighted else "1L"),
        "per_command": F.expr("greatest(commands, 1)" if weighted else "1L"),
        "at_night": F.expr(f"hour(start_time) <= {LAST_NIGHT_HOUR}"),
    }
    return activity.withColumns(factors).selectExpr(
        group_key,
        "1L AS total_sessions",
        *(f"{expr} AS {name}" for name, expr in FEATURE_SUMS.items()),
        "start_time AS first_start",
        "start_time AS last_start",
    )


def negate_contributions(df: DataFrame) -> DataFrame:
    """Negate contributions so that they cancel the originals when summed."""
    return df.withColumns(
        {name: -col(name) for name in ("total_sessions", *FEATURE_SUMS)}
    )


def sum_contributions(df: DataFrame, group_key: str) -> DataFrame:
    """Aggregate contributions, or previously computed sums, into one row per ``group_key``."""
    return df.groupBy(group_key).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("total_sessions", *FEATURE_SUMS)
        ),
        F.expr("min(first_start) AS first_start"),
        F.expr("max(last_start) AS last_start"),
    )


def features_from_sums() -> list[Column]:
    """Return the six feature expressions over the output of :func:`sum_contributions`.

    The duration and command totals remain exact decimals.
    """
    hours = "((last_start - first_start) div INTERVAL '1' HOUR + 1)"
    # Sessions per hour, rounded half up to four decimal places using integer division.
    frequency = f"((20000 * total_sessions + {hours}) div (2 * {hours})) / 10000"
    features = [
        "total_sessions",
        "coalesce(try_divide(double(success_sum), double(attempt_sum)), 0) AS success_rate",
        "CAST(duration_sum AS decimal(38,0)) AS total_duration",
        "CAST(command_sum AS decimal(38,0)) AS total_commands",
        f"coalesce({frequency}, 0) AS attack_frequency",
        "double(night_weight) / double(weight) AS night_activity_ratio",
    ]
    return [F.expr(feature) for feature in features]


def with_bigint_totals(features: DataFrame, *columns: str) -> DataFrame:
    """Cast decimal ``columns`` to bigint, raising an error on overflow regardless of ANSI mode."""
    checked_cast = (
        "coalesce(try_cast({0} AS bigint), raise_error('{0} does not fit in a bigint'))"
    )
    return features.withColumns(
        {name: F.expr(checked_cast.format(name)) for name in columns}
    )


def with_risk_scores(features: DataFrame) -> DataFrame:
    """Add a ``risk_score`` from 0 to 100, with its ``session_score`` and ``command_score``.

    Counts are log-transformed and min-max scaled across attackers, so scores are relative.
    Scans ``features`` twice.
    """
    count_columns = {
        "session_score": "total_sessions",
        "command_score": "total_commands",
    }
    min_max_aggs = ", ".join(
        f"struct(min(log1p({column})) AS low, max(log1p({column})) AS high) AS {column}"
        for column in count_columns.values()
    )
    score_exprs = (
        f"""coalesce(try_divide(log1p({column}) - _range.{column}.low,
                                _range.{column}.high - _range.{column}.low), 0) AS {name}"""
        for name, column in count_columns.items()
    )
    weighted_sum = " + ".join(
        f"{name} * {weight}D" for name, weight in RISK_WEIGHTS.items()
    )
    score = f"(({weighted_sum}) * 100)"
    return (
        features.withColumn(
            "_range", features.selectExpr(f"struct({min_max_aggs})").scalar()
        )
        .selectExpr("* EXCEPT (_range)", *score_exprs)
        .withColumn(
            "risk_score", F.expr(f"CAST(rint({score} * 100) / 100 AS decimal(5,2))")
        )
    )
