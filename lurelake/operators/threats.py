"""Attacker reports: rankings, clusters, countries and active threats.

Every sort order ends with a unique tiebreaker column, so that limits are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from lurelake.functions.numbers import require_between, rounded_ratio
from lurelake.functions.times import Period
from lurelake.operators.forecast_runs import latest_forecast
from lurelake.operators.joins import build_prefilter, fill_null_country
from lurelake.operators.numbering import with_row_numbers, top_n
from lurelake.operators.views import session_counts
from lurelake.schemas import NOT_CLUSTERED, UNKNOWN

MAX_PAGE_SIZE = 1000
ACTIVE_MINUTES = 60
MAX_WINDOW_MINUTES = 1440

# Pages that end beyond this row use a distributed sort instead of a top-k.
DEEP_PAGE = 10_000

# Minimum mean risk score for a cluster to be rated High or Medium.
HIGH_RISK = 50
MEDIUM_RISK = 20


def attackers_page(attackers: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """Return one page of attackers by descending risk. ``row_no`` continues across pages."""
    return attackers_pages(attackers, limit, [offset])


def attackers_pages(
    attackers: DataFrame, limit: int, offsets: Sequence[int]
) -> DataFrame:
    """Return the pages at the given ``offsets``, ranking the attackers only once."""
    require_between("limit", limit, 1, MAX_PAGE_SIZE)
    require_between("offset", min(offsets), 0)
    last_row = max(offsets) + limit
    if last_row <= DEEP_PAGE:
        ranked = top_n(attackers, _risk_sort_order(), last_row)
    else:
        ranked = with_row_numbers(attackers.drop("isp"), _risk_sort_order()).filter(
            f"row_no <= {last_row}"
        )
    pages = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return ranked.selectExpr(
        "row_no",
        f"explode(filter({pages}, start -> row_no - start BETWEEN 1 AND {limit})) AS page_offset",
        "ip_id",
        "src_ip AS ip_address",
        "first_seen",
        "last_seen",
        "country",
        "cluster_group",
        "risk_score",
    )


def highest_risk_ips(attackers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-risk attackers of all time, active or not."""
    ranked = top_n(attackers, _risk_sort_order(), limit)
    return ranked.selectExpr(
        "row_no", "src_ip AS ip_address", "risk_score", "cluster_group"
    )


def top_risk_ips(
    attackers: DataFrame, sessions: DataFrame, period: Period, limit: int = 10
) -> DataFrame:
    """Return the highest-risk attackers that started a session in the period."""
    active = _join_session_counts(
        period, fill_null_country(attackers), sessions
    ).selectExpr(
        "src_ip",
        "risk_score AS ml_risk_score",
        "sessions AS attack_count",
        "cluster_group",
        "country",
    )
    return top_n(active, [desc("ml_risk_score"), desc("attack_count"), "src_ip"], limit)


def top_countries(
    attackers: DataFrame, sessions: DataFrame, period: Period, limit: int = 10
) -> DataFrame:
    """Return the countries with the most sessions in the period."""
    totals = country_totals(_join_session_counts(period, attackers, sessions))
    return top_n(
        totals, [desc("attack_sessions"), desc("attacker_ips"), "country"], limit
    )


def country_totals(active_attackers: DataFrame, *keys: str) -> DataFrame:
    """Aggregate attackers, sessions and session-weighted mean risk per ``keys`` and country.

    ``active_attackers`` has one row per ``keys`` and attacker, with its ``sessions`` count.
    """
    scored_sessions = "sum(sessions) FILTER (WHERE risk_score IS NOT NULL)"
    return (
        fill_null_country(active_attackers)
        .groupBy(*keys, "country")
        .agg(
            expr("count(*) AS attacker_ips"),
            expr("sum(sessions) AS attack_sessions"),
            rounded_ratio("sum(risk_score * sessions)", scored_sessions, 5, 2).alias(
                "avg_risk"
            ),
        )
    )


def cluster_summary(attackers: DataFrame) -> DataFrame:
    """Return each cluster's size, mean risk and share. Unclustered attackers form one group."""
    clusters = (
        attackers.filter("cluster_group IS NOT NULL")
        .groupBy("cluster_group")
        .agg(
            expr("count(*) AS attacker_count"),
            expr("try_divide(double(sum(risk_score)), count(risk_score)) AS avg_risk"),
        )
    )
    numbered = with_row_numbers(clusters, ["cluster_group"])
    share = col("attacker_count") / numbered.selectExpr("sum(attacker_count)").scalar()
    return numbered.select(
        "cluster_group",
        "row_no",
        "attacker_count",
        "avg_risk",
        share.alias("attacker_share"),
    )


def risk_clusters(
    attackers: DataFrame, sessions: DataFrame, period: Period, limit: int = 10
) -> DataFrame:
    """Rank clusters by the mean risk of all their attackers, with session counts for the period."""
    clustered = attackers.filter("cluster_group IS NOT NULL")
    members = _join_session_counts(period, clustered, sessions, "left")
    clusters = members.groupBy("cluster_group").agg(
        expr("count(*) AS attacker_ips"),
        expr("coalesce(sum(sessions), 0) AS sessions"),
        rounded_ratio("sum(risk_score)", "count(risk_score)", 5, 2).alias("avg_risk"),
        expr("max(risk_score) AS max_risk"),
        expr(f"""CASE WHEN cluster_group = {NOT_CLUSTERED} THEN 'Unprocessed'
                     WHEN sum(risk_score) >= {HIGH_RISK} * count(risk_score) THEN 'High'
                     WHEN sum(risk_score) >= {MEDIUM_RISK} * count(risk_score) THEN 'Medium'
                     WHEN sum(risk_score) > 0 THEN 'Low'
                     ELSE 'Unprocessed' END AS risk_level"""),
    )
    order_by = [desc("avg_risk"), desc("attacker_ips"), "cluster_group"]
    return top_n(clusters, order_by, limit).selectExpr(
        "row_no",
        f"""if(cluster_group = {NOT_CLUSTERED}, 'New / not clustered',
               concat('Cluster ', cluster_group)) AS cluster""",
        "risk_level",
        "attacker_ips",
        "sessions",
        "avg_risk",
        "max_risk",
    )


def active_threats(
    attackers: DataFrame,
    sessions: DataFrame,
    commands: DataFrame,
    now: datetime,
    minutes: int = ACTIVE_MINUTES,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Return attackers that started a session or ran a command in the last ``minutes``.

    Rows are ranked by descending risk. Login attempts alone do not make a session active. If the
    store's session ``marks`` are given, only those in the window are read, and ``sessions`` and
    ``commands`` are not scanned.
    """
    require_between("minutes", minutes, 1, MAX_WINDOW_MINUTES)
    active = _active_attackers(
        attackers, sessions, commands, Period.since(now, minutes), marks
    )
    ranked = with_row_numbers(active, _risk_sort_order())
    return ranked.selectExpr("src_ip AS ip_address", "* EXCEPT (ip_id, src_ip)")


def overview_kpis(
    attackers: DataFrame,
    sessions: DataFrame,
    commands: DataFrame,
    predictions: DataFrame,
    now: datetime,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Return the active threat count, top-100 mean risk, cluster count and first-hour forecast."""
    top_scores = attackers.select("risk_score").orderBy(desc("risk_score")).limit(100)
    # Older commands can change an active attacker's last command time, but not who is active.
    window = Period.since(now, ACTIVE_MINUTES)
    recent_commands = window.restrict(commands, "event_time")
    active = _active_attackers(attackers, sessions, recent_commands, window, marks)
    kpis = {
        "active_threats": (active, "count(*)"),
        "average_risk": (
            top_scores,
            "CAST(bround(coalesce(try_divide(sum(risk_score), count(risk_score)), 0), 1)"
            " AS decimal(5,1))",
        ),
        "risk_clusters": (attackers, "count(DISTINCT cluster_group)"),
        "next_hour_prediction": (
            latest_forecast(predictions),
            "coalesce(min_by(predicted_volume, struct(target_time, prediction_id)), 0)",
        ),
    }
    return attackers.sparkSession.range(1, numPartitions=1).select(
        *(df.selectExpr(sql).scalar().alias(name) for name, (df, sql) in kpis.items())
    )


def attack_map(
    locations: DataFrame, attackers: DataFrame, sessions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Count attackers, sessions and successful logins per city, with mean attacker coordinates."""
    successes = (
        attempts.filter("is_success")
        .groupBy("session_id")
        .agg(expr("count(*) AS logins"))
    )
    activity = (
        sessions.join(successes, "session_id", "left")
        .groupBy("ip_id")
        .agg(expr("count(*) AS sessions"), expr("sum(logins) AS logins"))
    )
    by_ip = (
        activity.join(attackers.select("ip_id", "src_ip"), "ip_id")
        .groupBy("src_ip")
        .agg(
            expr("count(*) AS attackers"),
            expr("sum(sessions) AS sessions"),
            expr("sum(logins) AS logins"),
        )
    )

    def mean_coordinate(axis: str) -> Column:
        geo_filter = "FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"
        return rounded_ratio(
            f"sum({axis} * attackers) {geo_filter}",
            f"sum(attackers) {geo_filter}",
            10,
            6,
        )

    return (
        by_ip.join(locations.fillna(UNKNOWN, ["country", "city"]), "src_ip")
        .groupBy("country", "city")
        .agg(
            expr("sum(attackers) AS attacker_ips"),
            expr("sum(sessions) AS attack_count"),
            expr("coalesce(sum(logins), 0) AS successful_logins"),
            *(mean_coordinate(axis).alias(axis) for axis in ("latitude", "longitude")),
        )
    )


def _risk_sort_order() -> list[Column | str]:
    return [desc("risk_score"), "src_ip", "ip_id"]


def _join_session_counts(
    period: Period, attackers: DataFrame, sessions: DataFrame, how: str = "inner"
) -> DataFrame:
    return attackers.join(
        session_counts(period.restrict(sessions, "start_time")), "ip_id", how
    )


def _lookup_session_marks(
    sessions: DataFrame, commands: DataFrame, window: Period
) -> DataFrame:
    """Look up the ``ip_id``, start time and command times of the sessions active in the window.

    An old session can run a new command, but older days are searched only for sessions not found
    in the last day. A new session can have older commands, which are looked up by session id.
    """
    last_day = Period(window.start - timedelta(days=1))
    recent = last_day.restrict(sessions, "start_time")
    new_sessions = window.restrict(sessions, "start_time")
    events = window.restrict(commands, "event_time").filter("session_id IS NOT NULL")
    unmatched_ids = (
        events.select("session_id").distinct().join(recent, "session_id", "left_anti")
    )
    candidate_sessions = recent.unionByName(build_prefilter(unmatched_ids)(sessions))
    events = events.unionByName(
        build_prefilter(new_sessions.select("session_id"))(commands)
    )
    return candidate_sessions.select("session_id", "ip_id", "start_time").unionByName(
        events.selectExpr("session_id", "event_time AS last_command"),
        allowMissingColumns=True,
    )


def _active_attackers(
    attackers: DataFrame,
    sessions: DataFrame,
    commands: DataFrame,
    window: Period,
    marks: DataFrame | None,
) -> DataFrame:
    if marks is None:
        marks = _lookup_session_marks(sessions, commands, window)
    else:
        marks = window.restrict(marks, "active_at")
    activity = (
        marks.groupBy("session_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("ip_id", "start_time", "last_command")
            )
        )
        .filter(window.contains("start_time") | window.contains("last_command"))
        .groupBy("ip_id")
        .agg(
            expr("max(start_time) AS last_session_time"),
            expr("max(last_command) AS last_command_time"),
        )
    )
    attacker_details = attackers.select(
        "ip_id", "src_ip", "country", "risk_score", "cluster_group"
    )
    return attacker_details.join(activity, "ip_id")
