"""Queries for the API endpoints, dashboard panels and other reports on a store."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from lurelake.functions.times import Period
from lurelake.operators import activity, forecast_runs, sketches, threats
from lurelake.operators.numbering import with_row_numbers
from lurelake.plans import publishing
from lurelake.queries import STORE_NOW
from lurelake.sources.store import Store


def attackers_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first two pages of 50 attackers, ordered by descending risk score."""
    return threats.attackers_pages(
        Store(spark, folder).attackers, limit=50, offsets=[0, 50]
    )


def highest_risk_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time top ten attackers by risk score."""
    return threats.highest_risk_ips(Store(spark, folder).attackers)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, share and mean risk score of each cluster."""
    return threats.cluster_summary(Store(spark, folder).attackers)


def active_threats(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return attackers that started a session or ran a command in the last hour, riskiest first."""
    store = Store(spark, folder)
    tables = store.attackers, store.sessions, store.commands
    return threats.active_threats(*tables, now, marks=store.session_marks)


def overview_kpis(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Compute the dashboard's four overview KPIs."""
    store = Store(spark, folder)
    return threats.overview_kpis(
        store.attackers,
        store.sessions,
        store.commands,
        store.predictions,
        now,
        store.session_marks,
    )


def attacks_over_time(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Count sessions started per five-minute window in the last hour."""
    return activity.attacks_over_time(Store(spark, folder).sessions, Period.ending(now))


def top_risk_ips(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return the ten highest-risk attackers that started a session in the last hour."""
    store = Store(spark, folder)
    return threats.top_risk_ips(store.attackers, store.sessions, Period.ending(now))


def top_usernames(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return the top ten usernames by login attempts in the last hour."""
    return activity.top_usernames(
        Store(spark, folder).auth_attempts, Period.ending(now)
    )


def recent_successful_logins(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Count successful logins in the last five minutes."""
    return activity.recent_successful_logins(Store(spark, folder).auth_attempts, now)


def top_countries(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return the top ten countries by session count in the last hour."""
    store = Store(spark, folder)
    return threats.top_countries(store.attackers, store.sessions, Period.ending(now))


def latest_logins(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return the 20 most recent login attempts in the last hour."""
    store = Store(spark, folder)
    return activity.latest_logins(
        store.auth_attempts, store.sessions, store.attackers, Period.ending(now)
    )


def latest_commands(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return the 30 most recent commands in the last hour."""
    store = Store(spark, folder)
    return activity.latest_commands(
        store.commands, store.sessions, store.attackers, Period.ending(now)
    )


def risk_clusters(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Rank clusters by mean risk score, with their session counts for the last hour."""
    store = Store(spark, folder)
    return threats.risk_clusters(store.attackers, store.sessions, Period.ending(now))


def latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 24 hours of the latest forecast run."""
    return forecast_runs.latest_forecast(Store(spark, folder).predictions)


def latest_forecast_old_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest forecasts from a table with the legacy schema, which has no run columns."""
    return forecast_runs.latest_forecast(
        spark.read.parquet(f"{folder}/legacy_predictions.parquet")
    )


def next_hour_prediction(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return the latest run's prediction for the next hour."""
    return forecast_runs.next_hour_prediction(Store(spark, folder).predictions, now)


def future_predictions(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return up to 24 upcoming hourly predictions from the latest run."""
    return forecast_runs.future_predictions(Store(spark, folder).predictions, now)


def usernames_any_case(spark: SparkSession, folder: str) -> DataFrame:
    """Count all-time login attempts per username, ignoring case and accents."""
    return activity.count_usernames_ignore_case(Store(spark, folder).auth_attempts)


def approx_attacker_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct attackers per country for each day and its trailing week."""
    store = Store(spark, folder)
    return sketches.approx_attacker_counts(store.sessions, store.attackers)


def approx_top_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Return credential pairs used in at least 0.1% of all attempts, with approximate counts."""
    return sketches.approx_top_credentials(Store(spark, folder).auth_attempts)


def export_api_results(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Export the four endpoints and return one row per field of each exported JSON object."""
    store = Store(spark, folder).working_copy()
    export_paths = publishing.export_api_results(store, now, f"{store.root}/exports")
    endpoint_dfs = (
        spark.read.text(path, lineSep="\n").selectExpr(
            f"'{endpoint}' AS endpoint", "parse_json(value) AS object"
        )
        for endpoint, path in export_paths.items()
    )
    is_text = "schema_of_variant(value) = 'STRING'"
    return (
        reduce(DataFrame.unionByName, endpoint_dfs)
        .lateralJoin(spark.tvf.variant_explode(col("object").outer()))
        .filter("key <> 'row_no'")
        .selectExpr(
            "endpoint",
            "variant_get(object, '$.row_no', 'bigint') AS row_no",
            "key AS field",
            f"if({is_text}, string(value), NULL) AS text_value",
            f"if({is_text}, NULL, double(value)) AS number_value",
        )
    )


def refresh_dashboard(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Refresh the ten dashboard panels and return one row per cell of their published tables."""
    store = Store(spark, folder).working_copy()
    panels = publishing.refresh_dashboard(store, now, f"{store.root}/dashboard")
    return reduce(
        DataFrame.unionByName, (_unpivot_panel(name, df) for name, df in panels.items())
    )


def _unpivot_panel(panel_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a panel to one row per cell.

    If ``row_no`` is missing, rows are numbered in order of the first column.
    """

    def build_cell_expr(field: StructField) -> str:
        text_expr, number_expr = field.name, "NULL"
        if isinstance(field.dataType, NumericType):
            text_expr, number_expr = "NULL", field.name
        elif isinstance(field.dataType, TimestampNTZType):
            text_expr = (
                f"replace(substring_index(string({field.name}), '.', 1), ' ', 'T')"
            )
        return f"""struct('{field.name}' AS field, string({text_expr}) AS text_value,
                          double({number_expr}) AS number_value)"""

    cells_sql = ", ".join(
        build_cell_expr(field) for field in df.schema if field.name != "row_no"
    )
    numbered_df = df if "row_no" in df.columns else with_row_numbers(df, df.columns[:1])
    return numbered_df.selectExpr(
        f"'{panel_name}' AS panel", "row_no", f"inline(array({cells_sql}))"
    )
