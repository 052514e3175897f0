"""Queries on hourly attack volume and its forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lurelake.operators import baseline, entities, forecast_runs, geo, neural, series
from lurelake.operators.events import valid_events
from lurelake.plans import forecasting
from lurelake.queries import LOG_NOW, STORE_NOW
from lurelake.schemas import IP_RANGES
from lurelake.session import materialize
from lurelake.sources.logs import read_log_table
from lurelake.sources.store import Store
from lurelake.sources.tables import read_plain

BASELINE_RUN_ID = "00000000-0000-4000-8000-000000000001"

# Expected volumes below this threshold come from a level that has decayed to near zero, and are
# reported as 0.
_VOLUME_EPSILON = 1e-9

_COUNTRY_KEYS = ["country"]


def hourly_volume(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return hourly login attempt counts, with missing hours filled in."""
    return series.fill_missing_hours(_load_hourly_counts(spark, folder), now)


def hourly_volume_by_country(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Return hourly login attempt counts per country, with missing hours filled in."""
    return series.fill_missing_hours(
        _load_hourly_counts_by_country(spark, folder), now, _COUNTRY_KEYS
    )


def series_statistics(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Compute the level, trend, smoothed level and error scale of each country's time series."""
    statistics = baseline.series_statistics(
        _load_hourly_counts_by_country(spark, folder), now, _COUNTRY_KEYS
    )
    return statistics.select("country", *baseline.STATISTICS)


def hourly_seasonality(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Compute mean login attempts by country and hour of day."""
    return series.hourly_seasonality(
        _load_hourly_counts_by_country(spark, folder), now, _COUNTRY_KEYS
    )


def training_windows(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Build scaled LSTM training windows: 24 hours of history, with the next hour as the label."""
    windows = series.training_windows(hourly_volume(spark, folder, now))
    return windows.select("hour_start", "history", "label")


def baseline_forecast(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Forecast total login attempts for the next 24 hours with the baseline model."""
    return baseline.baseline_forecast(_load_hourly_counts(spark, folder), now)


def baseline_forecast_by_attacker(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Forecast each attacker's hourly login attempts for the next 24 hours, without rounding."""
    store = Store(spark, folder)
    hourly_counts = series.hourly_counts_by_attacker(
        store.auth_attempts, store.sessions
    )
    statistics = baseline.series_statistics(hourly_counts, now, ["ip_id"])
    matched_statistics = statistics.join(store.attackers, "ip_id", "left_semi")
    return baseline.expected_volumes(matched_statistics).selectExpr(
        "ip_id",
        "horizon_hours",
        "hour_target",
        f"if(expected_volume < {_VOLUME_EPSILON}, 0, expected_volume) AS expected_volume",
    )


def baseline_backtest(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Backtest the baseline against actuals, using every past hour as a forecast origin."""
    return baseline.baseline_backtest(materialize(hourly_volume(spark, folder, now)))


def surges_by_country(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Find the hours in which a country's login attempts exceeded the forecast's upper bound."""
    return baseline.surges(
        materialize(hourly_volume_by_country(spark, folder, now)), _COUNTRY_KEYS
    )


def save_forecast_run(
    spark: SparkSession,
    folder: str,
    now: datetime = STORE_NOW,
    run_id: str = BASELINE_RUN_ID,
) -> DataFrame:
    """Append a baseline forecast as a new run and return the predictions table."""
    store = Store(spark, folder).working_copy()
    forecasting.save_baseline_forecast(store, now, run_id)
    return store.predictions


def forecast_attacks(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Run the forecast job and return the new 24-hour forecast from the LSTM or its fallback."""
    return forecasting.forecast_attacks(Store(spark, folder).working_copy(), now).drop(
        "hours"
    )


def forecast_by_country(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Forecast each country's next 24 hours with a per-country LSTM or the fallback model."""
    return neural.auto_forecast(
        _load_hourly_counts_by_country(spark, folder), now, _COUNTRY_KEYS
    ).drop("note")


def compare_forecast_models(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Compare one-hour-ahead LSTM and baseline forecasts on a three-day holdout set."""
    return neural.compare_models(_load_hourly_counts(spark, folder), now)


def forecast_accuracy(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Evaluate stored forecasts against actual attempt counts, by model and horizon."""
    predictions = Store(spark, folder).predictions
    return forecast_runs.forecast_accuracy(
        predictions, _load_hourly_counts(spark, folder), now
    )


def log_to_country_forecast(
    spark: SparkSession, folder: str, now: datetime = LOG_NOW
) -> DataFrame:
    """Compute each country's baseline forecast directly from the raw log."""
    events = valid_events(read_log_table(spark, folder))
    hourly_by_ip = materialize(entities.build_hourly_attempts(events))
    source_ips = hourly_by_ip.select("src_ip").distinct()
    ip_countries = geo.lookup_country(source_ips, read_plain(spark, folder, IP_RANGES))
    hourly_by_country = series.roll_up(
        hourly_by_ip.join(ip_countries, "src_ip"), _COUNTRY_KEYS
    )
    return baseline.baseline_forecast(hourly_by_country, now, _COUNTRY_KEYS)


def _load_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return series.hourly_counts(Store(spark, folder).auth_attempts)


def _load_hourly_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    store = Store(spark, folder)
    return series.hourly_counts_by_country(
        store.auth_attempts, store.sessions, store.attackers
    )
