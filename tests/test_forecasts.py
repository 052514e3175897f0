from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from lurelake.functions.lstm import LstmNetwork
from lurelake.operators import neural, series
from lurelake.operators.neural import ForecastSettings
from lurelake.queries import forecasts
from lurelake.queries.statements import statement
from lurelake.schemas import TableSpec
from lurelake.session import create_local_df
from tests.comparison import run_sql
from tests.samples import time_at, collect_multiset, write_table

START = datetime(2025, 3, 29)
KEYS = ["name"]
FAST_SETTINGS = ForecastSettings(window=6, epochs=2, horizon=5)


def hour_at(index):
    return START + timedelta(hours=index)


def make_hourly_df(spark, volumes_by_name, end_hour=None):
    """Build sparse hourly counts. Each series starts at START, or ends at ``end_hour`` if given."""
    rows = []
    for name, volumes in volumes_by_name.items():
        start_hour = 0 if end_hour is None else end_hour + 1 - len(volumes)
        rows += [
            (name, hour_at(i), int(count))
            for i, count in enumerate(volumes, start_hour)
            if count
        ]
    return create_local_df(
        spark, rows, "name string, hour_start timestamp_ntz, attack_volume bigint"
    )


def daily_wave(hours):
    return np.rint(100 + 80 * np.sin(np.arange(hours) * np.pi / 12))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    sequences = rng.random((5, 7))
    labels = rng.random(5)
    network = LstmNetwork(seed=1, dtype=np.float64)

    def perturbed_loss(parameter, delta):
        parameter += delta
        loss = np.square(network.predict(sequences) - labels).mean()
        parameter -= delta
        return loss

    for parameter, gradient in zip(
        network.parameters, network.gradients(sequences, labels, 0)
    ):
        for _ in range(5):
            step = 1e-6 * rng.standard_normal(parameter.shape)
            central_difference = (
                perturbed_loss(parameter, step) - perturbed_loss(parameter, -step)
            ) / 2
            assert (gradient * step).sum() == pytest.approx(
                central_difference, rel=1e-5
            )


@pytest.mark.parametrize("burst_hour", range(30, 200, 25))
def test_single_outlier_does_not_bias_predictions(burst_hour):
    volumes = 0.001 * np.random.default_rng(7).random(200)
    volumes[burst_hour] = 1
    windows = np.lib.stride_tricks.sliding_window_view(volumes, 25)
    sequences = windows[:, :-1]
    labels = windows[:, -1]
    residuals = (
        LstmNetwork(seed=42).fit(sequences, labels, epochs=10).predict(sequences)
        - labels
    )
    assert np.abs(residuals).mean() <= 1.3 * np.abs(volumes - volumes.mean()).mean()


def test_lstm_forecasts_daily_seasonality(spark):
    volumes = daily_wave(24 * 21)
    forecast_pdf = neural.auto_forecast(
        make_hourly_df(spark, {"a": volumes[:-24]}), START, KEYS
    ).toPandas()
    predicted = forecast_pdf.sort_values("horizon_hours").predicted_volume
    assert (
        np.abs(predicted - volumes[-24:]).mean()
        < 0.5 * np.abs(volumes - volumes.mean()).mean()
    )


def test_single_model_trains_on_all_windows_of_long_series(spark):
    volumes = np.random.default_rng(4).integers(1, 10**6, 400 * 24)

    class MeanRegressor:
        def __init__(self, sequences, labels, settings):
            assert len(labels) == 400 * 24 - settings.window
            self.level = labels.mean()

        def predict(self, sequences):
            return np.full(len(sequences), self.level)

    hourly_df = make_hourly_df(spark, {"a": volumes})
    expected = round(volumes[FAST_SETTINGS.window :].mean())
    for df, keys in ((hourly_df, KEYS), (hourly_df.drop("name"), [])):
        forecast_df = neural.auto_forecast(
            df, START, keys, FAST_SETTINGS, MeanRegressor
        )
        assert collect_multiset(forecast_df, "model_name", "predicted_volume") == {
            ("lstm_recursive", expected): 5
        }
        assert (
            neural.compare_models(df, START, keys, FAST_SETTINGS, held_out=10).count()
            == 10
        )


def test_predictions_have_no_lookahead_leakage(spark):
    base_volumes = daily_wave(60)
    volumes = {
        "calm": base_volumes,
        "storm": [*base_volumes[:55], *[9000] * 5],
        "too short": base_volumes[:27],
    }
    comparison_pdf = neural.compare_models(
        make_hourly_df(spark, volumes), START, KEYS, FAST_SETTINGS, held_out=10
    ).toPandas()
    assert set(comparison_pdf.name) == {"calm", "storm"}
    for prediction_column in ("baseline_volume", "lstm_volume"):
        pivoted_pdf = comparison_pdf.pivot(
            index="hour_start", columns="name", values=prediction_column
        )
        assert list(pivoted_pdf.calm == pivoted_pdf.storm) == [True] * 6 + [False] * 4


def assert_valid_lstm_forecast(pdf, volumes, max_error_ratio):
    pdf = pdf.sort_values("horizon_hours")
    assert list(pdf.horizon_hours) == list(range(1, 25))
    assert set(pdf.model_name) == {"lstm_recursive"}
    assert pdf.predicted_volume.between(volumes.min(), volumes.max()).all()
    assert pdf.error_scale.max() <= max(
        1, max_error_ratio * (volumes - volumes.mean()).abs().mean()
    )
    margin = np.rint(pdf.error_scale * (1 + 0.12 * np.sqrt(pdf.horizon_hours)))
    assert (pdf.confidence_upper == pdf.predicted_volume + margin).all()
    assert (pdf.confidence_lower == np.maximum(0, pdf.predicted_volume - margin)).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_accuracy_on_generated_tables(spark, data_dir, scale):
    dataset_dir = str(data_dir / scale)
    history = run_sql(dataset_dir, statement("hourly_volume")).sort_by("hour_start")
    volumes = history["attack_volume"].to_pandas()
    is_autocorrelated = volumes.autocorr() > 0.7
    forecast_pdf = forecasts.forecast_attacks(spark, dataset_dir).toPandas()
    assert_valid_lstm_forecast(forecast_pdf, volumes, 0.9 if is_autocorrelated else 1.3)
    holdout_pdf = (
        forecasts.compare_forecast_models(spark, dataset_dir)
        .toPandas()
        .sort_values("hour_start")
    )
    assert list(holdout_pdf.attack_volume) == list(volumes[-72:])
    mean_baseline_mae = (holdout_pdf.attack_volume - volumes[:-72].mean()).abs().mean()
    lstm_mae = (holdout_pdf.attack_volume - holdout_pdf.lstm_volume).abs().mean()
    assert lstm_mae <= (0.95 if is_autocorrelated else 1.3) * mean_baseline_mae


def test_forecast_by_country(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    history_pdf = run_sql(
        dataset_dir, statement("hourly_volume_by_country")
    ).to_pandas()
    forecast_pdf = forecasts.forecast_by_country(spark, dataset_dir).toPandas()
    assert set(forecast_pdf.country) == set(history_pdf.country)
    for country, country_pdf in forecast_pdf.groupby("country"):
        volumes = history_pdf.attack_volume[history_pdf.country == country]
        assert list(country_pdf.hours) == [len(volumes)] * 24
        if len(volumes) >= 72:
            assert_valid_lstm_forecast(country_pdf, volumes, 2)
        else:
            assert set(country_pdf.model_name) == {"weighted_baseline"}
