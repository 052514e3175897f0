"""Per-series LSTM forecasts, with the baseline model as the fallback.

Spark counts the attempts, fills missing hours, scales the volumes and builds the sliding windows.
A task then fits one network on all windows of one series, which has one row per hour regardless of
the number of attempts. All series are trained in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurelake.functions.bands import Thresholds
from lurelake.functions.lstm import LstmNetwork
from lurelake.functions.numbers import require_between
from lurelake.functions.times import add_hours, hours_between
from lurelake.operators import baseline
from lurelake.operators.numbering import with_row_numbers
from lurelake.operators.series import (
    WINDOW_HOURS,
    fill_missing_hours,
    training_windows,
    with_ages,
)
from lurelake.session import materialize

MODEL_NAME = "lstm_recursive"
HOLDOUT_HOURS = 72

# Each series gets its own task, up to this many tasks per core.
_MAX_TASKS_PER_CORE = 32

_NOTE_EXPR = """CASE WHEN path IS NOT NULL THEN 'LSTM forecast; bands follow its training error.'
                WHEN failure IS NOT NULL THEN concat('Baseline, as training failed: ', failure)
                ELSE 'Baseline, as the series is too short to train on.' END"""


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast configuration. ``min_points``, the minimum series length for training an LSTM,
    defaults to three times ``window``.
    """

    window: int = WINDOW_HOURS
    epochs: int = 10
    horizon: int = baseline.HORIZON_HOURS
    min_points: int | None = None
    thresholds: Thresholds = Thresholds()
    seed: int = 42

    def __post_init__(self) -> None:
        require_between("window", self.window, 1)
        require_between("epochs", self.epochs, 1)

    @property
    def steps(self) -> int:
        return max(self.horizon, 1)

    @property
    def fewest_hours(self) -> int:
        min_hours = 3 * self.window if self.min_points is None else self.min_points
        return max(min_hours, self.window + 2)


Trainer = Callable[[np.ndarray, np.ndarray, ForecastSettings], LstmNetwork]


def train_network(
    histories: np.ndarray, labels: np.ndarray, settings: ForecastSettings
) -> LstmNetwork:
    return LstmNetwork(settings.seed).fit(histories, labels, settings.epochs)


def auto_forecast(
    hourly: DataFrame,
    now: datetime,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
    train_fn: Trainer = train_network,
) -> DataFrame:
    """Forecast each series with its own LSTM, or with the baseline if it is short or the fit fails.

    ``model_name`` and ``note`` record which model was used and why.
    """
    hourly = materialize(hourly)
    paths = forecast_lstm_paths(
        fill_missing_hours(hourly, now, keys), keys, settings, train_fn
    )
    joined = _join_fit_results(
        baseline.series_statistics(hourly, now, keys), paths, keys
    )
    expected = baseline.expected_volumes(joined, settings.steps).withColumns(
        {
            "expected_volume": expr(
                "coalesce(path[horizon_hours - 1], expected_volume)"
            ),
            "error_scale": expr("nvl2(path, greatest(training_error, 1), error_scale)"),
            "model_name": expr(f"nvl2(path, '{MODEL_NAME}', '{baseline.MODEL_NAME}')"),
            "note": expr(_NOTE_EXPR),
        }
    )
    return baseline.with_prediction(expected, settings.thresholds).select(
        *keys,
        "horizon_hours",
        "hour_target",
        "hours",
        "model_name",
        *baseline.PREDICTION,
        "error_scale",
        "note",
    )


def forecast_lstm_paths(
    series: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings = ForecastSettings(),
    train_fn: Trainer = train_network,
) -> DataFrame:
    """Return the forecast volumes (``path``) and ``training_error`` for each gap-free series.

    Each prediction is clipped to the series' range and fed back as input. A fit that raises or
    diverges returns a ``failure`` message without affecting other series. Short series are omitted.
    """

    def forecast_series(windows: pa.Table) -> list[dict]:
        histories, labels, min_volume, volume_range = _unpack_windows(windows)
        try:
            model = train_fn(histories, labels, settings)
            mae = np.abs(model.predict(histories) - labels).mean()
            scaled_volumes = np.append(histories[-1], labels[-1])
            for _ in range(settings.steps):
                prediction = model.predict(scaled_volumes[None, -settings.window :])
                scaled_volumes = np.append(scaled_volumes, np.clip(prediction, 0, 1))
            if not np.isfinite(mae + scaled_volumes.sum()):
                raise ArithmeticError("the network diverged")
        except Exception as exc:
            return [{"failure": f"{type(exc).__name__}: {exc}"}]
        path = min_volume + volume_range * scaled_volumes[settings.window + 1 :]
        return [{"path": path, "training_error": mae * volume_range}]

    output_ddl = "path array<double>, training_error double, failure string"
    hours = hours_between(col("first_hour"), col("last_hour")) + 1
    windows = training_windows(series, keys, settings.window).where(
        hours >= settings.fewest_hours
    )
    return _apply_per_series(windows, keys, forecast_series, output_ddl)


def compare_models(
    hourly: DataFrame,
    now: datetime,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
    held_out: int = HOLDOUT_HOURS,
) -> DataFrame:
    """Return both models' one-hour-ahead predictions for each series' last ``held_out`` hours.

    The LSTM and its scaling are fitted only on the hours before the holdout. Series with too few
    training hours are omitted.
    """
    require_between("held_out", held_out, 1)

    def predict_holdout(windows: pa.Table) -> list[dict]:
        histories, labels, min_volume, volume_range = _unpack_windows(windows)
        model = train_network(histories[:-held_out], labels[:-held_out], settings)
        volumes = min_volume + volume_range * np.clip(
            model.predict(histories[-held_out:]), 0, 1
        )
        hours = windows["hour_start"].to_pylist()[-held_out:]
        return [
            {"hour_start": hour, "lstm_volume": volume}
            for hour, volume in zip(hours, volumes)
        ]

    series = materialize(fill_missing_hours(hourly, now, keys))
    eligible = with_ages(series, now, keys).where(
        f"hours >= {settings.fewest_hours + held_out}"
    )
    flagged = eligible.selectExpr(*series.columns, f"age >= {held_out} AS for_training")
    windows = training_windows(flagged, keys, settings.window, scale_on="for_training")
    output_ddl = "hour_start timestamp_ntz, lstm_volume double"
    lstm_predictions = _apply_per_series(windows, keys, predict_holdout, output_ddl)
    baseline_predictions = baseline.baseline_backtest(series, keys, hours=1).select(
        *keys,
        add_hours(col("origin_hour"), col("horizon_hours")).alias("hour_start"),
        col("actual_volume").alias("attack_volume"),
        col("predicted_volume").alias("baseline_volume"),
    )
    return baseline_predictions.join(lstm_predictions, [*keys, "hour_start"])


def _join_fit_results(
    stats: DataFrame, paths: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each series' statistics to its LSTM fit result in ``paths``."""
    fit_result = struct("path", "training_error", "failure").alias("_fit")
    if keys:
        # Wrapping the keys in a struct makes the join null-safe.
        join_key = struct(*keys).alias("_series")
        joined = stats.select("*", join_key).join(
            paths.select(join_key, fit_result), "_series", "left"
        )
    else:
        joined = stats.withColumn("_fit", paths.select(fit_result).scalar())
    return joined.select(*stats.columns, "_fit.*")


def _apply_per_series(
    windows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], list[dict]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each series' time-ordered windows and prepend the key columns."""
    schema = StructType(
        [*(windows.schema[key] for key in keys), *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        key_values = {name: group[name][0].as_py() for name in keys}
        rows = [{**key_values, **row} for row in func(group.sort_by("hour_start"))]
        return pa.Table.from_pylist(rows, arrow_schema)

    if not keys:
        return windows.groupBy().applyInArrow(apply_to_group, schema)
    # Training is CPU-heavy on small inputs, so assign series to tasks round-robin, longest first.
    windows = materialize(windows.withColumn("_series", struct(*keys)))
    ranked = with_row_numbers(
        windows.groupBy("_series").count(), [desc("count"), "_series"]
    )
    max_tasks = (
        _MAX_TASKS_PER_CORE * windows.sparkSession.sparkContext.defaultParallelism
    )
    num_tasks = max(min(ranked.count(), max_tasks), 1)
    assignments = ranked.selectExpr(
        "_series", f"int((row_no - 1) % {num_tasks}) AS _task"
    )
    partitioned = windows.join(assignments, "_series").repartitionById(
        num_tasks, "_task"
    )
    return partitioned.groupBy("_task", *keys).applyInArrow(apply_to_group, schema)


def _unpack_windows(windows: pa.Table) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Return the histories, the labels, and the minimum and range used for min-max scaling."""
    histories = windows["history"].combine_chunks().flatten().to_numpy()
    low = windows["low"][0].as_py()
    high = windows["high"][0].as_py()
    return (
        histories.reshape(len(windows), -1),
        windows["label"].to_numpy(),
        low,
        high - low,
    )
