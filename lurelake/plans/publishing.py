"""Jobs that publish the API endpoint data and dashboard panels without modifying the store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from lurelake.functions.numbers import require_between
from lurelake.functions.times import Period
from lurelake.operators import activity, forecast_runs, threats
from lurelake.session import run_concurrently
from lurelake.sources.exports import SaveFn, publish_json, publish_table
from lurelake.sources.store import Store

T = TypeVar("T")


@dataclass(frozen=True)
class ExportSettings:
    """Endpoint parameters, validated on construction before anything is written."""

    page_limit: int = 50
    page_offsets: tuple[int, ...] = (0, 50)
    window_minutes: int = 60
    forecast_limit: int = 24

    def __post_init__(self) -> None:
        require_between("page_limit", self.page_limit, 1, threats.MAX_PAGE_SIZE)
        require_between("the number of page_offsets", len(self.page_offsets), 1)
        require_between("page_offsets", min(self.page_offsets), 0)
        require_between(
            "window_minutes", self.window_minutes, 1, threats.MAX_WINDOW_MINUTES
        )
        require_between(
            "forecast_limit", self.forecast_limit, 1, forecast_runs.LONGEST_FORECAST
        )


def export_api_results(
    store: Store,
    now: datetime,
    output_dir: str,
    settings: ExportSettings = ExportSettings(),
    save: SaveFn | None = None,
) -> dict[str, str]:
    """Publish each endpoint as JSON under ``output_dir``. Returns the output paths by endpoint."""
    attackers, sessions, _, commands, _, predictions = store.snapshot()
    window_minutes = settings.window_minutes
    marks = store.session_marks
    endpoints = {
        "attackers_page": partial(
            threats.attackers_pages,
            attackers,
            settings.page_limit,
            settings.page_offsets,
        ),
        "cluster_summary": partial(threats.cluster_summary, attackers),
        "active_threats": partial(
            threats.active_threats,
            attackers,
            sessions,
            commands,
            now,
            window_minutes,
            marks,
        ),
        "latest_forecast": partial(
            forecast_runs.latest_forecast, predictions, settings.forecast_limit
        ),
    }
    return _publish_all(store, endpoints, partial(publish_json, save=save), output_dir)


def refresh_dashboard(
    store: Store,
    now: datetime,
    output_dir: str,
    period: Period | None = None,
    save: SaveFn | None = None,
) -> dict[str, DataFrame]:
    """Publish each panel's table under ``output_dir``, all from one snapshot of the store.

    ``period`` defaults to the hour ending at ``now``. Returns the published tables by panel.
    """
    period = period or Period.ending(now)
    attackers, sessions, attempts, commands, _, predictions = store.snapshot()
    panels = {
        "attacks_over_time": partial(activity.attacks_over_time, sessions, period),
        "top_risk_ips": partial(threats.top_risk_ips, attackers, sessions, period),
        "top_usernames": partial(activity.top_usernames, attempts, period),
        "recent_successful_logins": partial(
            activity.recent_successful_logins, attempts, now
        ),
        "top_countries": partial(threats.top_countries, attackers, sessions, period),
        "latest_logins": partial(
            activity.latest_logins, attempts, sessions, attackers, period
        ),
        "latest_commands": partial(
            activity.latest_commands, commands, sessions, attackers, period
        ),
        "risk_clusters": partial(threats.risk_clusters, attackers, sessions, period),
        "next_hour_prediction": partial(
            forecast_runs.next_hour_prediction, predictions, now
        ),
        "future_predictions": partial(
            forecast_runs.future_predictions, predictions, now
        ),
    }
    return _publish_all(store, panels, partial(publish_table, save=save), output_dir)


def _publish_all(
    store: Store,
    queries: Mapping[str, Callable[[], DataFrame]],
    publish_fn: Callable[[DataFrame, str], T],
    output_dir: str,
) -> dict[str, T]:
    def publish_query(name: str) -> T:
        return publish_fn(queries[name](), f"{output_dir}/{name}")

    published = run_concurrently(
        store.spark, [partial(publish_query, name) for name in queries]
    )
    return dict(zip(queries, published))
