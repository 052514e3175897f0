"""Registry of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lurelake.queries import (
    forecasts,
    geo,
    ingest,
    maintenance,
    monitors,
    reports,
    scoring,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (ingest, geo, maintenance, reports, scoring, forecasts, monitors)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
