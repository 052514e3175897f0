"""Exact rounding and numeric argument validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(total: str, count: str, precision: int, scale: int) -> Column:
    """Return ``total / count`` as a decimal rounded half away from zero, or null if ``count`` is 0.

    Both operands are SQL expressions. Integer division avoids double rounding: Spark's decimal
    division already rounds its result, so rounding that again can be wrong near a tie.
    """
    scaled = f"CAST(({total}) * {10**scale} AS decimal(36,0))"
    rounded = f"(2 * abs({scaled}) + ({count})) div nullif(2 * ({count}), 0)"
    return expr(
        f"CAST(if({scaled} < 0, -1, 1) * ({rounded}) * 1E-{scale}BD AS decimal({precision},{scale}))"
    )


def double_literal(value: float) -> str:
    """Return a SQL double expression that evaluates to exactly ``value``."""
    return f"double('{float(value)!r}')"


def require_between(
    name: str, value: int, minimum: int, maximum: int | None = None
) -> None:
    """Raise ``ValueError`` if ``value`` is outside the inclusive range."""
    if value < minimum or (maximum is not None and value > maximum):
        allowed = (
            f"at least {minimum}" if maximum is None else f"from {minimum} to {maximum}"
        )
        raise ValueError(f"{name} must be {allowed}, not {value}.")
