"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _column_types(table):
    return [
        dtype.value_type if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sorted_rows(table):
    sort_keys = [
        name
        for name, dtype in zip(table.column_names, _column_types(table))
        if dtype != pa.float64()
    ]
    table = table.sort_by([(name, "ascending") for name in sort_keys])
    return zip(*(column.to_pylist() for column in table.columns))


def _is_close(got, wanted):
    if isinstance(got, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
