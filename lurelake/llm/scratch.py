"""Materialize intermediate results as Parquet on shared storage so they survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lurelake.session import create_scratch_folder
from lurelake.sources import files

Save = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that materializes DataFrames as scratch tables, deleted on exit."""
    scratch_dir = create_scratch_folder(spark, "steps")
    table_ids = itertools.count()
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        file_system, path = files.get_fs_and_path(spark, scratch_dir)
        file_system.delete(path, True)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that is kept for the lifetime of the session."""
    return _write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, 'result')}/rows"
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
