"""Publish results for dashboards and other downstream consumers.

The library never deletes previous results. By default each result is written to a new numbered
subfolder and becomes the latest run once complete. Callers can pass a custom ``save`` function for
other behaviour, such as overwriting a single folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lurelake.sources import files

# Takes a configured writer and an output folder, runs the write and returns the path written to.
SaveFn = Callable[[DataFrameWriter, str], str]

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "ignoreNullFields": "false",
}
_RUN_GLOB = "run-" + "[0-9]" * 9


def publish_json(rows: DataFrame, folder: str, save: SaveFn | None = None) -> str:
    """Publish ``rows`` as JSON Lines with ISO timestamps and explicit nulls; return the path."""
    writer = rows.write.format("json").options(**_JSON_OPTIONS)
    return (
        save(writer, folder)
        if save
        else _save_as_new_run(rows.sparkSession, writer, folder)
    )


def publish_table(
    rows: DataFrame, folder: str, save: SaveFn | None = None
) -> DataFrame:
    """Publish ``rows`` as Parquet, and return the published table."""
    spark = rows.sparkSession
    writer = rows.write.format("parquet")
    path = save(writer, folder) if save else _save_as_new_run(spark, writer, folder)
    return spark.read.schema(rows.schema).parquet(path)


def get_latest_run_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest run in ``folder`` that has a ``_SUCCESS`` marker."""
    success_markers = files.glob_paths(spark, f"{folder}/{_RUN_GLOB}/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"Nothing has been published to {folder}.")
    return success_markers[-1].removesuffix("/_SUCCESS")


def _save_as_new_run(spark: SparkSession, writer: DataFrameWriter, folder: str) -> str:
    run_ids = [
        int(path.rpartition("-")[2])
        for path in files.glob_paths(spark, f"{folder}/{_RUN_GLOB}")
    ]
    path = f"{folder}/run-{max(run_ids, default=0) + 1:09}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return path
