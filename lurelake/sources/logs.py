"""Read logs from JSON Lines files or a table as rows of ``seq``, ``file_name`` and ``line``.

``seq`` is the arrival order, which determines the events that open and close a session. For files
it is a struct ordered by file, then by split within the file, then by row within the split. This
lets files be read with any degree of parallelism and without a sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id, struct
from pyspark.sql.types import LongType, StructField, StructType

from lurelake.schemas import LOG_LINES
from lurelake.sources import files
from lurelake.sources.tables import (
    follow_plain,
    base_table_path,
    read_plain,
    stream_options,
)

ACTIVE_FILE = "honeypot.json"

# Spark URL-encodes file names but leaves "+" literal, so escape it before decoding.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Minimum split size that Spark uses when reading files.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_log_table(
    spark: SparkSession, root: str, as_stream: bool = False
) -> DataFrame:
    """Read the ``log_lines`` table under ``root``.

    Parsing is far more expensive than reading, so a table too small to give every core a split is
    repartitioned first. Larger tables are not shuffled.
    """
    lines = (follow_plain if as_stream else read_plain)(spark, root, LOG_LINES)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size(spark, base_table_path(root, LOG_LINES))
        < num_cores * _MIN_SPLIT_BYTES / 2
    )
    return lines.repartition(num_cores, "seq") if is_small else lines


def read_log(
    spark: SparkSession, pattern: str, active_file: str = ACTIVE_FILE
) -> DataFrame:
    """Read matching files; ``seq`` orders rotated files lexicographically, then the active file."""
    lines = _with_file_metadata(spark.read.text(pattern, lineSep="\n"))
    split_key = struct(
        (col("file_name") == active_file).alias("is_active"),
        "file_name",
        "path",
        "offset",
    )
    return with_arrival_seq(lines.select("file_name", "line", split_key.alias("split")))


def follow_log(
    spark: SparkSession,
    pattern: str,
    files_per_batch: int | None = None,
    active_file: str = ACTIVE_FILE,
    skip_files: bool = False,
) -> DataFrame:
    """Stream lines from matching files as they arrive. The folder does not have to exist yet.

    Each path is read once, so a file must be complete when it appears. Files are ordered by
    modification time, with ties broken by rotation number and the active file last.
    Pass the stream, or one of its micro-batches, to :func:`with_arrival_seq` to add ``seq``.

    With ``skip_files`` the stream marks files as processed without opening them.
    """
    raw_df = spark.readStream.options(**stream_options(files_per_batch)).text(
        pattern, lineSep="\n"
    )
    lines = _with_file_metadata(
        raw_df.filter("_metadata.file_size < 0") if skip_files else raw_df
    )
    split_key = struct(
        "modified",
        (col("file_name") == active_file).alias("is_active"),
        length("file_name").alias("name_length"),
        "path",
        "offset",
    )
    return lines.select("file_name", "line", split_key.alias("split"))


def with_arrival_seq(lines: DataFrame) -> DataFrame:
    """Build ``seq`` from ``split`` and the row position. Must be called before any shuffle."""
    if lines.isStreaming:
        # Streaming DataFrames do not support monotonically_increasing_id().
        schema = StructType([*lines.schema, StructField("position", LongType())])
        lines = lines.mapInArrow(_append_row_positions, schema)
    else:
        lines = lines.withColumn("position", monotonically_increasing_id())
    return lines.select(struct("split.*", "position").alias("seq"), "file_name", "line")


def _append_row_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_offset = 0
    for batch in batches:
        yield batch.append_column(
            "position", pa.array(row_offset + np.arange(batch.num_rows))
        )
        row_offset += batch.num_rows


def _with_file_metadata(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        "value AS line",
        f"{_FILE_NAME_EXPR} AS file_name",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        "unix_micros(_metadata.file_modification_time) AS modified",
    )
