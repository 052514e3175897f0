"""Append-only Parquet tables.

Each write is a standard Spark write to a new partition, ``<table>/batch=<n>``, so any Parquet
reader can open the folder and writes never overwrite each other. Each table has a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from lurelake.functions.times import day_column, minute_column
from lurelake.operators.numbering import with_row_numbers
from lurelake.schemas import TableSpec
from lurelake.sources import files

# Batch ID of a table's initial load. Appends increment from it.
FIRST_BATCH = 0


def base_table_path(root: str, layout: TableSpec) -> str:
    return f"{root}/{layout.name}.parquet"


def read_plain(spark: SparkSession, root: str, layout: TableSpec) -> DataFrame:
    """Read the file or folder ``<root>/<name>.parquet``. Missing columns are read as null."""
    return spark.read.schema(layout.ddl).parquet(base_table_path(root, layout))


def follow_plain(
    spark: SparkSession,
    root: str,
    layout: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files of ``<root>/<name>.parquet`` in arrival order."""
    reader = spark.readStream.schema(layout.ddl).options(
        **stream_options(files_per_batch)
    )
    # The braces make the path a glob, so it can be a file, a folder or not exist yet.
    return reader.parquet(f"{root}/{{{layout.name}.parquet}}")


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that effectively disable the maximum file age."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def latest_by_key(history_df: DataFrame, layout: TableSpec) -> DataFrame:
    """Return the row with the highest ``batch`` for each key."""
    latest_values = (max_by(name, "batch").alias(name) for name in layout.values)
    return history_df.groupBy(*layout.key).agg(*latest_values).select(*layout.columns)


class Table:
    """An append-only table named ``layout.name`` under ``root``.

    Reads return the union of its batches and the imported ``<root>/<name>.parquet``, if present.
    Each root in ``bases`` is included in the same way, but is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: TableSpec,
        bases: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.folder = f"{root}/{layout.name}"
        self._roots = [*bases, root]

    def is_imported(self) -> bool:
        return any(
            files.exists(self.spark, base_table_path(root, self.layout))
            for root in self._roots
        )

    def is_written(self) -> bool:
        return any(
            files.exists(self.spark, f"{root}/{self.layout.name}")
            for root in self._roots
        )

    def batches(self) -> dict[int, str]:
        """Return a mapping from batch ID to partition path."""
        patterns = (f"{root}/{self.layout.name}/batch=*" for root in self._roots)
        paths = (
            path
            for pattern in patterns
            for path in files.glob_paths(self.spark, pattern)
        )
        return {int(path.rpartition("=")[2]): path for path in paths}

    def read(self) -> DataFrame:
        """Read a snapshot of all rows, including derived columns. Later writes are not visible."""
        return self.history().drop("batch")

    def history(self) -> DataFrame:
        """Like :meth:`read`, but include the ``batch`` that added each row."""
        dfs = []
        for root in self._roots:
            if files.exists(self.spark, base_table_path(root, self.layout)):
                dfs.append(
                    self._as_first_batch(read_plain(self.spark, root, self.layout))
                )
            if files.exists(self.spark, folder := f"{root}/{self.layout.name}"):
                dfs.append(self._load(folder))
        return reduce(
            DataFrame.unionByName, dfs or [self._as_first_batch(self._empty())]
        )

    def latest(self) -> DataFrame:
        """Return the latest row for each key of a changelog table."""
        if self.batches().keys() <= {FIRST_BATCH}:
            return self.layout.conform(self.read())
        return latest_by_key(self.history(), self.layout)

    def follow(self) -> DataFrame:
        """Stream the existing rows and then each new batch, emitting every row once."""
        name = self.layout.name
        options = {**stream_options(None), "recursiveFileLookup": True}
        reader = self.spark.readStream.schema(self.layout.ddl).options(**options)
        return reader.parquet(f"{self.root}/{{{name}.parquet,{name}/batch=*}}")

    def last_appended_id(self) -> int | None:
        """Return the maximum key of the latest non-empty append, without scanning older batches."""
        for batch_id, folder in sorted(self.batches().items(), reverse=True):
            if batch_id != FIRST_BATCH:
                (max_id,) = self._load(folder).select(F.max(*self.layout.key)).first()
                if max_id is not None:
                    return max_id
        return None

    def start_with(self, df: DataFrame, rebalance: bool = True) -> None:
        """Write the initial batch. ``rebalance`` is unnecessary if ``df`` is partitioned by day."""
        self._save(self._arranged(df, rebalance), FIRST_BATCH)

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and return the written rows."""
        return self._save(self._arranged(df), self._next_batch())

    def append_numbered(self, df: DataFrame) -> None:
        """Append rows, assigning sequential IDs in time order after the current maximum ID."""
        (key_col,), time_col = self.layout.key, self.layout.time_column
        numbered_df = with_row_numbers(
            self.layout.conform(df), [time_col, *self.layout.values]
        )
        if numbered_df.isEmpty():
            return
        max_id = (
            self.last_appended_id()
            or self.read().select(F.max(key_col)).first()[0]
            or 0
        )
        keyed_df = numbered_df.withColumn(key_col, col("row_no") + max_id)
        self._save(self._arranged(keyed_df, rebalance=False), self._next_batch())

    def _next_batch(self) -> int:
        return max(self.batches(), default=FIRST_BATCH) + 1

    def _arranged(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Conform ``df`` to the storage schema and sort it for writing."""
        df = self.layout.with_derived(self.layout.conform(df))
        if not (time_col := self.layout.time_column):
            return df
        day_col = day_column(time_col)
        # Rebalancing coalesces small day partitions and splits skewed ones across tasks.
        return (
            df.hint("rebalance", day_col) if rebalance else df
        ).sortWithinPartitions(day_col, time_col)

    def _save(self, df: DataFrame, batch_id: int, mode: str = "error") -> DataFrame:
        time_col = self.layout.time_column
        folder = f"{self.folder}/batch={batch_id}"
        df.write.parquet(folder, mode, partitionBy=time_col and day_column(time_col))
        return self.layout.conform(self._load(folder))

    def _load(self, folder: str) -> DataFrame:
        schema = self.layout.ddl
        if time_col := self.layout.time_column:
            schema += f", {minute_column(time_col)} bigint, {day_column(time_col)} date"
        return self.spark.read.schema(f"{schema}, batch bigint").parquet(folder)

    def _empty(self) -> DataFrame:
        return self.layout.empty(self.spark)

    def _as_first_batch(self, df: DataFrame) -> DataFrame:
        return self.layout.with_derived(df).selectExpr("*", f"{FIRST_BATCH}L AS batch")
