"""Keyed tables that store monitor results and intermediate state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurelake.functions.times import distinct_days, filter_day_partitions
from lurelake.operators.joins import semi_join
from lurelake.schemas import TableSpec
from lurelake.session import materialize
from lurelake.sources import files
from lurelake.sources.tables import Table, latest_by_key


class MonitorTable(Table):
    """A table whose batch n holds the rows upserted by a stream's micro-batch n.

    A micro-batch reads only the batches ``before`` its own, so replays are idempotent: the same
    rows are written again, and readers deduplicate them by key.
    """

    def __init__(self, spark: SparkSession, root: str, layout: TableSpec):
        super().__init__(spark, root, layout)
        self._own_batches: list[int] = []

    def latest(self) -> DataFrame:
        return latest_by_key(self.history(), self.layout)

    def latest_matching(
        self, df: DataFrame, join_keys: Sequence[str], before: int
    ) -> DataFrame:
        """Return the latest rows from earlier batches that match ``df`` on ``join_keys``.

        Day partitions are pruned to the days in ``df``. The result is expected to be small.
        """
        if before == 0:
            return self._empty()
        history = self.history().filter(col("batch") < before)
        if time_column := self.layout.time_column:
            history = filter_day_partitions(
                history, time_column, distinct_days(df, time_column)
            )
        return materialize(
            latest_by_key(semi_join(history, df.select(*join_keys)), self.layout)
        )

    def latest_in_hours(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key for the hours in ``df``. Timestamps must be hour-aligned.

        The number of distinct hours is bounded, so they are collected and pushed down as a filter.
        """
        derived_columns = self.layout.derived_columns
        filter_values = df.selectExpr(
            *(f"collect_set({expr})" for expr in derived_columns.values())
        ).first()
        history = self.history()
        for name, values in zip(derived_columns, filter_values):
            history = history.filter(col(name).isin(values))
        return latest_by_key(history, self.layout)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as micro-batch ``batch_id`` and return the written rows."""
        is_replay = files.exists(self.spark, f"{self.folder}/batch={batch_id}")
        written = self._save(self._arranged(df), batch_id, "append")
        if is_replay:
            return written.dropDuplicates(list(self.layout.key))
        self._own_batches.append(batch_id)
        return written

    def write_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`write`, but skip rows whose key exists in an earlier micro-batch."""
        key_columns = list(self.layout.key)
        existing = self.latest_matching(df, key_columns, batch_id)
        return self.write(df.join(existing, key_columns, "left_anti"), batch_id)

    def merge_own_batches(self) -> None:
        """Compact the batches this instance created since the last call into the latest one.

        Call this only once none of those batches can be replayed.
        """
        batch_ids, self._own_batches = self._own_batches, []
        if len(batch_ids) > 1:
            history = self.history().filter(col("batch").isin(batch_ids))
            self._save(
                self._arranged(latest_by_key(history, self.layout)),
                batch_ids.pop(),
                "append",
            )
            for batch_id in batch_ids:
                file_system, path = files.get_fs_and_path(
                    self.spark, f"{self.folder}/batch={batch_id}"
                )
                file_system.delete(path, True)
