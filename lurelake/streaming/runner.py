"""Shared helpers for starting streaming queries and updating tables from micro-batches.

These streams use no watermark, so late events are never dropped and deduplication has no time
limit. Running counts are kept in the RocksDB state store. Individual events are not: they are
looked up in Parquet tables, reading only the day partitions that a micro-batch touches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lurelake.session import staged
from lurelake.sources.tables import Table
from lurelake.streaming.tables import MonitorTable

REFRESH_INTERVAL = "10 seconds"

# Number of micro-batches between compactions of a monitor's small batch partitions.
MERGE_EVERY = 100

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], object]


class Monitor(NamedTuple):
    """A running streaming query and the output table it maintains."""

    query: StreamingQuery
    output: Table

    def result(self) -> DataFrame:
        """Wait for the stream to stop, and read its output table."""
        self.query.awaitTermination()
        spec = self.output.layout
        return self.output.latest() if spec.key else spec.conform(self.output.read())


def start(
    writer: DataStreamWriter, folder: str, follow: bool, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints in ``folder`` and triggers every ``interval``.

    Without ``follow`` the query stops after processing all available data. When restarted with the
    same ``folder``, it resumes from the checkpoint and replays at most its last micro-batch.
    """
    trigger = (
        {"processingTime": interval or REFRESH_INTERVAL}
        if follow
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/checkpoint")


def start_monitor(
    stream_df: DataFrame,
    folder: str,
    handler: BatchHandler,
    follow: bool,
    tables: Sequence[MonitorTable],
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Monitor:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its ID.

    The rows are passed through ``transform`` and staged, so the input is read and the state is
    updated once, however often ``handler`` reads them. Staging also rebinds them to the caller's
    session, restoring adaptive query execution, which is disabled in a stateful stream's session.
    ``tables`` lists the tables that ``handler`` writes; the last one is the monitor's output.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id % MERGE_EVERY == 0:
            for table in tables:
                table.merge_own_batches()
        with staged(spark, transform(batch_df)) as staged_df:
            handler(staged_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _default_state_settings(spark):
        return Monitor(start(writer, folder, follow), tables[-1])


def add_to_totals(
    totals_table: MonitorTable, counts_df: DataFrame, batch_id: int
) -> None:
    """Add a micro-batch's counts to the running totals in ``totals_table``, by key."""
    key_cols = totals_table.layout.key
    sum_exprs = [F.sum(name).alias(name) for name in totals_table.layout.values]
    previous_df = totals_table.latest_matching(counts_df, key_cols, before=batch_id)
    totals_table.write(
        counts_df.unionByName(previous_df).groupBy(*key_cols).agg(*sum_exprs), batch_id
    )


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so a new query inherits them."""
    unset_keys = [
        name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
