"""Stream a folder of log files into the store or an events table.

Spark reads each path once, so files must be complete when they arrive. To stream directly from a
sensor's folder, pass a ``file_pattern`` that excludes the active file, such as ``honeypot.json.*``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lurelake.functions.times import day_column
from lurelake.operators.events import EVENT_PREFIX, valid_events
from lurelake.plans.ingest import ingest_log
from lurelake.schemas import AUTH_ATTEMPTS, COMMANDS, SESSIONS, TableSpec
from lurelake.sources import files
from lurelake.sources.logs import ACTIVE_FILE, follow_log, with_arrival_seq
from lurelake.sources.store import Store
from lurelake.sources.tables import Table
from lurelake.streaming import runner

Job = TypeVar("Job", runner.Monitor, "LiveIngest")

EVENTS = TableSpec(
    "events",
    {
        "file_name": "string",
        "kind": "string",
        "session_id": "string",
        "src_ip": "string",
        "event_time": "timestamp_ntz",
    },
    time_column="event_time",
)


@dataclass(frozen=True)
class LogSource:
    """Location and read options for a streaming log source.

    Unless ``from_start`` is set, files that already exist on the first run are skipped.
    ``files_per_batch`` limits the files per micro-batch and defaults to all available files.
    ``interval`` is the trigger interval for polling new files and defaults to ten seconds.
    """

    folder: str
    file_pattern: str = "*"
    from_start: bool = False
    files_per_batch: int | None = None
    prefix: str = EVENT_PREFIX
    active_file: str = ACTIVE_FILE
    interval: str | None = None

    def start(
        self,
        spark: SparkSession,
        folder: str,
        start_job: Callable[[DataFrame, bool], Job],
        follow: bool,
    ) -> Job:
        """Call ``start_job(lines, follow)``, which starts a stream checkpointed in ``folder``.

        To skip existing files, the first run makes an initial pass that only marks them as
        processed. All later files are read, including those that arrive while the job is stopped.
        """
        # The braces turn even a literal name into a glob, so the file does not have to exist yet.
        pattern = f"{self.folder}/{{{self.file_pattern}}}"
        read_stream = partial(
            follow_log, spark, pattern, self.files_per_batch, self.active_file
        )
        marker_path = f"{folder}/_STARTED"
        if not files.exists(spark, marker_path):
            if not self.from_start and files.glob_exists(spark, pattern):
                start_job(read_stream(skip_files=True), False).query.awaitTermination()
            files.touch(spark, marker_path)
        return start_job(read_stream(), follow)


class LiveIngest(NamedTuple):
    """A running ingest, and the routed events of each micro-batch that it has merged."""

    query: StreamingQuery
    routed_by_batch: dict[int, int]

    def result(self) -> int:
        """Wait for the stream to stop, and return the number of routed events since its start."""
        self.query.awaitTermination()
        return sum(self.routed_by_batch.values())


def live_ingest(
    source: LogSource,
    store: Store,
    ip_ranges: DataFrame | None = None,
    follow: bool = True,
    folder: str | None = None,
    ignore_case: bool = False,
) -> LiveIngest:
    """Incrementally ingest attackers, sessions, login attempts and commands from new log files.

    The store itself serves as the state. A failed micro-batch is replayed on restart, and the merge
    is idempotent. The checkpoint is kept in ``folder``, which defaults to a path inside the store.
    Geolocation, scoring and forecasting can run concurrently with it; a backfill cannot.
    """
    folder = folder or f"{store.root}/live_ingest"
    routed_by_batch: dict[int, int] = {}

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = with_arrival_seq(batch_df)
        routed_by_batch[batch_id] = ingest_log(
            store, lines, ip_ranges, source.prefix, ignore_case
        )

    def start_job(lines: DataFrame, follow: bool) -> LiveIngest:
        query = runner.start(
            lines.writeStream.foreachBatch(merge_batch), folder, follow, source.interval
        )
        return LiveIngest(query, routed_by_batch)

    return source.start(store.spark, folder, start_job, follow)


def read_store_streams(store: Store) -> dict[str, DataFrame]:
    """Return streams of ingested sessions, login attempts and commands, keyed by table name.

    Each row is emitted once, without streaming state. Sessions appear as they were when opened.
    """
    specs = (SESSIONS, AUTH_ATTEMPTS, COMMANDS)
    return {spec.name: store.table(spec).follow() for spec in specs}


def stream_events(
    spark: SparkSession, source: LogSource, folder: str, follow: bool = True
) -> runner.Monitor:
    """Append each valid event from incoming log files exactly once to a table under ``folder``."""
    output_table = Table(spark, folder, EVENTS)

    def start_job(lines: DataFrame, follow: bool) -> runner.Monitor:
        events = EVENTS.with_derived(EVENTS.conform(valid_events(lines, source.prefix)))
        writer = events.writeStream.format("parquet").option(
            "path", output_table.folder
        )
        partitioned_writer = writer.partitionBy(day_column(EVENTS.time_column))
        return runner.Monitor(
            runner.start(partitioned_writer, folder, follow, source.interval),
            output_table,
        )

    return source.start(spark, folder, start_job, follow)
