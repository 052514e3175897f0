"""An append-only store of six related tables under one root folder.

Rows are never updated in place. Updates to an attacker or session are appended to separate tables,
each with a single writer job, and merged on read:

- ingest writes ``attackers``, ``sessions``, ``auth_attempts``, ``commands``,
  ``attacker_sightings``, ``session_closes`` and ``session_marks``;
- geolocation writes ``attacker_geolocation`` and ``attacker_places``;
- scoring writes ``attacker_scores`` and ``cluster_model``;
- forecasting writes ``predictions``.

These jobs can therefore run concurrently. Spark prunes joins whose columns a query does not use.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from lurelake import schemas
from lurelake.operators.views import session_marks
from lurelake.schemas import TableSpec, Snapshot
from lurelake.session import run_concurrently, create_scratch_folder
from lurelake.sources.tables import Table


class Store:
    """Tables of attackers, their sessions and each session's login attempts and commands, plus
    geolocation and forecasts.

    Opening a store writes nothing, and a table that does not exist yet reads as empty. Each
    property re-reads its table on every access.

    With a ``base`` the store is a working copy: it inherits the base's rows and writes its own
    changes under ``root``. No data is copied, so the base must not change while the copy is in use.
    """

    def __init__(self, spark: SparkSession, root: str, base: Store | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self._bases = (*base._bases, base.root) if base else ()

    def working_copy(self) -> Store:
        """Create a temporary copy for this run, to test a job without modifying the store."""
        return Store(self.spark, create_scratch_folder(self.spark, "store"), base=self)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec, self._bases)

    def snapshot(self) -> Snapshot:
        return Snapshot(*(getattr(self, name) for name in Snapshot._fields))

    def start_with(
        self, snapshot: Snapshot, marks: DataFrame | None = None, rebalance: bool = True
    ) -> None:
        """Initialise a new store from ``snapshot``. Session ``marks`` are derived if omitted."""
        if marks is None:
            marks = session_marks(snapshot.sessions, snapshot.commands)
        targets = [
            self.table(spec) for spec in (*schemas.STORE_TABLES, schemas.SESSION_MARKS)
        ]
        if any(table.is_imported() or table.is_written() for table in targets):
            raise ValueError(f"{self.root} already holds a store; name a new folder.")
        writes = zip(targets, [*snapshot, marks])
        run_concurrently(
            self.spark,
            [partial(table.start_with, df, rebalance) for table, df in writes],
        )

    @property
    def attackers(self) -> DataFrame:
        df = self.table(schemas.ATTACKERS).read()
        if (seen_updates := self.table(schemas.ATTACKER_SEEN_UPDATES)).is_written():
            seen_range = expr(
                "struct(min(first_seen) AS earliest, max(last_seen) AS latest) AS seen"
            )
            df = df.join(
                seen_updates.read().groupBy("ip_id").agg(seen_range), "ip_id", "left"
            )
            df = df.selectExpr(
                "* EXCEPT (first_seen, last_seen, seen)",
                "least(first_seen, seen.earliest) AS first_seen",
                "greatest(last_seen, seen.latest) AS last_seen",
            )
        return self._changed(
            self._changed(df, schemas.ATTACKER_GEO_UPDATES),
            schemas.ATTACKER_SCORE_UPDATES,
        )

    @property
    def sessions(self) -> DataFrame:
        return self._changed(
            self.table(schemas.SESSIONS).read(), schemas.SESSION_CLOSE_UPDATES
        )

    @property
    def auth_attempts(self) -> DataFrame:
        return self.table(schemas.AUTH_ATTEMPTS).read()

    @property
    def commands(self) -> DataFrame:
        return self.table(schemas.COMMANDS).read()

    @property
    def attacker_geolocation(self) -> DataFrame:
        return self.table(schemas.ATTACKER_GEOLOCATION).latest()

    @property
    def predictions(self) -> DataFrame:
        return self.table(schemas.PREDICTIONS).read()

    @property
    def keeps_session_marks(self) -> bool:
        """Whether marks are maintained. Imported sessions and commands have none until compaction."""
        return not any(
            self.table(spec).is_imported()
            for spec in (schemas.SESSIONS, schemas.COMMANDS)
        )

    @property
    def session_marks(self) -> DataFrame | None:
        return (
            self.table(schemas.SESSION_MARKS).read()
            if self.keeps_session_marks
            else None
        )

    def _changed(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Apply the latest update for each key in the ``spec`` table to ``df``."""
        if not (table := self.table(spec)).is_written():
            return df
        updates_df = table.latest().select(
            *spec.key, struct(*spec.values).alias("change")
        )
        merged_cols = {
            name: expr(f"nvl2(change, change.{name}, {name})") for name in spec.values
        }
        return (
            df.join(updates_df, list(spec.key), "left")
            .withColumns(merged_cols)
            .drop("change")
        )
