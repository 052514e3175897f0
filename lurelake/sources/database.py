"""Read, write and upsert relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct

from lurelake.schemas import TableSpec
from lurelake.session import is_local_mode, staged

SETTINGS_PREFIX = "spark.lurelake.jdbc."

# Maps column names used by existing databases to their canonical names.
COLUMN_ALIASES = {"timestamp": "event_time", "input": "input_text"}

_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}
_MAX_WRITE_ATTEMPTS = 3
_MYSQL_URL_PREFIXES = ("jdbc:mysql", "jdbc:mariadb")

# String columns use the smallest of these VARCHAR widths that fits all their values. Only longer
# strings fall back to a LOB type, which is much harder for databases to store, compare and index.
_VARCHAR_WIDTHS = (255, 1024)


class MergeCounts(NamedTuple):
    """Number of rows inserted and updated by a merge."""

    inserted: int
    updated: int


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC ``url`` and Spark JDBC ``options``, such as user and password.

    ``connections`` limits the number of concurrent connections per table read or write.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """The database named by ``spark.lurelake.jdbc.url``, with its sibling settings as options.

        A local session may leave it out and gets an in-memory Derby database, which only its own
        process sees.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None) or _in_memory_url(spark)
        connections = int(options.pop("numPartitions", cls.connections))
        return cls(url, options, connections)

    def write(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the table with ``df``.

        A task that fails just after committing inserts duplicates when it is retried, so the row
        count is verified and the write is repeated on a mismatch.
        """
        df = spec.conform(df)
        expected_count, varchar_defs = self._measure(df)
        settings = self._settings(
            dbtable=spec.name, numPartitions=str(self.connections)
        )
        if varchar_defs:
            settings.setdefault("createTableColumnTypes", ", ".join(varchar_defs))
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.write.save(format="jdbc", mode="overwrite", **settings)
            if self._ask(df.sparkSession, spec, "COUNT(*)")[0] == expected_count:
                return
        raise RuntimeError(
            f"Table {spec.name} does not hold the {expected_count} rows written to it."
        )

    def merge(self, spec: TableSpec, df: DataFrame) -> MergeCounts:
        """Upsert ``df`` into an existing table, inserting new keys and updating changed rows.

        Spark detects the changes and writes them in parallel to a per-run staging table. The merge
        then runs in the database, preserving the target table's names, types, keys and indexes.
        """
        spark, key_cols = df.sparkSession, list(spec.key)
        values = struct(*spec.values)
        existing_df = self.read(spark, spec).select(*key_cols, values.alias("stored"))
        joined_df = spec.conform(df).join(existing_df, key_cols, "left")
        with staged(
            spark, joined_df.filter(~values.eqNullSafe(col("stored")))
        ) as changes_df:
            num_changed, num_updated = changes_df.selectExpr(
                "count(*)", "count(stored)"
            ).first()
            if num_changed:
                staging_spec = replace(spec, name=f"incoming_{uuid.uuid4().hex[:16]}")
                self.write(staging_spec, changes_df)
                try:
                    self.execute(
                        spark, self._merge_statement(spark, staging_spec.name, spec)
                    )
                finally:
                    self.execute(spark, f"DROP TABLE {staging_spec.name}")
        return MergeCounts(num_changed - num_updated, num_updated)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements that return no rows (DDL or DML) in the database."""
        jvm = spark._jvm
        settings = self._settings(query=statements[0])
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the table, range-partitioned by its key if numeric, else by its first timestamp."""
        key_col = spec.key[0]
        time_cols = (
            name for name, dtype in spec.columns.items() if dtype == "timestamp_ntz"
        )
        db_names = self._column_names(spark, spec)
        column = self._quote(
            db_names[key_col if spec.columns[key_col] == "bigint" else next(time_cols)]
        )
        low, high = self._ask(spark, spec, f"MIN({column})", f"MAX({column})")
        predicates = (
            None
            if low is None
            else _build_partition_predicates(column, low, high, self.connections)
        )
        settings = self._settings()
        df = spark.read.jdbc(
            self.url, spec.name, predicates=predicates, properties=settings
        )
        return spec.conform(df.toDF(*db_names))

    def _column_names(self, spark: SparkSession, spec: TableSpec) -> dict[str, str]:
        """Map canonical column names to the names used in the database table."""
        db_names = spark.read.jdbc(
            self.url, spec.name, properties=self._settings()
        ).columns
        return {
            COLUMN_ALIASES.get(name.lower(), name.lower()): name for name in db_names
        }

    def _merge_statement(
        self, spark: SparkSession, source_table: str, spec: TableSpec
    ) -> str:
        target_cols = {
            name: self._quote(db_name)
            for name, db_name in self._column_names(spark, spec).items()
        }
        if missing := [name for name in spec.columns if name not in target_cols]:
            raise ValueError(
                f"The database's table {spec.name} lacks {', '.join(missing)}."
            )
        source_cols = {name: f"s.{self._quote(name)}" for name in spec.columns}
        columns = ", ".join(map(target_cols.get, source_cols))
        values = ", ".join(source_cols.values())
        updates = ", ".join(
            f"{target_cols[name]} = {source_cols[name]}" for name in spec.values
        )
        if self.url.startswith(_MYSQL_URL_PREFIXES):
            return f"""INSERT INTO {spec.name} ({columns}) SELECT {values} FROM {source_table} s
                       ON DUPLICATE KEY UPDATE {updates}"""
        merge_condition = " AND ".join(
            f"t.{target_cols[name]} = {source_cols[name]}" for name in spec.key
        )
        return f"""MERGE INTO {spec.name} t USING {source_table} s ON ({merge_condition})
                   WHEN MATCHED THEN UPDATE SET {updates}
                   WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"""

    def _measure(self, df: DataFrame) -> tuple[int, list[str]]:
        """Return the row count and a VARCHAR definition for each string column that fits one."""
        # Spark binds null strings as CLOBs on Derby, which VARCHAR columns reject.
        null_length = (
            max(_VARCHAR_WIDTHS) + 1 if self.url.startswith("jdbc:derby") else 0
        )
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        length_exprs = (
            f"nvl(max(nvl(octet_length({name}), {null_length})), 0)"
            for name in string_cols
        )
        row_count, *max_lengths = df.selectExpr("count(*)", *length_exprs).first()
        return row_count, [
            f"{name} VARCHAR({min(width for width in _VARCHAR_WIDTHS if width >= length)})"
            for name, length in zip(string_cols, max_lengths)
            if length <= max(_VARCHAR_WIDTHS)
        ]

    def _ask(self, spark: SparkSession, spec: TableSpec, *aggregates: str) -> Row:
        """Push ``aggregates`` over a table down to the database and return the result row."""
        select_list = ", ".join(
            f"{aggregate} AS a{i}" for i, aggregate in enumerate(aggregates)
        )
        settings = self._settings(query=f"SELECT {select_list} FROM {spec.name}")
        (row,) = spark.read.load(format="jdbc", **settings).collect()
        return row

    def _settings(self, **overrides: str) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, "url": self.url, **overrides}

    def _quote(self, column: str) -> str:
        quote_char = "`" if self.url.startswith(_MYSQL_URL_PREFIXES) else '"'
        return f"{quote_char}{column}{quote_char}"


def _in_memory_url(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors reach."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.field", "java.lang.System.err"
    )
    return "jdbc:derby:memory:lurelake;create=true"


def _build_partition_predicates(
    column: str, low: int | datetime, high: int | datetime, num_partitions: int
) -> list[str] | None:
    """Build SQL predicates that range-partition a table by ``column``; each row matches exactly one.

    Spark's built-in JDBC partitioning does not support TIMESTAMP_NTZ columns.
    """
    if num_partitions < 2:
        return None
    bounds = sorted(
        {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
    )
    bounds = [
        f"{{ts '{bound}'}}" if isinstance(bound, datetime) else bound
        for bound in bounds
    ]
    return [
        f"{column} IS NULL OR {column} < {bounds[0]}",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        ),
        f"{column} >= {bounds[-1]}",
    ]
