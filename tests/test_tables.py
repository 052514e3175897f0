from datetime import datetime
from pathlib import Path

from pyspark.sql.functions import lit

from lurelake import Period, Store
from lurelake.schemas import (
    ATTACKER_GEO_UPDATES,
    COMMANDS,
    PREDICTIONS,
    SESSION_CLOSE_UPDATES,
    SESSIONS,
    STORE_TABLES,
    TableSpec,
)
from lurelake.streaming.tables import MonitorTable
from tests.samples import (
    LEGACY_PREDICTIONS,
    NOW,
    time_at,
    collect_multiset,
    make_df,
    corrupt_parquet_files,
    write_table,
)


def sessions(spark, **durations):
    start_times = {"a": time_at(days=-2), "b": NOW, "c": None}
    rows = [
        {
            "session_id": session_id,
            "start_time": start_times[session_id],
            "duration_seconds": seconds,
        }
        for session_id, seconds in durations.items()
    ]
    return make_df(spark, SESSIONS, rows)


def collect_durations(df):
    return sorted(df.select("session_id", "duration_seconds").collect())


def test_missing_table_reads_as_empty_with_schema(store, tmp_path):
    for spec in STORE_TABLES:
        df = store.table(spec).read().drop(*spec.derived_columns)
        assert df.dtypes == list(spec.columns.items()) and df.isEmpty()
    assert list(tmp_path.iterdir()) == []


def test_latest_update_wins_and_earlier_snapshot_is_unchanged(spark, store):
    store.table(SESSIONS).append(sessions(spark, a=0, b=0, c=0))
    snapshot_df = store.sessions
    for seconds in range(1, 12):
        store.table(SESSION_CLOSE_UPDATES).append(
            sessions(spark, b=seconds, c=11 - seconds or None)
        )
    assert collect_durations(snapshot_df) == [("a", 0), ("b", 0), ("c", 0)]
    assert collect_durations(store.sessions) == [("a", 0), ("b", 11), ("c", None)]


def test_table_is_readable_as_plain_parquet(spark, store):
    table = store.table(SESSIONS)
    table.append(sessions(spark, a=1))
    table.append(sessions(spark, b=2, c=3))
    assert collect_durations(spark.read.parquet(table.folder)) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_uncommitted_write_is_not_visible(spark, store):
    table = store.table(SESSIONS)
    table.append(sessions(spark, a=1))
    # Simulate the temporary files left by a job that crashes before committing.
    write_table(
        f"{table.folder}/batch=2/_temporary/0/task_0", SESSIONS, [{"session_id": "x"}]
    )
    assert collect_durations(table.read()) == [("a", 1)]
    table.append(sessions(spark, b=2))
    assert collect_durations(table.read()) == [("a", 1), ("b", 2)]


def test_micro_batch_replay_reads_same_prior_state_and_is_idempotent(spark, tmp_path):
    table = MonitorTable(spark, str(tmp_path), SESSION_CLOSE_UPDATES)
    updates = sessions(spark, a=2, b=2)
    table.write(sessions(spark, a=1, c=1), 6)
    for _ in range(2):
        assert collect_durations(
            table.latest_matching(updates, ["session_id"], before=7)
        ) == [("a", 1)]
        assert collect_durations(table.write(updates, 7)) == [("a", 2), ("b", 2)]
    assert collect_durations(table.latest()) == [("a", 2), ("b", 2), ("c", 1)]


def test_period_filter_prunes_day_partitions(spark, store):
    table = store.table(SESSIONS)
    table.append(sessions(spark, a=0, b=0))
    store.table(SESSION_CLOSE_UPDATES).append(sessions(spark, b=2))
    corrupt_parquet_files(table.folder, f"*/start_time_day={time_at(days=-2).date()}")
    assert collect_durations(
        Period.ending(NOW).restrict(store.sessions, "start_time")
    ) == [("b", 2)]


def test_update_table_is_not_scanned_when_its_columns_are_unused(spark, store):
    store.table(SESSIONS).append(sessions(spark, a=0, b=0))
    store.table(SESSION_CLOSE_UPDATES).append(sessions(spark, b=2))
    corrupt_parquet_files(store.table(SESSION_CLOSE_UPDATES).folder, "*")
    assert dict(store.sessions.select("session_id", "start_time").collect())["b"] == NOW


def test_intraday_period_pushes_minute_filter_down_to_parquet(
    spark, store, capsys, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    event_times = [datetime(1970, 1, 1, 0, minute, 30) for minute in range(5)]
    rows = [
        {"cmd_id": cmd_id, "event_time": event_time}
        for cmd_id, event_time in enumerate(event_times)
    ]
    store.table(COMMANDS).append(make_df(spark, COMMANDS, rows))
    filtered_df = Period(event_times[1], event_times[3]).restrict(
        store.commands, "event_time"
    )
    filtered_df.explain()
    assert "LessThanOrEqual(event_time_minute,3)" in capsys.readouterr().out
    assert sorted(collect_multiset(filtered_df, "cmd_id")) == [(1,), (2,), (3,)]


def test_last_appended_id_skips_empty_appends(spark, store):
    write_table(store.root, COMMANDS, [{"cmd_id": 2**40, "event_time": NOW}])
    table = store.table(COMMANDS)
    table.append(COMMANDS.empty(spark))
    assert table.last_appended_id() is None
    table.append(make_df(spark, COMMANDS, [{"cmd_id": 2**41, "event_time": NOW}]))
    table.append(COMMANDS.empty(spark))
    assert table.last_appended_id() == 2**41


def test_appended_ids_are_contiguous_across_partitions(spark, store, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_table(store.root, COMMANDS, [{"cmd_id": 2**40, "event_time": NOW}])
    df = spark.range(200).selectExpr(
        "date_add(DATE '2025-03-01', int(id % 9)) AS event_time"
    )
    for _ in range(2):
        store.table(COMMANDS).append_numbered(df)
    ids = sorted(row.cmd_id for row in store.commands.collect())
    assert ids == list(range(2**40, 2**40 + 401))


def test_columns_missing_from_legacy_schema_read_as_null(store):
    legacy_spec = TableSpec("predictions", LEGACY_PREDICTIONS.columns)
    write_table(
        store.root,
        legacy_spec,
        [{"prediction_id": 1, "hour_target": NOW, "predicted_volume": 5}],
    )
    assert store.predictions.columns == list(PREDICTIONS.columns)
    assert store.predictions.collect() == [(1, None, None, NOW, 5, *[None] * 6)]


def test_working_copy_does_not_modify_base_store(spark, odd_dir):
    base = Store(spark, odd_dir)
    files = sorted(Path(odd_dir).rglob("*"))
    rows = collect_multiset(base.attackers)
    copy = base.working_copy()
    copy.table(ATTACKER_GEO_UPDATES).append(
        copy.attackers.withColumn("isp", lit("Other"))
    )
    assert collect_multiset(copy.attackers, "isp") == {("Other",): rows.total()}
    assert (
        collect_multiset(base.attackers) == rows
        and sorted(Path(odd_dir).rglob("*")) == files
    )
