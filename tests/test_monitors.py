"""Each monitor, fed in micro-batches with a crash and a restart, equals its SQL statement."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lurelake import Store
from lurelake.operators.events import valid_events
from lurelake.operators.features import with_bigint_totals
from lurelake.queries.statements import statement
from lurelake.schemas import AUTH_ATTEMPTS, COMMANDS, IP_RANGES, LOG_LINES, SESSIONS
from lurelake.sources.logs import follow_log, with_arrival_seq
from lurelake.sources.tables import follow_plain, read_plain
from lurelake.streaming import log_monitors, table_monitors
from tests.comparison import assert_tables_equal, run_sql
from tests.samples import (
    make_arrow_table,
    collect_multiset,
    write_log_file,
    make_event_line,
    make_log_rows,
    bump_mtime,
    make_dirty_log,
    make_edge_case_tables,
    write_table,
)

TABLES = make_edge_case_tables()
NUM_CHUNKS = 3

# Each monitor's arguments: the tables that it streams, then the one that it looks up.
MONITORS = {
    log_monitors.stream_attack_rate: ([LOG_LINES], None),
    log_monitors.stream_hourly_volume: ([LOG_LINES], None),
    log_monitors.stream_attack_logs: ([LOG_LINES], "ip_ranges"),
    log_monitors.stream_attacker_features: ([LOG_LINES], None),
    table_monitors.stream_top_usernames: ([AUTH_ATTEMPTS], None),
    table_monitors.stream_successful_logins: ([AUTH_ATTEMPTS], None),
    table_monitors.stream_country_totals: ([SESSIONS], "attackers"),
    table_monitors.stream_active_threats: ([SESSIONS, COMMANDS], "attackers"),
}


def write_chunk(folder, layouts, number, pieces=NUM_CHUNKS):
    for layout in layouts:
        rows = TABLES[layout.name]
        piece = rows[len(rows) * number // pieces : len(rows) * (number + 1) // pieces]
        path = folder / f"{layout.name}.parquet" / f"{number}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(layout, piece), path)
        bump_mtime(path)


def assert_matches_sql(result, folder, name):
    expected = run_sql(folder, statement(name))
    assert expected.num_rows
    totals = {"total_duration", "total_commands"} & set(expected.column_names)
    shown = with_bigint_totals(result.select(*expected.column_names), *totals)
    assert_tables_equal(shown.toArrow(), expected)


@pytest.mark.parametrize("monitor", MONITORS, ids=lambda monitor: monitor.__name__)
def test_batches_crashes_and_restarts_do_not_matter(
    spark, odd_dir, tmp_path, monitor, crash, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("lurelake.streaming.runner.MERGE_EVERY", 2)
    layouts, lookup = MONITORS[monitor]
    lookups = {
        "ip_ranges": [read_plain(spark, odd_dir, IP_RANGES)],
        "attackers": [Store(spark, odd_dir).attackers],
    }

    def run():
        streams = [
            follow_plain(spark, tmp_path, layout, files_per_batch=1)
            for layout in layouts
        ]
        streams = [
            valid_events(one) if "line" in one.columns else one for one in streams
        ]
        return monitor(
            *streams, *lookups.get(lookup, []), f"{tmp_path}/job", follow=False
        ).result()

    write_chunk(tmp_path, layouts, 0)
    write_chunk(tmp_path, layouts, 1)
    crash(monitor.__name__.removeprefix("stream_"), after_saving=True, on_write=2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run()
    write_chunk(tmp_path, layouts, 2)
    assert_matches_sql(run(), odd_dir, monitor.__name__)


def test_a_monitor_can_follow_log_files(spark, odd_dir, tmp_path, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.files.maxPartitionBytes": "40000",
        }
    )
    lines = make_dirty_log()
    write_log_file(tmp_path / "logs", "b.json", lines[:300])
    write_log_file(tmp_path / "logs", "a.json", lines[300:])
    events = valid_events(with_arrival_seq(follow_log(spark, f"{tmp_path}/logs/*")))
    result = log_monitors.stream_attack_rate(
        events, f"{tmp_path}/job", follow=False
    ).result()
    assert_matches_sql(result, odd_dir, "stream_attack_rate")


def test_log_monitors_keep_no_state_and_go_by_the_order_of_batches(spark, tmp_path):
    lines = [
        make_event_line("login.failed", src_ip=address)
        for address in ("100.64.0.1", "100.64.0.2")
    ]
    for first_seq, line in zip((100, 0), lines):
        write_table(
            tmp_path / "feed" / str(first_seq),
            LOG_LINES,
            make_log_rows([line], first_seq),
        )
        events = valid_events(follow_plain(spark, f"{tmp_path}/feed/*", LOG_LINES))
        monitor = log_monitors.stream_attacker_features(
            events, f"{tmp_path}/job", follow=False
        )
        assert collect_multiset(monitor.result(), "src_ip", "attempt_sum") == {
            ("100.64.0.1", 1): 1
        }
        assert not monitor.query.lastProgress.stateOperators


def test_a_long_running_monitor_clears_up_after_itself(
    spark, odd_dir, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr("lurelake.streaming.runner.MERGE_EVERY", 2)
    for number in range(6):
        write_chunk(tmp_path, [AUTH_ATTEMPTS], number, pieces=6)
    attempts = follow_plain(spark, tmp_path, AUTH_ATTEMPTS, files_per_batch=1)
    monitor = table_monitors.stream_successful_logins(
        attempts, f"{tmp_path}/job", follow=False
    )
    assert_matches_sql(monitor.result(), odd_dir, "stream_successful_logins")
    kept = sorted(
        path.name for path in (tmp_path / "job" / "successful_logins").iterdir()
    )
    assert kept == ["batch=1", "batch=3", "batch=4", "batch=5"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
