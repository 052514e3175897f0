import logging
import os

import pytest

from lurelake import Store, cli
from lurelake.queries.statements import statement
from tests.comparison import run_sql
from tests.line_by_line import expected_contents, routed_count, stored_contents
from tests.samples import write_log_file, make_dirty_log

LOG = make_dirty_log(200)


@pytest.fixture
def run(spark, store, capsys, monkeypatch):
    """Yield a function that runs a CLI command against the store and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, *args):
        cli.main([command, store.root, *map(str, args)])
        return capsys.readouterr().out

    yield run_command
    logging.getLogger("lurelake").setLevel(logging.NOTSET)


def test_store_lifecycle_end_to_end(run, store, odd_dir, tmp_path):
    log_dir = tmp_path / "logs"
    now_args = ["--now", "2025-03-30T03:00:00"]
    ranges_path, responses_path = (
        f"{odd_dir}/{name}.parquet" for name in ("ip_ranges", "geo_responses")
    )
    write_log_file(log_dir, "honeypot.json.1", LOG[:100])
    assert run("live-ingest", log_dir, "--once") == "0 routed events\n"
    assert (
        run("backfill", log_dir / "*") == f"{routed_count(LOG[:100])} routed events\n"
    )
    write_log_file(log_dir, "honeypot.json.2", LOG[100:])
    run("live-ingest", log_dir, "--once", "--ip-ranges", ranges_path)
    assert stored_contents(store) == expected_contents(LOG)
    assert "addresses resolved" in run(
        "geolocate", "--responses", responses_path, *now_args
    )
    assert "attackers scored" in run("score")
    assert "weighted_baseline" in run("forecast", "--horizon", 3, *now_args)
    assert "latest_forecast" in run("export", "--out", tmp_path / "api", *now_args)
    assert "2025-03-30 04:00:00" in run("query", "next_hour_prediction", *now_args)
    run("compact", "--into", tmp_path / "compact")
    assert stored_contents(
        Store(store.spark, tmp_path / "compact")
    ) == expected_contents(LOG)
    purge_output = run(
        "purge", "--seen-before", "2026-01-01", "--into", tmp_path / "purged"
    )
    assert purge_output == f"{store.attackers.count()} attackers removed\n"
    assert Store(store.spark, tmp_path / "purged").commands.isEmpty()
    assert "|3 " in run("sql", "SELECT count(*) FROM predictions")


def test_invalid_usage_exits_with_error_message(run, store, capsys):
    with pytest.raises(SystemExit):
        run("query", "top_countries")
    assert "There is no store" in capsys.readouterr().err
    os.mkdir(store.root)
    with pytest.raises(SystemExit):
        run("purge")
    assert "--addresses" in capsys.readouterr().err


def test_monitor_tables_reports_row_count(run, store, odd_dir, settings):
    os.mkdir(store.root)
    settings({"spark.sql.shuffle.partitions": "2"})
    expected_count = run_sql(odd_dir, statement("stream_top_usernames")).num_rows
    assert run("monitor-tables", "top_usernames", odd_dir, "--once").startswith(
        f"{expected_count} rows"
    )


def test_forecast_from_monitor_matches_forecast_from_store(
    run, tmp_path, settings, capsys
):
    settings({"spark.sql.shuffle.partitions": "2"})
    log_dir = tmp_path / "logs"
    forecast_args = ["forecast", "--now", "2025-03-30T03:00:00"]
    write_log_file(log_dir, "honeypot.json", LOG)
    run("backfill", log_dir / "*")
    with pytest.raises(SystemExit):
        run(*forecast_args, "--from-monitor")
    assert "has not run" in capsys.readouterr().err
    run("monitor", "hourly_volume", log_dir, "--once", "--from-start")
    assert run(*forecast_args, "--from-monitor") == run(*forecast_args)
