import gzip

import pytest
from pyspark.errors import StreamingQueryException

from lurelake import schemas
from lurelake.streaming.ingest import LogSource, live_ingest, stream_events
from tests.line_by_line import expected_contents, routed_count, stored_contents
from tests.samples import (
    RANGES,
    collect_multiset,
    write_log_file,
    make_event_line,
    make_df,
    make_dirty_log,
    write_table,
)

LOG = make_dirty_log()


def test_live_ingest_resumes_after_failed_batch(spark, store, tmp_path, crash):
    log_dir = tmp_path / "logs"
    source = LogSource(str(log_dir), from_start=True, files_per_batch=1)
    ip_ranges = make_df(spark, schemas.IP_RANGES, RANGES)
    write_log_file(log_dir, "honeypot.json.9", LOG[:200])
    write_log_file(log_dir, "honeypot.json.10", LOG[200:400])
    crash("attacker_sightings", after_saving=True, on_write=2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        live_ingest(source, store, ip_ranges, follow=False).result()
    write_log_file(log_dir, "honeypot.json", LOG[400:])
    assert live_ingest(source, store, ip_ranges, follow=False).result() == routed_count(
        LOG[200:]
    )
    assert stored_contents(store) == expected_contents(LOG)
    assert (
        dict(store.attackers.select("src_ip", "country").collect())["100.64.1.7"]
        == "Beland"
    )


def test_stream_from_end_skips_only_files_present_at_first_start(spark, tmp_path):
    log_dir = tmp_path / "logs"
    source = LogSource(str(log_dir), files_per_batch=1)

    def run_stream():
        return stream_events(
            spark, source, str(tmp_path / "job"), follow=False
        ).result()

    write_log_file(
        log_dir, "honeypot.json.1", [make_event_line("session.connect", "old")]
    )
    assert run_stream().count() == 0
    write_log_file(
        log_dir,
        "honeypot.json.2",
        [make_event_line("login.failed", "twice")] * 2 + ["junk"],
    )
    write_log_file(log_dir, "a b+c%.json", [make_event_line("client.version", "other")])
    run_stream()
    # Delete the last micro-batch's commit to simulate a crash between the write and the commit.
    for commit_file in ("2", ".2.crc"):
        (tmp_path / "job" / "checkpoint" / "commits" / commit_file).unlink()
    assert collect_multiset(run_stream(), "file_name", "kind", "session_id") == {
        ("honeypot.json.2", "login_failed", "twice"): 2,
        ("a b+c%.json", "unrouted", "other"): 1,
    }


def test_stream_reads_rotated_files_from_sensor_log_directory(spark, tmp_path):
    log_dir = tmp_path / "logs"
    source = LogSource(str(log_dir), "honeypot.json.*", from_start=True)
    for rotation in (1, 2):
        write_log_file(
            log_dir,
            "honeypot.json",
            [make_event_line("session.connect", f"s{rotation}")],
        )
        (log_dir / "honeypot.json").rename(log_dir / f"honeypot.json.{rotation}")
        write_log_file(
            log_dir,
            "honeypot.json",
            [make_event_line("session.connect", f"s{rotation + 1}")],
        )
        events = stream_events(
            spark, source, str(tmp_path / "job"), follow=False
        ).result()
    assert collect_multiset(events, "session_id") == {("s1",): 1, ("s2",): 1}


def test_running_stream_waits_for_missing_source_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "lurelake.streaming.runner.REFRESH_INTERVAL", "100 milliseconds"
    )
    log_dir = tmp_path / "not yet"
    monitor = stream_events(
        spark, LogSource(str(log_dir), "honeypot.json"), str(tmp_path / "job")
    )
    try:
        monitor.query.processAllAvailable()
        write_log_file(
            tmp_path / "outbox", "honeypot.json", [make_event_line("session.connect")]
        )
        (tmp_path / "outbox").rename(log_dir)
        # The first call may return based on a file listing that began before the directory existed.
        monitor.query.processAllAvailable()
        monitor.query.processAllAvailable()
    finally:
        monitor.query.stop()
    assert monitor.result().count() == 1
