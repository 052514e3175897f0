import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from lurelake import Period
from lurelake.functions.numbers import rounded_ratio
from lurelake.operators import activity, geo, threats
from lurelake.operators.numbering import with_row_numbers, with_surrogate_ids
from lurelake.plans import publishing
from lurelake.queries import reports
from lurelake.schemas import ATTACKERS, AUTH_ATTEMPTS, COMMANDS, PREDICTIONS, SESSIONS
from lurelake.sources.exports import get_latest_run_path
from tests.samples import NOW, time_at, collect_multiset, make_df

HOUR = Period.ending(NOW)


def as_text_or_number(value):
    if isinstance(value, (int, float, Decimal)):
        return None, float(value)
    return value.isoformat() if isinstance(value, datetime) else value, None


def collect_query_cells(spark, folder, query_names):
    """Return the queries' result cells as a multiset of (query, row, column, text, number)."""
    cells = Counter()
    for name in query_names:
        rows = getattr(reports, name)(spark, folder).collect()
        for position, row in enumerate(sorted(rows, key=lambda row: row[0]), start=1):
            values = row.asDict()
            row_no = values.pop("row_no", position)
            for column, value in values.items():
                cells[(name, row_no, column, *as_text_or_number(value))] += 1
    return cells


@pytest.mark.parametrize(
    ("job", "count"), [("export_api_results", 4), ("refresh_dashboard", 10)]
)
def test_published_results_match_source_queries(spark, odd_dir, job, count):
    published = collect_multiset(getattr(reports, job)(spark, odd_dir))
    query_names = {cell[0] for cell in published}
    assert len(query_names) == count and published == collect_query_cells(
        spark, odd_dir, query_names
    )


def test_new_export_supersedes_previous_run(spark, odd_store, tmp_path):
    for limit in (5, 2):
        settings = publishing.ExportSettings(page_limit=limit, page_offsets=(1,))
        publishing.export_api_results(odd_store, NOW, str(tmp_path), settings)
    run_dir = Path(
        get_latest_run_path(spark, f"{tmp_path}/attackers_page").removeprefix("file:")
    )
    lines = [
        line
        for part in run_dir.glob("*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert [json.loads(line)["row_no"] for line in lines] == [2, 3]
    assert len(list((tmp_path / "attackers_page").iterdir())) == 2


def test_custom_save_callback_can_overwrite_export_directories(
    spark, odd_store, tmp_path
):
    def overwrite(writer, folder):
        writer.mode("overwrite").save(folder)
        return folder

    for limit in (5, 2):
        settings = publishing.ExportSettings(page_limit=limit, page_offsets=(1,))
        publishing.export_api_results(
            odd_store, NOW, str(tmp_path), settings, save=overwrite
        )
    exported_df = spark.read.json(f"{tmp_path}/attackers_page")
    assert exported_df.count() == 2
    assert set(exported_df.columns) == set(
        threats.attackers_page(odd_store.attackers).columns
    )


@pytest.mark.parametrize(
    "call",
    [
        lambda store: threats.attackers_page(store.attackers, limit=0),
        lambda store: threats.attackers_page(store.attackers, limit=1001),
        lambda store: threats.attackers_page(store.attackers, offset=-1),
        lambda store: threats.active_threats(
            store.attackers, store.sessions, store.commands, NOW, minutes=0
        ),
        lambda store: publishing.ExportSettings(window_minutes=1441),
        lambda store: publishing.ExportSettings(page_offsets=(0, -1)),
        lambda store: publishing.ExportSettings(forecast_limit=0),
        lambda store: Period(NOW, time_at(-1)),
    ],
)
def test_arguments_out_of_bounds_are_rejected(store, call):
    with pytest.raises(ValueError):
        call(store)


def test_pagination_is_consistent_across_deep_page_threshold(odd_store, monkeypatch):
    full_df = threats.attackers_page(odd_store.attackers, limit=1000).drop(
        "page_offset"
    )
    monkeypatch.setattr(threats, "DEEP_PAGE", 10)
    pages = [
        threats.attackers_page(odd_store.attackers, 10, offset)
        for offset in (0, 10, 20, 30)
    ]
    assert sum(
        (collect_multiset(page.drop("page_offset")) for page in pages), Counter()
    ) == collect_multiset(full_df)


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, NULL, id % 7) AS score")
    numbered_df = with_row_numbers(df, [desc("score"), "id"])
    assert numbered_df.rdd.getNumPartitions() > 4
    expected_ids = sorted(
        range(5000), key=lambda id: (id % 3 == 0, id % 3 and -(id % 7), id)
    )
    assert dict(numbered_df.select("row_no", "id").collect()) == dict(
        enumerate(expected_ids, start=1)
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        with_surrogate_ids(spark.range(0, 200_000, 1, n), "new", ["id"], 2**40)
        for n in (1, 7)
    )
    assert single_partition_df.selectExpr(
        "count(DISTINCT new)", f"min(new) > {2**40}"
    ).first() == (200_000, True)
    assert single_partition_df.exceptAll(multi_partition_df).isEmpty()


def test_only_last_lookup_batch_is_partial(odd_store):
    batch_sizes = collect_multiset(
        geo.build_lookup_batches(odd_store.attackers, batch_size=10), "batch_no"
    )
    assert batch_sizes == {(1,): 10, (2,): 10, (3,): 8}


def test_latest_commands_fills_limit_despite_many_orphaned_rows(spark):
    attackers = make_df(spark, ATTACKERS, [{"ip_id": 1, "src_ip": "100.64.0.1"}])
    sessions = make_df(spark, SESSIONS, [{"session_id": "owned", "ip_id": 1}])
    commands = [
        {"cmd_id": age, "session_id": session_id, "event_time": time_at(seconds=-age)}
        for age, session_id in enumerate(["lost"] * 500 + ["owned"] * 10)
    ]
    latest_df = activity.latest_commands(
        make_df(spark, COMMANDS, commands), sessions, attackers, HOUR, 2
    )
    event_times = dict(latest_df.select("row_no", "event_time").collect())
    assert event_times == {1: time_at(seconds=-500), 2: time_at(seconds=-501)}


def test_latest_commands_includes_recent_event_from_old_session(spark):
    attackers = make_df(spark, ATTACKERS, [{"ip_id": 1, "src_ip": "100.64.0.1"}])
    start_times = {"old": time_at(days=-30), "new": time_at(-1)}
    sessions = [
        {"session_id": session_id, "ip_id": 1, "start_time": start_times[session_id]}
        for session_id in start_times
    ]
    commands = [
        {
            "cmd_id": age,
            "session_id": session_id,
            "event_time": time_at(seconds=-age),
            "input_text": session_id,
        }
        for age, session_id in enumerate(["new", "old", "new", "new"])
    ]
    tables = (
        make_df(spark, COMMANDS, commands),
        make_df(spark, SESSIONS, sessions),
        attackers,
    )
    latest_df = activity.latest_commands(*tables, HOUR, 2)
    assert dict(latest_df.select("row_no", "command").collect()) == {1: "new", 2: "old"}


def test_active_threats_are_unchanged_without_broadcast(spark, odd_dir, monkeypatch):
    baseline = collect_multiset(reports.active_threats(spark, odd_dir))
    monkeypatch.setattr("lurelake.operators.joins.BROADCAST_BYTES", 0)
    assert (
        baseline
        and collect_multiset(reports.active_threats(spark, odd_dir)) == baseline
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark, odd_dir):
    aware_now = time_at(hours=5).replace(tzinfo=timezone(timedelta(hours=5)))
    expected = collect_multiset(reports.top_usernames(spark, odd_dir, NOW))
    assert (
        collect_multiset(reports.top_usernames(spark, odd_dir, aware_now)) == expected
    )


def test_top_usernames_ignores_case_and_accents_but_not_whitespace(spark):
    # These are synthetic test usernames.
    usernames = [
        "Admin",
        "admin",
        "ádmin",
        "ádmin",
        "admin ",
        "ΣΟΦΊΑ",
        "σοφια",
        "σοφια",
    ]
    attempts = make_df(
        spark, AUTH_ATTEMPTS, [{"username": n, "event_time": NOW} for n in usernames]
    )
    ranked_df = activity.top_usernames(attempts, HOUR, ignore_case=True)
    assert sorted(ranked_df.collect()) == [
        (1, "Admin", 4),
        (2, "σοφια", 3),
        (3, "admin ", 1),
    ]


def predictions(spark, run_id):
    rows = [
        {
            "prediction_id": hour,
            "hour_target": time_at(hours=hour),
            "predicted_volume": 10 * hour,
        }
        for hour in (1, 2, 3)
    ]
    common_fields = {"forecast_run_id": run_id, "note": "kept only in a run"}
    return make_df(spark, PREDICTIONS, [{**row, **common_fields} for row in rows])


def test_rounded_ratio_avoids_double_rounding(spark):
    cases = {
        ("0.01", "2"): "0.01",
        ("-0.01", "2"): "-0.01",
        ("49999.99", "10000000"): "0.00",
    }
    ratios = [
        rounded_ratio(total, count, 5, 2) for total, count in [*cases, ("1", "0")]
    ]
    assert list(spark.range(1).select(*ratios).first()) == [
        *map(Decimal, cases.values()),
        None,
    ]
