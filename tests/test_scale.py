"""Test physical plan properties that only matter at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, printf, spark_partition_id
from lurelake.operators import neural, series
from lurelake.operators.joins import salted_join
from lurelake.operators.views import attack_logs
from lurelake.queries import ingest, reports
from lurelake.schemas import ATTACKER_SCORE_UPDATES, ATTACKERS, AUTH_ATTEMPTS
from lurelake.session import get_shared_folder
from tests.samples import NOW, time_at, collect_multiset, make_event_line


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def shuffled_by(spark):
    """Return a function that runs an action and returns its shuffle write size in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    def measure_shuffle_write(action):
        bytes_before = get_shuffle_write_bytes()
        action()
        return get_shuffle_write_bytes() - bytes_before

    return measure_shuffle_write


def make_high_volume_log(spark, first_seq, count, event_time):
    """Generate one failed login for each of ``count`` new sessions, with ten sessions per IP."""
    template = lit(
        make_event_line("login.failed", "%s", "3a00::%x", event_time.isoformat())
    )
    line = printf(template, md5(col("id").cast("string")), expr("id div 10"))
    return spark.range(first_seq, first_seq + count).select(
        col("id").alias("seq"), line.alias("line")
    )


def test_log_lines_are_parsed_once(spark, odd_dir, plan_of):
    for query in (ingest.valid_events, ingest.build_sessions, ingest.build_commands):
        assert plan_of(query(spark, odd_dir)).count("from_json(StructField") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(reports.top_usernames(spark, odd_dir))
    assert "GreaterThanOrEqual(event_time,2025-03-28T22:50)" in plan
    assert "ReadSchema: struct<event_time:timestamp_ntz,username:string>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_balances_hot_and_null_keys_and_matches_plain_join(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id", "array(0, NULL, id)[int(id % 3)] AS ip_id"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        "id AS ip_id", "string(id) AS src_ip"
    )
    joined_df = salted_join(skewed_df, lookup_df, "ip_id", ["id"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed_df.join(lookup_df, "ip_id", how)
    )
    partition_sizes = collect_multiset(joined_df, spark_partition_id())
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_aqe_skew_join_applies_after_table_updates(spark, store, plan_of, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        }
    )
    skewed_key = "if(id % 3 = 0, 0, id)"
    ids = spark.range(0, 60_000, 1, 8)
    sessions = ids.selectExpr("md5(string(id)) AS session_id", f"{skewed_key} AS ip_id")
    attempts = ids.selectExpr(
        f"md5(string({skewed_key})) AS session_id", "sha(string(id)) AS password"
    )
    for spec in (ATTACKERS, ATTACKER_SCORE_UPDATES, ATTACKER_SCORE_UPDATES):
        store.table(spec).append(ids.selectExpr("id AS ip_id", "string(id) AS src_ip"))
    view = attack_logs(
        AUTH_ATTEMPTS.conform(attempts), sessions, store.attackers, lazy=True
    )
    assert plan_of(view).count("skew=true") == 2


def test_series_train_in_separate_tasks(spark, settings):
    settings({"spark.sql.shuffle.partitions": "256"})
    hourly_df = spark.range(12).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-03-28 12:00:00' AS hour_start", "1L AS attack_volume"
    )
    fast_settings = neural.ForecastSettings(window=2, epochs=1, horizon=1)
    forecasts = neural.forecast_lstm_paths(
        series.fill_missing_hours(hourly_df, NOW, ["id"]), ["id"], fast_settings
    )
    assert len(set(forecasts.select(spark_partition_id()).collect())) >= 10


def test_large_gap_is_filled_in_parallel_after_shuffle(spark, shuffled_by):
    hours = 2_000_000
    hourly_df = spark.range(2).selectExpr(
        f"timestampadd(HOUR, id * {hours - 1}, TIMESTAMP_NTZ '2025-03-28 12:00:00') AS hour_start",
        "id + 1 AS attack_volume",
    )
    filled_df = series.fill_missing_hours(hourly_df, NOW)
    partition_stats = filled_df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.sum("attack_volume")
    )
    assert shuffled_by(partition_stats.collect) < hours / 10
    _, counts, volumes = zip(*partition_stats.collect())
    assert (sum(counts), sum(volumes)) == (hours, 3) and max(counts) < hours / 4


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
