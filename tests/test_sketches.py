"""Test that sketch estimates stay within their error bounds relative to the exact results."""

import math

import numpy as np

from lurelake.operators import sketches
from lurelake.queries import reports, scoring
from lurelake.queries.statements import statement
from lurelake.schemas import FEATURES
from tests.comparison import run_sql
from tests.samples import collect_multiset

EXACT_ATTACKER_COUNTS_SQL = """
    WITH visits AS (
        SELECT start_time::DATE AS day, coalesce(country, 'Unknown') AS country, ip_id
        FROM sessions JOIN attackers USING (ip_id) WHERE start_time IS NOT NULL
    )
    SELECT day, country, count(*), count(DISTINCT ip_id),
           (SELECT count(DISTINCT ip_id) FROM visits w
            WHERE w.country = v.country AND v.day - w.day BETWEEN 0 AND 6)
    FROM visits v GROUP BY day, country
"""


def test_approx_attacker_counts_are_within_error_bounds(spark, data_dir, odd_dir):
    for folder in (str(data_dir / "sf0.1"), odd_dir):
        rows = run_sql(folder, EXACT_ATTACKER_COUNTS_SQL).to_pylist()
        exact = sorted(tuple(row.values()) for row in rows)
        approx = sorted(collect_multiset(reports.approx_attacker_counts(spark, folder)))
        assert [row[:3] for row in approx] == [row[:3] for row in exact]
        estimates, counts = (
            np.array([row[3:] for row in result]) for result in (approx, exact)
        )
        assert (np.abs(estimates - counts) <= np.maximum(2, 0.05 * counts)).all()


def assert_valid_caps(caps, features):
    assert sorted(row.feature for row in caps) == sorted(FEATURES)
    for name, num_attackers, max_value, cap, num_above_cap in caps:
        values = np.sort(features[name].to_numpy())
        assert (num_attackers, max_value, num_above_cap) == (
            len(values),
            values[-1],
            (values > cap).sum(),
        )
        last_index = len(values) - 1
        assert (
            values[math.floor(0.989 * last_index)]
            <= cap
            <= values[math.ceil(0.991 * last_index)]
        )


def test_approx_feature_caps_are_within_error_bounds(spark, data_dir, odd_dir):
    for folder in (str(data_dir / "sf0.1"), odd_dir):
        features = run_sql(folder, statement("attacker_features"))
        assert_valid_caps(
            scoring.approx_feature_caps(spark, folder).collect(), features
        )
    large_df = spark.range(200_000).selectExpr(
        *(f"hash(id, '{name}') AS {name}" for name in FEATURES)
    )
    assert_valid_caps(
        sketches.approx_feature_caps(large_df).collect(), large_df.toArrow()
    )


def test_approx_top_credentials_when_cardinality_exceeds_sketch_capacity(
    spark, data_dir
):
    # Synthetic credentials: one heavy hitter, pairs that collide when concatenated, pairs at
    # every frequency around the threshold, and a long tail.
    synthetic_df = spark.range(400_000).selectExpr(
        """CASE WHEN id % 3 = 0 THEN array('', '')
                WHEN id % 100 = 1 THEN array('1:🐝', 'b')
                WHEN id % 100 = 2 THEN array('1:', '🐝b')
                WHEN id < 60000 THEN array('user', string(floor(sqrt(id / 2))))
                ELSE array('rare', string(id)) END AS pair"""
    )
    generated_df = spark.read.parquet(str(data_dir / "sf0.1" / "auth_attempts.parquet"))
    for attempts in (
        synthetic_df.selectExpr("pair[0] AS username", "pair[1] AS password"),
        generated_df,
    ):
        exact = collect_multiset(attempts, "username", "password")
        total = exact.total()
        approx = {
            row[:2]: row[2:]
            for row in sketches.approx_top_credentials(attempts).collect()
        }
        assert {pair for pair, count in exact.items() if count >= 0.001 * total} <= set(
            approx
        )
        for pair, (estimate, total_attempts) in approx.items():
            assert exact[pair] >= 0.0005 * total >= abs(estimate - exact[pair])
            assert total_attempts == total
