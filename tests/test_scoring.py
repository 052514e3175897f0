"""Test quantiles, clustering and the scoring job against brute-force NumPy implementations."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from lurelake.operators import features
from lurelake.queries import scoring
from lurelake.queries.statements import statement
from lurelake.schemas import CLUSTER_MODEL, FEATURES


def make_points_df(spark, points, **columns):
    table = pa.table(
        {"ip_id": np.arange(len(points)), **dict(zip(FEATURES, points.T)), **columns}
    )
    return spark.createDataFrame(table)


def make_synthetic_clusters(num_clusters, num_points, seed=0):
    rng = np.random.default_rng(seed)
    labels = np.arange(num_points) % num_clusters
    return 4 * np.eye(6)[labels] + 0.3 * rng.standard_normal((num_points, 6)), labels


def pairwise_distances(points, other_points):
    return np.sqrt(np.square(points[:, None] - other_points).sum(axis=2))


def reference_lloyd(points, centers, tolerance):
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centers).argmin(axis=1)
        clusters = [points[labels == label] for label in range(len(centers))]
        new_centers = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else center
                for cluster, center in zip(clusters, centers)
            ]
        )
        centers, shift = new_centers, np.square(new_centers - centers).sum()
        if shift <= tolerance:
            break
    return centers, labels, iteration


def compute_inertia(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)


def best_inertia(points, num_clusters):
    rng = np.random.default_rng(7)
    initializations = (
        rng.choice(points, num_clusters, replace=False) for _ in range(30)
    )
    return min(
        compute_inertia(points, reference_lloyd(points, centers, 0)[1])
        for centers in initializations
    )


def brute_force_silhouettes(points, labels):
    scores = np.zeros(len(points))
    for index, label in enumerate(labels):
        distances, same_cluster = (
            np.linalg.norm(points - points[index], axis=1),
            labels == label,
        )
        inter_dist = min(
            distances[labels == other].mean()
            for other in np.unique(labels[~same_cluster])
        )
        if same_cluster.sum() > 1:
            intra_dist = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            scores[index] = (inter_dist - intra_dist) / (
                max(intra_dist, inter_dist) or 1
            )
    return scores


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.1")


def test_features_do_not_overflow_on_large_session_counts(spark):
    activity_df = spark.sql(
        """SELECT 1 AS ip_id, TIMESTAMP_NTZ '2025-03-01 06:59:59' AS start_time,
                  9 AS duration_seconds, 40000000000 AS attempts, 10000000000 AS successes,
                  30000000000 AS commands"""
    )
    features_df = features.features_by(activity_df, "ip_id")
    assert features_df.first() == (1, 1, 0.25, 9 * 12 * 10**20, 12 * 10**20, 1, 1)
    with pytest.raises(SparkRuntimeException, match="total_commands does not fit"):
        features.with_bigint_totals(features_df, "total_commands").collect()
