"""Queries on attacker behaviour: features, risk scores and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from lurelake.operators import clusters, entities, features, geo, sketches
from lurelake.operators.events import valid_events
from lurelake.operators.kmeans import fit_kmeans
from lurelake.operators.numbering import top_n
from lurelake.plans import scoring
from lurelake.plans.scoring import Population
from lurelake.schemas import CLUSTER_MODEL, FEATURES, IP_RANGES
from lurelake.session import materialize, create_local_df
from lurelake.sources.logs import read_log_table
from lurelake.sources.models import load_model
from lurelake.sources.store import Store
from lurelake.sources.tables import read_plain


def attacker_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six scoring features, weighting each session by attempts times commands."""
    return features.with_bigint_totals(
        _load_features(spark, folder, weighted=True), "total_commands"
    )


def attacker_features_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six unweighted features, counting each session, attempt and command once."""
    unweighted_df = _load_features(spark, folder, weighted=False)
    return features.with_bigint_totals(
        unweighted_df, "total_duration", "total_commands"
    )


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each active attacker's risk score (0 to 100) and its three components."""
    scored_df = features.with_risk_scores(Population(Store(spark, folder)).features)
    return scored_df.select("ip_id", "src_ip", *features.RISK_WEIGHTS, "risk_score")


def capped_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features, each capped at its exact 99th percentile."""
    return Population(Store(spark, folder)).capped.select("ip_id", *FEATURES)


def approx_feature_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature's 99th percentile with a quantile sketch."""
    return sketches.approx_feature_caps(Population(Store(spark, folder)).features)


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the capped, standardised features used for clustering."""
    return Population(Store(spark, folder)).points


def kmeans_clusters(
    spark: SparkSession, folder: str, count: int = clusters.DEFAULT_COUNT
) -> DataFrame:
    """Return each attacker's k-means cluster and distance to its center (best of ten restarts)."""
    population = Population(Store(spark, folder))
    model = []
    if size := population.size:
        (fit,) = fit_kmeans(population.points, [min(count, size)])
        model = clusters.as_clusters(population.scaler, fit.centers)
    assignments = population.capped.withColumn(
        "nearest", clusters.nearest_cluster(model)
    )
    return assignments.selectExpr(
        "ip_id", "nearest.cluster_group", "sqrt(nearest.squared) AS distance"
    )


def select_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means for k = 3, 4 and 5, and flag the fit with the best silhouette score."""
    population = Population(Store(spark, folder))
    candidates = clusters.fit_candidates(
        population.capped, population.scaler, population.size
    )
    return clusters.describe_candidates(spark, candidates)


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute silhouette scores for the stored cluster assignments using current features."""
    store = Store(spark, folder)
    labels = store.attackers.select("ip_id", "cluster_group")
    points = materialize(Population(store).points.join(labels, "ip_id"))
    return clusters.stored_cluster_silhouettes(points)


def refit_saved_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the saved cluster centers on current features and return the updated clusters."""
    model, fit = scoring.refit_model(Store(spark, folder).working_copy())
    rows = [
        (cluster.label, size, fit.iterations, *cluster.center)
        for cluster, size in zip(model, fit.sizes.tolist())
    ]
    schema = (
        f"cluster_group bigint, attackers bigint, rounds int, {clusters.CENTER_COLUMNS}"
    )
    return create_local_df(spark, rows, schema)


def score_attackers_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job with a newly trained model and return the attackers."""
    store = Store(spark, folder).working_copy()
    return _scored_attackers(
        store, scoring.score_attackers(store, f"{store.root}/new_model")
    )


def score_attackers_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job with the saved model and return the attackers."""
    store = Store(spark, folder).working_copy()
    return _scored_attackers(store, scoring.score_attackers(store))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each cluster after rescoring: size, new members, median features and top country."""
    store = Store(spark, folder)
    population = Population(store)
    model = []
    if population.size >= scoring.FEWEST_TO_SCORE:
        model = population.usable(load_model(store.table(CLUSTER_MODEL)))
    previous_assignments = store.attackers.selectExpr(
        "ip_id", "country", "cluster_group AS previous_group"
    )
    members = population.clustered(model).select("ip_id", "cluster_group", "uncapped.*")
    return clusters.cluster_profiles(
        materialize(members.join(previous_assignments, "ip_id")),
        [cluster.label for cluster in model],
    )


def log_to_risk_ranking(
    spark: SparkSession, folder: str, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` attackers by risk score, computed directly from the raw log."""
    activity = entities.build_session_activity(
        valid_events(read_log_table(spark, folder))
    )
    scored_df = features.with_risk_scores(
        materialize(features.features_by(activity, "src_ip"))
    )
    metric_columns = ["risk_score", "total_sessions", "total_commands", "success_rate"]
    sort_order = [desc("risk_score"), desc("total_sessions"), "src_ip"]
    ranked_df = top_n(scored_df.select("src_ip", *metric_columns), sort_order, limit)
    ranked_df = features.with_bigint_totals(ranked_df, "total_commands")
    enriched_df = geo.lookup_country(ranked_df, read_plain(spark, folder, IP_RANGES))
    return enriched_df.select("row_no", "src_ip", "country", *metric_columns)


def _load_features(spark: SparkSession, folder: str, weighted: bool) -> DataFrame:
    store = Store(spark, folder)
    return features.attacker_features(
        store.attackers, store.sessions, store.auth_attempts, store.commands, weighted
    )


def _scored_attackers(store: Store, scored_count: int) -> DataFrame:
    active_attackers = (
        store.sessions.select("ip_id")
        .distinct()
        .withColumn("active", lit(scored_count > 0))
    )
    return store.attackers.join(active_attackers, "ip_id", "left").selectExpr(
        "ip_id", "src_ip", "active IS TRUE AS scored", "risk_score", "cluster_group"
    )
