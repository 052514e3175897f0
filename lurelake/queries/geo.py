"""Queries on IP addresses and geolocation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from lurelake.functions.addresses import ip_version, is_public_ip
from lurelake.operators import geo, threats
from lurelake.plans import geolocation
from lurelake.queries import STORE_NOW
from lurelake.schemas import GEO_RESPONSES, IP_RANGES
from lurelake.sources.store import Store
from lurelake.sources.tables import read_plain


def public_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each attacker's IP version and whether the address is publicly routable."""
    src_ip = col("src_ip")
    return Store(spark, folder).attackers.select(
        "ip_id",
        "src_ip",
        ip_version(src_ip).alias("ip_version"),
        is_public_ip(src_ip).alias("is_public"),
    )


def geo_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return attackers with public IPs that still need geolocation, in request batches."""
    return geo.build_lookup_batches(geo.geo_candidates(Store(spark, folder).attackers))


def lookup_country(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the most specific IP range and its country for attackers with an unknown country."""
    unresolved_attackers = geo.filter_unknown_country(
        Store(spark, folder).attackers
    ).select("ip_id", "src_ip")
    return geo.lookup_country(
        unresolved_attackers, read_plain(spark, folder, IP_RANGES)
    )


def country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find attackers whose country differs across the attacker, geolocation and IP range tables."""
    store = Store(spark, folder)
    ip_ranges = read_plain(spark, folder, IP_RANGES)
    return geo.find_country_conflicts(
        store.attackers, store.attacker_geolocation, ip_ranges
    )


def clean_geo_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the geolocation responses and deduplicate them by IP address."""
    return geo.clean_geo_responses(read_plain(spark, folder, GEO_RESPONSES))


def failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return lookup failure reasons and counts for attackers that still need geolocation."""
    candidates = geo.geo_candidates(Store(spark, folder).attackers)
    return geo.failed_lookups(candidates, read_plain(spark, folder, GEO_RESPONSES))


def geolocate_attackers(
    spark: SparkSession, folder: str, now: datetime = STORE_NOW
) -> DataFrame:
    """Run the geolocation job and return each location joined to its attacker's country and ISP."""
    store = Store(spark, folder).working_copy()
    geolocation.geolocate_attackers(
        store, read_plain(spark, folder, GEO_RESPONSES), now
    )
    attackers = store.attackers.groupBy("src_ip").agg(
        *(
            min_by(name, "ip_id").alias(f"attacker_{name}")
            for name in ("country", "isp")
        )
    )
    return store.attacker_geolocation.join(attackers, "src_ip", "left")


def attack_map(spark: SparkSession, folder: str) -> DataFrame:
    """Count attackers, sessions and successful logins per city, with coordinates."""
    store = Store(spark, folder)
    return threats.attack_map(
        store.attacker_geolocation, store.attackers, store.sessions, store.auth_attempts
    )
