"""Attacker geolocation: country lookup by IP range and enrichment from a geolocation service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    expr,
    lower,
    max_by,
    size,
    struct,
)

from lurelake.functions.addresses import (
    AddressPolicy,
    address_key,
    is_public_ip,
    network_key,
)
from lurelake.functions.evaluation import with_column_no_pushdown
from lurelake.functions.numbers import require_between
from lurelake.functions.times import time_literal
from lurelake.operators.joins import broadcast_size_expr, lookup_join, salted_join
from lurelake.operators.numbering import with_row_numbers
from lurelake.schemas import ATTACKER_GEOLOCATION, UNKNOWN

LOOKUP_BATCH_SIZE = 100

# Maps the geolocation service's country names to those used in the IP range table.
COUNTRY_ALIASES = {"The Netherlands": "Netherlands"}

_GEO_COLUMNS = [
    name
    for name in ATTACKER_GEOLOCATION.columns
    if name not in ("src_ip", "updated_at")
]


def filter_unknown_country(attackers: DataFrame) -> DataFrame:
    return attackers.filter(f"country IS NULL OR country IN ('', '{UNKNOWN}')")


def geo_candidates(
    attackers: DataFrame, policy: AddressPolicy = AddressPolicy()
) -> DataFrame:
    """Return the attackers to geolocate: those with a public IP address and an unknown country."""
    return filter_unknown_country(attackers).filter(is_public_ip(col("src_ip"), policy))


def build_lookup_batches(
    candidates: DataFrame, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Assign candidates to lookup request batches, most recently seen first."""
    require_between("batch_size", batch_size, 1)
    order = [desc("last_seen"), "src_ip", "ip_id"]
    ranked = with_row_numbers(candidates.select("ip_id", "src_ip", "last_seen"), order)
    return ranked.selectExpr(
        "src_ip",
        "last_seen",
        "row_no",
        f"(row_no - 1) div {batch_size} + 1 AS batch_no",
    )


def lookup_country(addresses: DataFrame, ip_ranges: DataFrame | None) -> DataFrame:
    """Add ``network`` and ``country`` to each distinct row by longest prefix match on ``src_ip``.

    The country is Unknown if no range matches or the most specific match has no country.

    The range join runs as an equi-join: each address is truncated to every prefix length used by
    the ranges in its address family. Each range stays one row regardless of its size, and ranges
    may be nested.
    """
    if ip_ranges is None:
        return addresses.selectExpr(
            "*", "string(NULL) AS network", f"'{UNKNOWN}' AS country"
        )
    ranges = with_column_no_pushdown(
        ip_ranges.select("network", "country"), "_prefix", network_key(col("network"))
    ).filter("_prefix IS NOT NULL")
    # Collects at most 129 prefix lengths per address family, regardless of the range table's size.
    size_bytes, *lengths_by_family = (
        ip_ranges.selectExpr(
            "*", "try_cast(substring_index(network, '/', -1) AS int) AS bits"
        )
        .filter("bits BETWEEN 0 AND 128")
        .selectExpr(
            broadcast_size_expr("network", "country", "space(bits + 1)"),
            "collect_set(bits + 1) FILTER (WHERE NOT contains(network, ':'))",
            "collect_set(bits + 1) FILTER (WHERE contains(network, ':'))",
        )
        .first()
    )
    # The null prefix never matches a range; it keeps unmatched addresses in the output.
    ipv4, ipv6 = (
        ", ".join(
            [
                "string(NULL)",
                *(f"left(_key, {length})" for length in sorted(prefix_lengths)),
            ]
        )
        for prefix_lengths in lengths_by_family
    )
    columns = addresses.columns
    address_prefixes = addresses.withColumn(
        "_key", address_key(col("src_ip"))
    ).selectExpr(
        *columns,
        f"explode(if(startswith(_key, '4'), array({ipv4}), array({ipv6}))) AS _prefix",
    )
    return (
        lookup_join(address_prefixes, ranges, "_prefix", columns, size_bytes)
        .filter("_prefix IS NULL OR network IS NOT NULL")
        .groupBy(*columns)
        .agg(expr("min(struct(-nvl(length(_prefix), 0), network, country)) AS _range"))
        .selectExpr(
            *columns,
            "_range.network AS network",
            f"coalesce(nullif(_range.country, ''), '{UNKNOWN}') AS country",
        )
    )


def find_country_conflicts(
    attackers: DataFrame, locations: DataFrame, ip_ranges: DataFrame
) -> DataFrame:
    """Return attackers whose record, stored location and IP range disagree on the country.

    Known countries are never looked up again, so this check is how stale values are detected.
    Empty strings and Unknown (case-insensitive) are treated as missing.
    """
    columns = ["attacker_country", "location_country", "range_country"]
    countries = F.filter(
        array(*columns), lambda name: ~lower(name).isin("", UNKNOWN.lower())
    )
    attacker_df = attackers.selectExpr("ip_id", "src_ip", "country AS attacker_country")
    geo_df = locations.selectExpr("src_ip", "country AS location_country")
    return (
        lookup_country(
            salted_join(attacker_df, geo_df, "src_ip", ["ip_id"], "left"), ip_ranges
        )
        .withColumnRenamed("country", "range_country")
        .filter(size(array_distinct(countries)) > 1)
        .select("ip_id", "src_ip", *columns)
    )


def clean_geo_responses(responses: DataFrame) -> DataFrame:
    """Return the latest successful response per IP address, with defaults for missing values."""

    def coalesce_unknown(field: str) -> str:
        return f"coalesce(nullif(answer.{field}, ''), '{UNKNOWN}')"

    payload = struct(
        "country", "country_code", "city", "lat", "lon", "isp", "org", "as_name"
    )
    return (
        responses.filter("status = 'success' AND query_ip IS NOT NULL")
        .groupBy("query_ip")
        .agg(max_by(payload, "response_id").alias("answer"))
        .selectExpr(
            "query_ip AS src_ip",
            f"{coalesce_unknown('country')} AS country",
            "coalesce(answer.country_code, '') AS country_code",
            f"{coalesce_unknown('city')} AS city",
            "try_cast(answer.lat AS decimal(10,6)) AS latitude",
            "try_cast(answer.lon AS decimal(10,6)) AS longitude",
            f"{coalesce_unknown('isp')} AS isp",
            f"{coalesce_unknown('org')} AS organization",
            f"{coalesce_unknown('as_name')} AS asn",
        )
        .replace(COUNTRY_ALIASES, subset=["country"])
    )


def failed_lookups(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Count failed lookups by candidate IP address and error message."""
    message = expr("coalesce(message, 'lookup failed') AS message")
    return (
        responses.filter("status IS DISTINCT FROM 'success'")
        .groupBy(col("query_ip").alias("src_ip"), message)
        .agg(count("*").alias("failures"))
        .join(candidates.select("src_ip").distinct(), "src_ip")
    )


def detect_location_changes(
    stored: DataFrame, incoming: DataFrame, now: datetime
) -> DataFrame:
    """Return the incoming locations that are new or changed, with ``updated_at`` set to ``now``."""
    existing = stored.select("src_ip", struct(*_GEO_COLUMNS).alias("stored"))
    return (
        incoming.join(existing, "src_ip", "left")
        .filter(~struct(*_GEO_COLUMNS).eqNullSafe(col("stored")))
        .select("src_ip", *_GEO_COLUMNS, time_literal(now).alias("updated_at"))
    )


def detect_attacker_geo_changes(attackers: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``ip_id`` and the incoming country and ISP for attackers where either has changed."""
    stored = attackers.selectExpr("ip_id", "src_ip", "struct(country, isp) AS stored")
    joined = salted_join(
        stored, incoming.select("src_ip", "country", "isp"), "src_ip", ["ip_id"]
    )
    return joined.filter("struct(country, isp) != stored").select(
        "ip_id", "country", "isp"
    )


def with_lookup_status(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``outcome``: ``resolved`` if any lookup succeeded, else ``failed`` or ``unanswered``."""
    outcome = expr("if(any(status <=> 'success'), 'resolved', 'failed') AS outcome")
    outcomes = responses.groupBy(col("query_ip").alias("src_ip")).agg(outcome)
    joined = salted_join(candidates, outcomes, "src_ip", ["ip_id"], "left")
    return joined.fillna("unanswered", ["outcome"])
