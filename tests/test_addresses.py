import ipaddress
import random

from pyspark.sql import functions as F

from lurelake.functions.addresses import (
    AddressPolicy,
    address_key,
    is_public_ip,
    network_key,
)
from lurelake.operators.geo import lookup_country
from lurelake.schemas import IP_RANGES
from lurelake.session import create_local_df
from tests.samples import make_df


def evaluate(spark, column_fn, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def expected_key(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return f"{address.version}{address:b}"


def test_address_key_matches_standard_library(spark):
    rng = random.Random(3)
    ipv6_groups = ["0", "1", "aB", "ffff", "00c1"] * 4 + [
        "",
        "",
        "",
        "1.2.3.4",
        "1.2.3",
        "12345",
        "g",
    ]
    texts = {
        ":".join(rng.choices(ipv6_groups, k=rng.randint(2, 9))) for _ in range(6000)
    }
    octets = ["0", "9", "10", "255", "256", "01", ""]
    texts |= {".".join(rng.choices(octets, k=rng.randint(3, 5))) for _ in range(1500)}
    texts |= {
        "",
        "::",
        "1.2.3.4\n",
        "::1\n",
        " 1.2.3.4",
        "1.2.3.4:22",
        "١.٢.٣.٤",
        "1:" * 5000,
    }
    keys = evaluate(spark, address_key, texts)
    assert keys == {text: expected_key(text) for text in texts}
    assert sum(key is not None for key in keys.values()) > 500


def test_is_public_ip_at_special_range_boundaries(spark):
    policy = AddressPolicy()

    def in_any_network(address, networks):
        return any(address in ipaddress.ip_network(network) for network in networks)

    boundary_addresses = []
    for block in map(
        ipaddress.ip_network, [*policy.routable, *policy.reserved, *policy.exempt]
    ):
        values = (int(block[0]) - 1, int(block[0]), int(block[-1]), int(block[-1]) + 1)
        boundary_addresses += [
            type(block[0])(value % 2**block.max_prefixlen) for value in values
        ]
    expected = {
        text: in_any_network(address, policy.exempt)
        or (
            in_any_network(address, policy.routable)
            and not in_any_network(address, policy.reserved)
        )
        for address in boundary_addresses
        for text in (address.compressed, address.exploded.upper())
    }
    assert evaluate(spark, is_public_ip, expected) == expected


def test_is_public_ip_classifies_known_addresses(spark):
    public = [
        "100.64.0.1",
        "172.32.0.1",
        "192.0.0.9",
        "3a00::1",
        "fec0::1",
        "2001:30::1",
    ]
    non_public = [
        "10.0.0.1",
        "224.0.0.1",
        "::1",
        "fe80::1",
        "::ffff:100.64.0.1",
        "01.2.3.4",
        "",
        None,
    ]
    expected = {**dict.fromkeys(public, True), **dict.fromkeys(non_public, False)}
    assert evaluate(spark, is_public_ip, expected) == expected


def test_is_public_ip_accepts_custom_policy(spark):
    policy = AddressPolicy(reserved=["100.64.0.0/10"], exempt=[])
    actual = evaluate(
        spark, lambda col: is_public_ip(col, policy), ["100.64.0.1", "10.0.0.1"]
    )
    assert actual == {"100.64.0.1": False, "10.0.0.1": True}


def test_network_key_requires_valid_cidr(spark):
    invalid = [
        "10.0.0.0",
        "10.0.0.0/33",
        "10.0.0.1/8",
        "10.0.0.0/",
        "/8",
        "::/129",
        "10.0.0.0/8/8",
    ]
    expected = {
        "0.0.0.0/0": "4",
        "10.0.0.0/7": "40000101",
        "::/0": "6",
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, network_key, expected) == expected


def test_lookup_uses_longest_prefix_match_with_and_without_broadcast(
    spark, settings, monkeypatch
):
    rng = random.Random(4)
    addresses = [
        ipaddress.IPv4Address(100 << 24 | rng.getrandbits(12)) for _ in range(150)
    ]
    addresses += [
        ipaddress.IPv6Address(0x3A << 120 | rng.getrandbits(12)) for _ in range(150)
    ]
    networks = {
        ipaddress.ip_network(
            (address, address.max_prefixlen - rng.randrange(10)), strict=False
        )
        for address in rng.sample(addresses, 60)
    } | {ipaddress.ip_network("::/0")}
    expected = {}
    for address in addresses:
        matching_networks = [network for network in networks if address in network]
        expected[str(address)] = str(
            max(matching_networks, key=lambda net: net.prefixlen, default="Unknown")
        )
    ranges_df = make_df(
        spark, IP_RANGES, [{"network": str(n), "country": str(n)} for n in networks]
    )
    addresses_df = create_local_df(
        spark, [(text,) for text in expected], "src_ip string"
    )
    for threshold in (10 * 2**20, -1):
        settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
        monkeypatch.setattr("lurelake.operators.joins.BROADCAST_BYTES", threshold)
        assert (
            dict(
                lookup_country(addresses_df, ranges_df)
                .select("src_ip", "country")
                .collect()
            )
            == expected
        )


def test_country_is_unknown_without_ip_ranges(spark):
    addresses_df = create_local_df(spark, [("100.64.0.1",)], "src_ip string")
    for ranges_df in (None, IP_RANGES.empty(spark)):
        assert lookup_country(addresses_df, ranges_df).collect() == [
            ("100.64.0.1", None, "Unknown")
        ]
