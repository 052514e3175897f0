"""Native column expressions for IPv4 and IPv6 addresses.

Addresses are normalized to a *key*: the IP version digit followed by a 32- or 128-character bit
string. Equivalent notations produce the same key, so network membership is a prefix match.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    get,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    repeat,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from lurelake.functions.evaluation import evaluate_once

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED_QUAD = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV6_GROUP = rf"(?:{_DOTTED_QUAD}\z|\p{{XDigit}}{{1,4}})"
_IPV6_GROUPS = rf"{_IPV6_GROUP}(?::{_IPV6_GROUP}){{0,7}}"
_IPV4 = rf"^{_DOTTED_QUAD}\z"
_IPV6_SHAPE = rf"^(?:{_IPV6_GROUPS})?(?:::(?:{_IPV6_GROUPS})?)?\z"


@dataclass(frozen=True)
class AddressPolicy:
    """An address is public if it is ``exempt``, or if it is ``routable`` and not ``reserved``.

    The defaults follow the IANA special-purpose address registries. Shared address space
    (100.64.0.0/10) is not reserved here, so it is treated as public.
    """

    routable: Sequence[str] = ("0.0.0.0/0", "2000::/3", "fec0::/10")
    reserved: Sequence[str] = (
        "0.0.0.0/8",
        "10.0.0.0/8",
        "127.0.0.0/8",
        "169.254.0.0/16",
        "172.16.0.0/12",
        "192.0.0.0/24",
        "192.0.2.0/24",
        "192.168.0.0/16",
        "198.18.0.0/15",
        "198.51.100.0/24",
        "203.0.113.0/24",
        "224.0.0.0/3",
        "2001::/23",
        "2001:db8::/32",
        "2002::/16",
    )
    exempt: Sequence[str] = (
        "192.0.0.9/32",
        "192.0.0.10/32",
        "2001:1::1/128",
        "2001:1::2/128",
        "2001:3::/32",
        "2001:4:112::/48",
        "2001:20::/27",
    )


def address_key(text: Column) -> Column:
    """Return the key for an IP address, or null if invalid (e.g. it has a port or whitespace)."""
    return when(text.rlike(_IPV4), concat(lit("4"), _ipv4_to_bits(text))).when(
        text.rlike(_IPV6_SHAPE), concat(lit("6"), _ipv6_to_bits(text))
    )


def network_key(cidr: Column) -> Column:
    """Return the key prefix shared by all addresses in a CIDR network.

    Returns null for invalid CIDR notation, including a network with host bits set.
    """
    prefix_len = regexp_extract(cidr, r"^[^/]+/(\d{1,3})\z", 1).try_cast("int") + 1

    def extract_prefix(key: Column) -> Column:
        is_network = (prefix_len <= length(key)) & ~substr(
            key, prefix_len + 1
        ).contains("1")
        return when(is_network, left(key, prefix_len))

    return evaluate_once(address_key(substring_index(cidr, "/", 1)), extract_prefix)


def ip_version(text: Column) -> Column:
    """4 or 6; null if the text is not an address."""
    return substring(address_key(text), 1, 1).cast("int")


def is_public_ip(text: Column, policy: AddressPolicy = AddressPolicy()) -> Column:
    """Return whether the text is a publicly routable IP address. Never null."""
    pattern = f"^(?:{_network_prefix_pattern(policy.exempt)}|(?!{_network_prefix_pattern(policy.reserved)}){_network_prefix_pattern(policy.routable)})"
    return coalesce(address_key(text).rlike(pattern), lit(False))


def _network_prefix_pattern(networks: Sequence[str]) -> str:
    """Build a regex matching the key prefix of any of ``networks``."""
    prefixes = [
        f"{network.version}{network.network_address:b}"[: network.prefixlen + 1]
        for network in map(ipaddress.ip_network, networks)
    ]
    return f"(?:{'|'.join(prefixes)})" if prefixes else "(?!)"


def _ipv4_to_bits(text: Column) -> Column:
    octets = split(text, r"\.").cast("array<bigint>")
    return array_join(transform(octets, lambda octet: lpad(F.bin(octet), 8, "0")), "")


def _ipv6_group_to_bits(group: Column) -> Column:
    return when(group.contains("."), _ipv4_to_bits(group)).when(
        group != "", lpad(conv(group, 16, 2), 16, "0")
    )


def _ipv6_to_bits(text: Column) -> Column:
    """Convert an IPv6 address to a bit string, expanding ``::`` to one or more zero groups."""

    def part_to_bits(part: Column) -> Column:
        return array_join(transform(split(part, ":"), _ipv6_group_to_bits), "")

    def expand_zeros(parts: Column) -> Column:
        head, tail = parts[0], get(parts, 1)
        num_zeros = 128 - length(head) - length(tail)
        return when(tail.isNull() & (length(head) == 128), head).when(
            num_zeros >= 16, concat(head, repeat(lit("0"), num_zeros), tail)
        )

    return evaluate_once(transform(split(text, "::"), part_to_bits), expand_zeros)
