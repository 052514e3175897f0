"""Keyed permutations of finite ranges using a balanced Feistel network with cycle walking."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import NamedTuple

ROUNDS = 10


def permute(
    value: int, domain_size: int, key: bytes, tweak: str, inverse: bool = False
) -> int:
    """Map ``value`` through the permutation of ``range(domain_size)`` for ``key`` and ``tweak``.

    The bit width is rounded up to an even number, and the network is reapplied until its output is
    in range (cycle walking). Setting ``inverse`` reverses the order of the halves and the rounds.
    """
    half_bits = max(((domain_size - 1).bit_length() + 1) // 2, 1)
    half_bytes = (half_bits + 7) // 8
    mask = 2**half_bits - 1
    keyed_hash = hashlib.shake_256(
        hashlib.sha256(key).digest() + f"{tweak}/{domain_size:x}/".encode()
    )
    step = -1 if inverse else 1
    while True:
        left, right = (value >> half_bits, value & mask)[::step]
        for round_idx in range(ROUNDS)[::step]:
            hasher = keyed_hash.copy()
            hasher.update(bytes([round_idx]) + right.to_bytes(half_bytes, "big"))
            left, right = right, left ^ (
                int.from_bytes(hasher.digest(half_bytes), "big") & mask
            )
        high, low = (left, right)[::step]
        value = high << half_bits | low
        if value < domain_size:
            return value


class FeistelCipher(NamedTuple):
    """Cipher that applies keyed permutations or their inverses."""

    key: bytes
    inverse: bool = False

    def fields(self, values: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Permute a tuple with one value per domain by encoding it as a mixed-radix integer."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = permute(
            rank, math.prod(map(len, domains)), self.key, tweak, self.inverse
        )
        fields = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            fields.append(domain[index])
        return fields[::-1]
