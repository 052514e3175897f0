"""PartEnum signatures (Arasu et al., 2006) for candidate generation in set similarity joins.

Sets are assigned to bands by the bit length of their size, and two sets are matched in the smaller
set's band. Within a band, the similarity threshold bounds their Hamming distance (the number of
differing elements). The hash domain is partitioned into groups, and each group into three parts. A
signature hashes a set's elements in two of a group's parts, so it takes one differing element to
invalidate any signature of a group and two to invalidate them all.

Prefix filtering avoids emitting every signature. All sets in a band rank signatures the same way,
by descending element count, and each stops once invalidating its prefix would take more differences
than the threshold allows. Whichever of two similar sets stops first therefore has a signature that
the other also emits. This excludes the nearly empty signatures that unrelated sets would share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lurelake.llm.hashing import chain

# The band is encoded in the signature's low bits.
BANDS = 32

_PARTS = 3
_FULL = 3


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent / 100``."""

    percent: int

    def shared_at_least(self, band: int) -> int:
        """Return the number of signatures two similar sets are guaranteed to share in their band.

        Sets emit a few more signatures than a single match requires. This allows sets that share
        only a coincidental signature or a short passage to be pruned without comparing them.
        """
        return 1 + self._most_differences(2**band // 2) // 4

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return the signatures of a set of ascending 64-bit hashes, for every band in which it
        could match a similar but non-identical set.
        """
        size = len(elements)
        min_match_size = -(-size * self.percent // 100)
        band_signatures = [np.empty(0, np.uint64)]
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            if max_distance := self._most_differences(min(size, 2**band - 1)):
                band_signatures.append(
                    self._sign(
                        elements, band, max_distance + self.shared_at_least(band)
                    )
                )
        return np.concatenate(band_signatures).view(np.int64)

    def _most_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _sign(
        self, elements: np.ndarray, band: int, target_distance: int
    ) -> np.ndarray:
        """Return the signature prefix that takes ``target_distance`` differences to invalidate."""
        max_target_distance = self._most_differences(
            2**band - 1
        ) + self.shared_at_least(band)
        num_groups = (2 * max_target_distance + 2) // 3
        part_ids = (((elements >> 32) * (num_groups * _PARTS)) >> 32).astype(np.intp)
        part_sums = np.zeros(num_groups * _PARTS, np.uint64)
        np.add.at(part_sums, part_ids, elements)
        subset_sums = _leave_one_out(part_sums)
        capped_counts = _leave_one_out(
            np.bincount(part_ids, minlength=len(part_sums))
        ).clip(max=_FULL)

        order_in_group = np.argsort(-capped_counts, axis=1, kind="stable")
        distance_increments = np.zeros(capped_counts.shape, np.intp)
        distance_increments[
            np.arange(num_groups)[:, None], order_in_group[:, [0, -1]]
        ] = 1
        ranking = np.argsort(-capped_counts, axis=None, kind="stable")
        prefix = ranking[
            : np.searchsorted(
                distance_increments.take(ranking).cumsum(), target_distance
            )
            + 1
        ]
        return chain(prefix.astype(np.uint64), subset_sums.take(prefix)) * BANDS + band


def _leave_one_out(part_totals: np.ndarray) -> np.ndarray:
    """Return each group's sums with one part excluded at a time."""
    parts = part_totals.reshape(-1, _PARTS)
    return parts.sum(axis=1, keepdims=True) - parts
