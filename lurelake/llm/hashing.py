"""Vectorized 64-bit hashing of words and word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lurelake.llm.batches import text_bytes

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def chain(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each running hash with its next value. Both arguments must be unsigned."""
    mixed = (hashes + np.uint64(1)) * _SPLITMIX_GAMMA + values
    mixed ^= mixed >> 30
    mixed *= _SPLITMIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def word_hashes(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII ``separators`` and hash each word.

    Returns ``(hashes, bounds)``, where text ``i`` maps to ``hashes[bounds[i] : bounds[i + 1]]``.
    """
    data, offsets = text_bytes(pc.ascii_lower(texts))
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return _span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the hashes of each span's 8-byte chunks, seeded by their distance from the span's end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    offsets = np.repeat(starts - 8 * first_chunk, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining = (np.repeat(ends, chunk_counts) - offsets).astype(np.uint64)
    chunks = uint64_view[offsets] << 8 * (8 - np.minimum(remaining, 8))
    return np.add.reduceat(chain(remaining, chunks), first_chunk)
