"""A static lookup table from 128-bit keys to counts, backed by a minimal perfect hash function.

The function is a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017). Each key sets a bit at the
first level where it has no collision, and the rank of that bit is its slot. This uses about three bits per key.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from trustgauge.llm.arrays import lengths_to_offsets, mix64

_SLOTS_PER_KEY = 2


class CountTable:
    """An array-backed count table. Each key is a row of two 64-bit words, and the second is stored as its fingerprint."""

    ARRAYS = {
        "level_sizes": np.uint64,
        "bits": np.uint64,
        "fingerprints": np.uint64,
        "counts": np.uint32,
    }

    def __init__(
        self,
        level_sizes: np.ndarray,
        bits: np.ndarray,
        fingerprints: np.ndarray,
        counts: np.ndarray,
    ):
        self.level_sizes = level_sizes
        self.bits = bits
        self.fingerprints = fingerprints
        self.counts = counts
        self._bits_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountTable:
        """Build a table from `keys`, which must be distinct. Counts saturate at the uint32 maximum."""
        levels, pending = [], keys
        while len(pending):
            size = 64 * -(_SLOTS_PER_KEY * len(pending) // -64)
            positions = _hash_to_slot(pending, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view(np.uint64)
        level_sizes = np.array([len(level) for level in levels], np.uint64)
        table = cls(
            level_sizes,
            bits,
            np.empty(len(keys), np.uint64),
            np.empty(len(keys), np.uint32),
        )
        slots = table.slots(keys)
        table.fingerprints[slots] = keys[:, 1]
        table.counts[slots] = np.minimum(counts, np.iinfo(np.uint32).max)
        return table

    @classmethod
    def from_bytes(cls, buffers: Mapping[str, bytes]) -> CountTable:
        return cls(
            **{
                name: np.frombuffer(buffers[name], dtype)
                for name, dtype in cls.ARRAYS.items()
            }
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in self.ARRAYS}

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key that is not in the table maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word_index, bit_offset = np.divmod(
                level_start + _hash_to_slot(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word_index] << (63 - bit_offset).astype(np.uint64)
            is_set = (prefix_bits >> np.uint64(63)).astype(bool)
            slots[pending[is_set]] = (
                self._bits_before[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if it is not in the table. The false positive rate is 1 in 2^64."""
        slots = self.slots(keys)
        counts = np.zeros(len(keys), np.uint32)
        matches = np.flatnonzero(slots >= 0)
        matches = matches[self.fingerprints[slots[matches]] == keys[matches, 1]]
        counts[matches] = self.counts[slots[matches]]
        return counts


def _hash_to_slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)
    ).astype(np.int64)
