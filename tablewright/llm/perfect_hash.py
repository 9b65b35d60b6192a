"""A minimal perfect hash function, based on "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets"
(Limasset et al., 2017).

Each level is a bit array. A key that hashes to a bit without a collision sets it, and colliding keys move to the
next level. A key's index is the rank of its bit: the number of set bits before it. About 60% of the remaining keys
are placed at each level, so a lookup takes constant time on average, and the bit arrays take about 3.3 bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tablewright.llm.arrays import splitmix64, lengths_to_offsets

BITS_PER_KEY = 2
MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """``bits`` packs all levels into 64-bit words. ``bounds`` holds each level's bit offset, then the end offset."""

    bits: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash that maps distinct unsigned 64-bit keys to consecutive indices from 0."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = -(-BITS_PER_KEY * len(keys) // 64) * 64
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(bits, lengths_to_offsets([len(level) for level in levels]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self.bounds.tolist())):
            word, bit = np.divmod(
                start + _bit_positions(keys[pending], level, stop - start), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            indices[pending[is_set]] = (
                self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return indices

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys) + level) % size).astype(np.int64)
