"""Hash-prefix trees, based on "LSH Forest: Self-Tuning Indexes for Similarity Search" (Bawa et al., 2005).

Each tree hashes a point to a bit signature, with one bit per random hyperplane. A tree is stored as a sorted array
of signatures, so the points under a node form a contiguous range. A query descends to its longest matching prefix
in each tree, then shortens the prefix across all trees, one bit at a time, until the ranges hold enough candidates.

Each signature is prefixed with its tree index, so all trees share one sorted array.
"""

from __future__ import annotations

import numpy as np

HASH_BITS = 48


class Hyperplanes:
    """Random hyperplanes for all trees. Each passes through ``centre`` to split nearby points roughly in half."""

    def __init__(self, centre: np.ndarray, num_trees: int, seed: int) -> None:
        self._centre = centre
        self._normals = np.random.default_rng(seed).standard_normal(
            (num_trees, len(centre), HASH_BITS)
        )

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the signatures of the vectors, with one row per vector and one column per tree."""
        offsets = vectors - self._centre
        directions = offsets / np.abs(offsets).max(axis=1, keepdims=True).clip(1e-300)
        packed_bits = np.zeros((len(vectors), len(self._normals), 8), np.uint8)
        for tree, normals in enumerate(self._normals):
            packed_bits[:, tree, : HASH_BITS // 8] = np.packbits(
                directions @ normals > 0, axis=1
            )
        return (
            packed_bits.view("<i8")[..., 0] | np.arange(len(self._normals)) << HASH_BITS
        )


class LshForest:
    """An LSH index stored as a sorted array of point signatures."""

    def __init__(self, signatures: np.ndarray) -> None:
        self._strings = np.sort(signatures, axis=None)

    def levels(
        self, signatures: np.ndarray, per_tree: float, at_least: int
    ) -> np.ndarray:
        """Return each query's longest prefix length that averages at least ``per_tree`` candidates per tree, or 0.

        Some tree must also yield ``at_least`` candidates. Each tree's contribution to the average is capped at a
        small multiple of ``per_tree``, so a few dense nodes cannot end the ascent early for the other trees.
        """
        if not len(self._strings):
            return np.zeros(len(signatures), np.int64)
        levels = self._longest_matches(signatures).max(axis=1)
        active = np.flatnonzero(levels)
        while len(active):
            starts, stops = find_index_ranges(
                self._strings, *prefix_bounds(signatures[active], levels[active, None])
            )
            counts = stops - starts
            mean_candidates = np.minimum(counts, 4 * per_tree).mean(axis=1)
            active = active[
                (mean_candidates < per_tree) | (counts.max(axis=1) < at_least)
            ]
            levels[active] -= 1
            active = active[levels[active] > 0]
        return levels

    def _longest_matches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's longest prefix match length. Only its neighbours in sorted order need checking."""
        positions = np.searchsorted(self._strings, signatures)
        return np.maximum(
            *(
                common_prefix_lengths(
                    self._strings.take(positions + step, mode="clip"), signatures
                )
                for step in (-1, 0)
            )
        )


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of signatures, or 0 if they belong to different trees."""
    suffix_lengths = np.frexp((left ^ right).astype(np.float64))[1]
    return np.maximum(0, HASH_BITS - suffix_lengths.astype(np.int64))


def prefix_bounds(
    signatures: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum signatures that share the first ``levels`` bits of each input."""
    suffix_mask = (1 << (HASH_BITS - levels)) - 1
    return signatures & ~suffix_mask, signatures | suffix_mask


def find_index_ranges(
    sorted_values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the values in each inclusive range ``[low, high]``."""
    return np.searchsorted(sorted_values, lows), np.searchsorted(
        sorted_values, highs, "right"
    )
