"""A trie of sorted sets that supports batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tablewright.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)


@dataclass
class TrieNode:
    """A trie node. ``edge`` holds the elements between it and its parent, shared by every set in its subtree."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    ending: list[int] = field(default_factory=list)
    children: list[TrieNode] = field(default_factory=list)


class ProbeSets:
    """Query sets for a trie search, stored as one bitmap each. Elements must be less than ``universe_size``."""

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, universe_size: int
    ) -> None:
        self.sizes, self._universe = sizes, universe_size
        self._offsets = lengths_to_offsets([len(elements) for elements in sets])
        probe_ids = offsets_to_segment_ids(self._offsets)
        elements = np.concatenate(sets)
        self._sorted = probe_ids * universe_size + elements
        self._bits = np.zeros((len(sets), universe_size // 64 + 1), np.uint64)
        np.bitwise_or.at(self._bits, (probe_ids, elements >> 6), _bit_mask(elements))

    def count_after(self, probe_ids: np.ndarray, element: int) -> np.ndarray:
        return self._offsets[probe_ids + 1] - np.searchsorted(
            self._sorted, probe_ids * self._universe + element, "right"
        )

    def meet(
        self, probe_ids: np.ndarray, edge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the size and first element (0 if empty) of each probe's intersection with ``edge``."""
        word_starts = np.flatnonzero(mark_run_starts(edge >> 6))
        word_indices = edge[word_starts] >> 6
        intersection = self._bits[
            probe_ids[:, None], word_indices
        ] & np.bitwise_or.reduceat(_bit_mask(edge), word_starts)
        counts = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        first_nonzero = (intersection != 0).argmax(axis=1)
        word = intersection[np.arange(len(probe_ids)), first_nonzero]
        return counts, (
            word_indices[first_nonzero] * 64 + np.bitwise_count(~word & (word - 1))
        ) * (counts > 0)


def build_trie(sets: Sequence[np.ndarray], sizes: np.ndarray) -> TrieNode:
    """Build a path-compressed trie from ascending arrays. ``sizes`` also counts elements no probe can contain."""
    order = np.array(
        sorted(
            range(len(sets)), key=lambda set_id: sets[set_id].astype(">u4").tobytes()
        )
    )
    lengths = np.array([len(sets[set_id]) for set_id in order])
    prefix_lengths = np.array(
        [
            _common_prefix_length(sets[left], sets[right])
            for left, right in pairwise(order)
        ],
        np.int64,
    )
    roots: list[TrieNode] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
        node = TrieNode(
            sets[order[low]][parent_depth:depth],
            lengths[low:high].max() - depth,
            sizes[order[low:high]].min(),
        )
        siblings.append(node)
        split_points = low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)
        for start, stop in pairwise([low, *split_points, high]):
            if lengths[start] == depth:
                node.ending.append(order[start])
            else:
                stack.append((node.children, start, stop, depth))
    return roots[0]


def find_similar_sets(
    root: TrieNode,
    sizes: np.ndarray,
    probes: ProbeSets,
    threshold: Fraction,
    first_match_mask: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield stored set ids, each with the ids of the probes whose Jaccard similarity is at least ``threshold``.

    A probe's overlap with the path to a node is computed once for the whole subtree. The probe is pruned if it
    could not reach the threshold even by matching all of its own remaining elements, or those of the subtree's
    longest set. The search only considers pairs whose first common element is set in ``first_match_mask``.
    """

    def meets_threshold(overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (combined_sizes - overlap) * threshold.numerator
        )

    all_probe_ids = np.arange(len(probes.sizes))
    stack = [(root, all_probe_ids, np.zeros_like(all_probe_ids))]
    while stack:
        node, active_ids, overlap = stack.pop()
        if len(node.edge):
            edge_overlap, first_match = probes.meet(active_ids, node.edge)
            is_candidate = (
                (overlap > 0) | (edge_overlap == 0) | first_match_mask[first_match]
            )
            overlap = overlap + edge_overlap
            max_overlap = overlap + np.minimum(
                probes.count_after(active_ids, node.edge[-1]), node.longest_rest
            )
            is_candidate &= meets_threshold(
                max_overlap, probes.sizes[active_ids] + node.smallest_size
            )
            active_ids, overlap = active_ids[is_candidate], overlap[is_candidate]
        if len(active_ids):
            for set_id in node.ending:
                yield set_id, active_ids[
                    meets_threshold(overlap, probes.sizes[active_ids] + sizes[set_id])
                ]
            stack.extend((child, active_ids, overlap) for child in node.children)


def _bit_mask(elements: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (elements & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
