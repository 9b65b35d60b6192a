"""Intersect many pairs of sorted lists with galloping search, and find their overlapping intervals.

Each side's lists are concatenated into one array, and all values in a pair are greater than those in earlier pairs.
A list holds the end offsets of contiguous intervals, and both lists in a pair end with the same value.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Each search resumes where the previous one ended, so searches within a list are sequential. Splitting lists into
# lanes of this length, processed in lockstep, bounds the number of iterations regardless of list length.
LANE_LENGTH = 32


class EndOffsetLists(NamedTuple):
    """Concatenated lists of end offsets. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


def intersect_intervals(
    a: EndOffsetLists, b: EndOffsetLists
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common end offsets and overlapping intervals, each as two sorted rows of indices into a and b."""
    a_is_shorter = np.diff(a.offsets) <= np.diff(b.offsets)
    partial_results = zip(
        _probe_long_lists(a, b, a_is_shorter),
        _probe_long_lists(b, a, ~a_is_shorter),
        strict=True,
    )
    # Both indices are non-decreasing in the result, so each row can be sorted independently.
    common, overlapping = (
        np.sort(np.hstack([from_a, from_b[::-1]]), kind="stable")
        for from_a, from_b in partial_results
    )
    return common, overlapping


def galloping_search(
    values: np.ndarray,
    targets: np.ndarray,
    start_indices: np.ndarray,
    last_indices: np.ndarray,
) -> np.ndarray:
    """Return each target's first index in ``[start, last]`` with a value >= the target. Such an index must exist."""
    low = start_indices.copy()
    high = start_indices.copy()
    stride = 1
    below_target = np.flatnonzero(values[high] < targets)
    while len(below_target):
        low[below_target] = high[below_target] + 1
        high[below_target] = np.minimum(
            high[below_target] + stride, last_indices[below_target]
        )
        below_target = below_target[values[high[below_target]] < targets[below_target]]
        stride = 2 * stride
    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        middle = (low[unresolved] + high[unresolved]) // 2
        is_below = values[middle] < targets[unresolved]
        low[unresolved[is_below]] = middle[is_below] + 1
        high[unresolved[~is_below]] = middle[~is_below]
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return high


def _probe_long_lists(
    short: EndOffsetLists, long: EndOffsetLists, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rank each selected short list's end offsets in its long list. Consecutive ranks bound an overlap range."""
    lengths = np.diff(short.offsets)[pair_mask]
    short_indices = concat_ranges(short.offsets[:-1][pair_mask], lengths)
    offsets = lengths_to_offsets(lengths)
    targets = short.values[short_indices]
    list_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(len(short_indices)) - offsets[list_ids]
    first_indices = long.offsets[:-1][pair_mask][list_ids]
    last_indices = long.offsets[1:][pair_mask][list_ids] - 1

    ranks = np.empty(len(short_indices), np.int64)
    lanes = np.flatnonzero(positions % LANE_LENGTH == 0)
    cursors = first_indices[lanes]
    for _ in range(LANE_LENGTH):
        ranks[lanes] = galloping_search(
            long.values, targets[lanes], cursors, last_indices[lanes]
        )
        lanes = lanes[positions[lanes] + 1 < lengths[list_ids[lanes]]]
        cursors, lanes = ranks[lanes], lanes + 1

    is_common = long.values[ranks] == targets
    overlap_starts = np.where(
        positions == 0, first_indices, np.roll(ranks + is_common, 1)
    )
    widths = ranks - overlap_starts + 1
    return np.stack([short_indices[is_common], ranks[is_common]]), np.stack(
        [np.repeat(short_indices, widths), concat_ranges(overlap_starts, widths)]
    )
