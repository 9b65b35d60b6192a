"""Exact k-nearest-neighbour search for a batch of queries, using double-precision Euclidean distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import mark_run_starts, sorted_distinct

# Size budget for an intermediate array, in float64 elements.
MAX_MATRIX_CELLS = 1 << 20


def iter_matrices_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's indices and its vectors as rows of a float64 matrix."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in sorted_distinct(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, as_matrix(vectors.take(indices))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def find_nearest_pairs(
    queries: np.ndarray, points: np.ndarray, ids: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, point indices and distances for each query's ``count`` nearest points with distinct ``ids``.

    Ties are broken by the smaller id. A matrix product prunes points that are too far away even after allowing for
    its rounding error. Distances to the remaining candidates are computed from the vector differences.
    """
    kth = min(len(points), count + len(ids) - len(sorted_distinct(ids))) - 1
    tolerance = 8 * (points.shape[1] + 4) * np.finfo(np.float64).eps
    shifted = points - points[0]
    squared_norms = _squared_norms(shifted)
    block_size = MAX_MATRIX_CELLS // len(points) + 1
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size] - points[0]
        approx_scores = squared_norms - 2 * block @ shifted.T
        cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance * (
            squared_norms.max() + _squared_norms(block)
        )
        query_indices, point_indices = np.nonzero(~(approx_scores > cutoffs[:, None]))
        query_indices += start
        chunks = np.array_split(
            np.arange(len(point_indices)),
            len(point_indices) * points.shape[1] // MAX_MATRIX_CELLS + 1,
        )
        distances = np.sqrt(
            np.concatenate(
                [
                    _squared_norms(
                        points[point_indices[chunk]] - queries[query_indices[chunk]]
                    )
                    for chunk in chunks
                ]
            )
        )
        top_k = _top_k_per_query(query_indices, ids[point_indices], distances, count)
        yield query_indices[top_k], point_indices[top_k], distances[top_k]


def _top_k_per_query(
    query_indices: np.ndarray, ids: np.ndarray, distances: np.ndarray, count: int
) -> np.ndarray:
    order = np.lexsort([distances, ids, query_indices])
    order = order[mark_run_starts(query_indices[order]) | mark_run_starts(ids[order])]
    order = order[np.lexsort([distances[order], query_indices[order]])]
    return order[
        np.arange(len(order))
        - np.searchsorted(query_indices[order], query_indices[order])
        < count
    ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
