"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tasks import Columns, map_partitions
from tablewright.workspace import new_folder_path, materialize_parquet

EDGES_AT_ONCE = 1_000_000
STAR_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two non-null integer columns. Two steps alternate, as in "Connected Components in
    MapReduce and Beyond" (Kiveris et al., 2014): each task contracts its local edges into stars, and then
    every edge is redirected to the parent of its smaller endpoint. Neither step adds edges. The centre of a
    large star is only used in aggregations or in a join of two materialized tables, where Spark splits
    skewed partitions.
    """
    folder = new_folder_path(edges.sparkSession, "components")
    # Also build stars before the first shuffle, so even a high-degree node has one edge to a smaller node per task.
    edges = map_partitions(edges, _build_local_stars, STAR_EDGE_SCHEMA)
    for iteration in count():
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize_parquet(
            map_partitions(partitioned_edges, _build_local_stars, STAR_EDGE_SCHEMA),
            folder,
            f"stars-{iteration}",
        )
        unconverged = materialize_parquet(
            _find_unconverged_nodes(stars), folder, f"unsettled-{iteration}"
        )
        if unconverged.isEmpty():
            return stars.distinct()
        edges = stars.join(unconverged, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def build_stars(endpoints: np.ndarray) -> Columns:
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            label_components(len(nodes), *node_indices.reshape(endpoints.shape))
        ]
        return nodes[nodes != roots], roots[nodes != roots]

    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(endpoints.shape[1] for endpoints in edge_buffer) >= EDGES_AT_ONCE:
            yield build_stars(np.hstack(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield build_stars(np.hstack(edge_buffer))


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return each node (``root``) with multiple parents or both a parent and a child, and its smallest ``parent``."""
    null_parent = F.lit(None).cast("bigint")
    endpoints = F.array(
        F.struct(F.col("node").alias("root"), F.col("root").alias("above")),
        F.struct(F.col("root"), null_parent.alias("above")),
    )
    return (
        stars.select(F.inline(endpoints))
        .groupBy("root")
        .agg(
            F.min("above").alias("parent"),
            F.max("above").alias("other"),
            F.bool_or(F.isnull("above")).alias("inner"),
        )
        .filter(
            F.col("parent").isNotNull()
            & (F.col("inner") | (F.col("parent") != F.col("other")))
        )
        .select("root", "parent")
    )
