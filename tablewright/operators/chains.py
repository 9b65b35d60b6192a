"""Traverse chains in a static edge list by pointer jumping, in a logarithmic number of rounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import (
    cut_lineage,
    new_folder_path,
    staging_folder,
    materialize_parquet,
)

# Each round multiplies the traversed chain length by this factor.
HOPS_PER_ROUND = 4


def follow_chains(
    starts: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``start``, ``step`` and ``node`` for each node on the chain from each start node.

    ``starts`` has the key columns and ``start``. ``edges`` has the key columns, ``node`` and its single successor
    ``next``. Only edges with matching keys are followed. A chain ends at a node with no outgoing edge, or just
    before it would revisit a node.

    ``jumps`` maps each node to the one ``stride`` steps ahead. It is materialized as a table so that Spark knows
    its size: a checkpoint would inherit a size estimate that grows exponentially with each round.
    """
    visits = starts.select(
        *keys,
        "start",
        F.lit(0).cast("bigint").alias("step"),
        F.col("start").alias("node"),
    )
    jumps = edges.select(*keys, "node", "next")
    stride = 1
    with staging_folder(starts.sparkSession) as folder:
        while True:
            jumps = materialize_parquet(
                jumps.filter(F.col("next").isNotNull()), folder, f"jumps-{stride}"
            )
            visits = cut_lineage(
                _with_hops(visits, "node", jumps, keys)
                .select(
                    *keys, "start", "step", F.posexplode("hops").alias("hop", "node")
                )
                .filter(F.col("node").isNotNull())
                .groupBy(*keys, "start", "node")
                .agg(
                    F.min(F.col("step") + F.col("hop").cast("bigint") * stride).alias(
                        "step"
                    )
                )
            )
            stride *= HOPS_PER_ROUND
            if visits.filter(F.col("step") == stride - 1).isEmpty():
                return visits
            last_hop = F.col("hops")[HOPS_PER_ROUND - 1].alias("next")
            jumps = _with_hops(jumps, "next", jumps, keys).select(
                *keys, "node", last_hop
            )


def find_chain_ends(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return only the last row of :func:`follow_chains` for each start node. Every node must be a start node.

    Each node keeps one row and repeatedly advances its pointer to that of the node it has reached. This never
    terminates for chains that enter a cycle, so only those fall back to a full traversal.
    """
    first_hops = nodes.select(*keys, "start").join(
        edges.withColumnRenamed("node", "start"), [*keys, "start"], "left"
    )
    pointers = first_hops.selectExpr(
        *keys,
        "start",
        "nvl(next, start) AS node",
        "bigint(next IS NOT NULL) AS step",
        "next IS NULL AS ended",
    )
    folder = new_folder_path(nodes.sparkSession, "chains")
    active_counts = []
    while True:
        pointers = materialize_parquet(pointers, folder, f"reach-{len(active_counts)}")
        ended = pointers.filter("ended")
        active = pointers.filter("NOT ended")
        active_counts.append(active.count())
        if active_counts[-1] in (0, *active_counts[:-1]):
            break
        advanced = active.join(
            pointers.toDF(*keys, "node", "_node", "_step", "_ended"), [*keys, "node"]
        )
        pointers = ended.union(
            advanced.selectExpr(*keys, "start", "_node", "step + _step", "_ended")
        )
    if not active_counts[-1]:
        return ended.drop("ended")
    visits = follow_chains(active, edges, keys).groupBy(*keys, "start")
    return ended.drop("ended").union(
        visits.agg(F.max_by("node", "step"), F.max("step"))
    )


def with_is_last(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_last``. Each row emits a marker for the previous step, so no chain is shuffled into a single partition."""
    is_current_step = F.col("back") == 0
    return (
        visits.withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy(*keys, "start", (F.col("step") - F.col("back")).alias("step"))
        .agg(
            F.max(F.when(is_current_step, F.col("node"))).alias("node"),
            F.bool_and(is_current_step).alias("is_last"),
        )
        .filter(F.col("step") >= 0)
    )


def _with_hops(
    df: DataFrame, node_column: str, jumps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``hops``: the node in ``node_column`` and the target of each successive jump, null past the chain's end.

    A chain that has ended keeps its last node as the join key, which avoids skew on null keys.
    """
    hop_columns = [node_column]
    for hop in range(1, HOPS_PER_ROUND):
        df = df.withColumn("_here", F.coalesce(*reversed(hop_columns)))
        hop_columns.append(f"_hop_{hop}")
        df = df.join(
            jumps.toDF(*keys, "_here", hop_columns[-1]), [*keys, "_here"], "left"
        )
    return df.withColumn("hops", F.array(*hop_columns)).drop("_here", *hop_columns[1:])
