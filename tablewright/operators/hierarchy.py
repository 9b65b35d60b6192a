"""Flatten recursively nested arrays of any depth into one parent-child table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import to_pointer
from tablewright.operators.walk import COMPILED_LEVELS, ELEMENT_STEP, walk


def flatten_hierarchy(documents: DataFrame, children_field: str) -> DataFrame:
    """Return one row per object in the ``children_field`` array, recursing from the root.

    ``node_path`` is the dot-separated array positions leading to the ``element``; ``parent_path`` is null at
    ``depth`` 1.
    """
    children_pointer = to_pointer([children_field])
    depth = F.expr("CAST(length(shape) DIV 2 AS int)")
    objects = walk(
        documents,
        kinds=["object"],
        include_root=False,
        facts={"element": "{value}"},
        levels=2 * COMPILED_LEVELS,
    )
    nodes = objects.filter(
        F.col("route") == F.repeat(F.lit(children_pointer + ELEMENT_STEP), depth)
    )
    node_path = F.array_join(
        F.regexp_extract_all("pointer", F.lit("/[^/]*/([^/]*)"), 1), "."
    )
    return nodes.select(
        *[name for name in documents.columns if name != "doc"],
        node_path.alias("node_path"),
        F.when(depth > 1, F.regexp_replace(node_path, r"\.\d+$", "")).alias(
            "parent_path"
        ),
        depth.alias("depth"),
        "element",
    )


def with_subtree_totals(
    nodes: DataFrame, key_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Add ``subtree_size`` and ``subtree_total``, aggregated over each node and all of its descendants."""
    attribute_cols = [
        name for name in nodes.columns if name not in (*key_cols, "node_path")
    ]
    level = F.col("_level")
    contributions = nodes.withColumn(
        "_level", F.explode(F.sequence(F.lit(1), "depth"))
    ).select(
        *key_cols,
        F.expr("substring_index(node_path, '.', _level)").alias("node_path"),
        F.when(level == F.col("depth"), F.struct(*attribute_cols)).alias("_own"),
        F.coalesce(amount_col, F.lit(0)).alias("_amount"),
    )
    totals = contributions.groupBy(*key_cols, "node_path").agg(
        F.first("_own", ignorenulls=True).alias("_own"),
        F.count("*").alias("subtree_size"),
        F.sum("_amount").alias("subtree_total"),
    )
    return totals.select(
        *key_cols, "node_path", "_own.*", "subtree_size", "subtree_total"
    )
