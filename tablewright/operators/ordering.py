"""Running totals that scale to large or skewed groups.

A window function sends all rows of a group to one task. To avoid that, rows are range-partitioned
evenly; each partition is summed independently, then offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.workspace import cut_lineage


def with_exclusive_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over the preceding rows with the same keys.

    Keys must be non-null, and ``order`` must be unique within each key. Range boundaries are sampled,
    so the partitioned rows are materialized to give both sides of the join the same partition IDs.
    """
    partitioned = df.withColumn("_amount", amount.cast("bigint")).repartitionByRange(
        *keys, *order
    )
    partitioned = cut_lineage(partitioned.withColumn("_range", F.spark_partition_id()))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *keys, "_range", _exclusive_running_sum(keys, ["_range"]).alias("_carried")
        )
    )
    total = F.col("_carried") + _exclusive_running_sum([*keys, "_range"], order)
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, total.alias(name)
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a zero-based row number within each key."""
    return with_exclusive_running_total(df, keys, order, F.lit(1), name)


def _exclusive_running_sum(keys: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
