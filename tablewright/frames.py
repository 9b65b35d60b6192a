"""DataFrame utilities shared by all jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 32

Item = TypeVar("Item")
Result = TypeVar("Result")


def collect_metadata(
    frame: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect settings or schemas to the driver, raising instead of truncating if they exceed ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit:,} {description}; divide the work among several runs"
        )
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so Spark knows its size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def is_in_ids(column: str, ids: Iterable[int]) -> Column:
    """Build the equivalent of ``isin`` with a single JVM call instead of one per id."""
    id_literals = ", ".join(f"{value:d}L" for value in sorted(set(ids)))
    return F.expr(f"{column} IN ({id_literals})") if id_literals else F.lit(False)


def fingerprint(*key_cols: str, where: Column | None = None) -> Column:
    """Aggregate the rows' key columns into an order-independent checksum, or null if there are no rows."""
    hashes = (
        F.xxhash64(*key_cols) if where is None else F.when(where, F.xxhash64(*key_cols))
    )
    return F.when(
        F.count(hashes) > 0,
        F.format_string("%d/%x", F.count(hashes), F.bit_xor(hashes)),
    )


def repartition_small_scan(
    scan: DataFrame, key: str | Column, min_splits_per_core: int = 1
) -> DataFrame:
    """Repartition a small scan evenly by a unique ``key``; a scan with enough splits is returned unchanged."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= num_cores * min_splits_per_core
        else scan.repartition(num_cores, key)
    )


def repartition_subset(subset: DataFrame, scan: DataFrame, key: str) -> DataFrame:
    """Repartition a subset of a scan across all cores by a unique ``key``, as it may be skewed to a few splits."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return subset.repartition(
        num_cores * max(1, math.ceil(scan.rdd.getNumPartitions() / num_cores)), key
    )


def with_column_evaluated_once(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can reference without re-evaluating it.

    Predicate pushdown through a projection inlines the projected expression into the filter. Spark
    cannot push the filter below a generator, hence the single-element ``explode``.
    """
    return frame.select("*", F.explode(F.array(expr)).alias(name))


def explode_children(
    frame: DataFrame, container: Column, *, outer: bool = False
) -> DataFrame:
    """Explode a variant into one row per object member or array element, adding ``_pos``, ``_name`` and ``_child``.

    ``_name`` is null for array elements. With ``outer``, rows without children are kept with nulls. This
    is much cheaper than casting to a map or array and exploding that, which rebuilds every child.
    """
    tvf = frame.sparkSession.tvf
    explode = tvf.variant_explode_outer if outer else tvf.variant_explode
    return frame.lateralJoin(explode(container.outer()).toDF("_pos", "_name", "_child"))


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block; lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def get_latest_by_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order`` columns; nulls sort first.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in frame.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return (
        frame.groupBy(*keys).agg(latest_row.alias("_winner")).select(*keys, "_winner.*")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep plan analysis fast with many inputs."""
    if not frames:
        raise ValueError("there is nothing to union")
    if len(frames) == 1:
        return frames[0]
    middle = len(frames) // 2
    return union_all(frames[:middle]).unionByName(union_all(frames[middle:]))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark job per item from a thread pool, so that jobs on small tables share the cluster."""
    with ThreadPoolExecutor(
        min(spark.sparkContext.defaultParallelism, MAX_CONCURRENT_JOBS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
