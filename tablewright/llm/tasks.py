"""Helpers for passing text to Python workers in size-bounded slices.

Unless the session already configures the Arrow batch size, it is lowered to the slice size. Spark's default is
16 times larger, and both the JVM and the worker hold several off-heap copies of each batch.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.arrays import bounded_slices
from tablewright.llm.relational import with_struct_fields
from tablewright.session import register_pickle_by_value

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 4 << 20
# Fixed overhead added to each row's size, which caps a slice at 65,536 rows per 4 MiB.
ROW_BYTES = 64
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | list]


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slice_by_size(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_BYTES`` bytes or elements, keeping values whole."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return bounded_slices(lengths.to_numpy().astype(np.int64) + ROW_BYTES, SLICE_BYTES)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    )


def with_computed_columns(
    frame: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``input_column``.

    Only ``input_column`` is sent to Python; the other columns stay in the JVM.
    """
    to_batch = _make_batch_factory(frame.sparkSession, schema)

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for values in batches:
            for row_slice in slice_by_size(values):
                yield to_batch(compute(values[row_slice])).to_struct_array()

    return with_struct_fields(frame, compute_columns(input_column))


def map_partitions(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``work``, which yields lists of columns matching ``schema``."""
    to_batch = _make_batch_factory(frame.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from map(to_batch, work(batches))

    return frame.mapInArrow(process_partition, schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group to produce columns matching ``schema``. The caller must bound the group size."""
    to_batch = _make_batch_factory(frame.sparkSession, schema)
    return frame.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([to_batch(work(group))]), schema
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each allocator would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _make_batch_factory(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    register_pickle_by_value()
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(column, data_type: pa.DataType) -> pa.Array:
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return lambda columns: pa.record_batch(
        list(map(to_array, columns, arrow_schema.types)), schema=arrow_schema
    )
