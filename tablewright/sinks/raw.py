"""Store raw data as files: response bodies partitioned by run, and documents in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.frames import create_local_frame
from tablewright.workspace import child_path, glob_paths

NAME_PARTITION_COLUMNS = ("tenant", "schema_name", "endpoint_name")
RUN_PARTITION_COLUMNS = (*NAME_PARTITION_COLUMNS, "run_id")

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def write_raw(
    rows: DataFrame, root: str, partition_columns: Sequence[str] = RUN_PARTITION_COLUMNS
) -> None:
    """Write rows partitioned by run, without a shuffle. Only partitions present in ``rows`` are overwritten."""
    rows.write.partitionBy(*partition_columns).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(root)


def read_raw_rows(
    spark: SparkSession, root: str, schema: StructType | str, run_id: int | None = None
) -> DataFrame:
    """Read all raw rows, or a single run's rows without listing the files of other runs.

    The explicit schema keeps partition values such as ``007`` as strings. Null names are restored to empty strings.
    """
    partition_globs = (
        []
        if run_id is None
        else [*[f"{name}=*" for name in NAME_PARTITION_COLUMNS], f"run_id={run_id}"]
    )
    paths = glob_paths(spark, "/".join([root, *partition_globs]))
    if not paths:
        return create_local_frame(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)
        .fillna("", list(NAME_PARTITION_COLUMNS))
    )


def write_chunks(
    documents: DataFrame, root: str, limit_column: str = "record_limit"
) -> None:
    """Overwrite the chunks under ``root`` with JSON Lines files of ``doc_id`` and the unmodified ``body``.

    Each file holds rows for one ``endpoint_id``, up to the count in ``limit_column``. Spark's
    ``maxRecordsPerFile`` applies to the whole write, so each task assigns its own rows to chunks instead.
    This writes all endpoints in one job without a shuffle.
    """
    chunk_id = F.expr(
        f"(monotonically_increasing_id() % {_ROWS_PER_TASK}) DIV {limit_column}"
    )
    (
        documents.select("endpoint_id", "doc_id", limit_column, "body")
        .sortWithinPartitions("endpoint_id")
        .withColumn("chunk", chunk_id)
        .drop(limit_column)
        .write.partitionBy("endpoint_id", "chunk")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .json(child_path(root, "chunks"))
    )


def read_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Read the chunks under ``root``, adding each row's source path as ``file``."""
    reader = spark.read.schema(
        "doc_id bigint, body string, endpoint_id bigint, chunk bigint"
    )
    file_path = F.col("_metadata.file_path").alias("file")
    return reader.json(child_path(root, "chunks")).select(
        "endpoint_id", "doc_id", "body", file_path
    )
