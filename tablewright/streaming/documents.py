"""Tables maintained incrementally from the stream of raw documents.

State is kept in the stored table and merged with order-independent aggregates, so there is no
watermark and late documents are never dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import repartition_small_scan
from tablewright.functions.variants import SCALAR_KINDS
from tablewright.operators.documents import parse_documents
from tablewright.operators.snapshots import (
    RECORD_KEYS,
    RUN_KEYS,
    RUN_ORDER,
    parse_records_with_id,
)
from tablewright.operators.walk import walk
from tablewright.sinks.incremental import UpsertTable
from tablewright.streaming.job import StreamingJob

# A task holds all paths of its documents in memory at once, which takes about ten times the size of their JSON.
JSON_BYTES_PER_TASK = 16 << 20


class LatestDocuments(StreamingJob):
    """Tracks each record's document from its latest run, along with the record's total document count.

    ``read_runs`` is called for every micro-batch to pick up new run markers. A document whose run
    has no marker yet stays pending in the table and is included as soon as the marker arrives.
    """

    _SCHEMA = """endpoint_id bigint, account_id bigint, record_id string, started_at timestamp, run_id bigint,
        doc_id bigint, landed_at timestamp, times_seen bigint"""
    _VERSION = (*RUN_ORDER, "doc_id", "landed_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_runs: Callable[[SparkSession], DataFrame],
    ) -> None:
        super().__init__(spark, folder)
        self.read_runs = read_runs
        self.table = UpsertTable(spark, self.path, self._SCHEMA, self._merge)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        records = parse_records_with_id(
            repartition_small_scan(batch_df, "doc_id")
        ).withColumn("started_at", F.lit(None).cast("timestamp"))
        self.table.upsert(
            records.select(
                *RECORD_KEYS,
                *self._VERSION,
                F.lit(1).cast("bigint").alias("times_seen"),
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        records_with_marker = self._merge(self.table.read()).filter(
            F.col("started_at").isNotNull()
        )
        return records_with_marker.select(
            *RECORD_KEYS, "doc_id", "run_id", "landed_at", "times_seen"
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        run_starts = self.read_runs(rows.sparkSession).select(
            *RUN_KEYS, F.col("started_at").alias("marked_at")
        )
        rows = rows.join(run_starts, RUN_KEYS, "left").withColumn(
            "started_at", F.coalesce("started_at", "marked_at")
        )
        merged = rows.groupBy(
            *RECORD_KEYS, F.when(F.col("started_at").isNull(), F.col("run_id"))
        ).agg(
            F.max(F.struct(*self._VERSION)).alias("newest"),
            F.sum("times_seen").alias("times_seen"),
        )
        return merged.select(*RECORD_KEYS, "newest.*", "times_seen")


class PathRegistry(StreamingJob):
    """Tracks every scalar JSON path per endpoint, with its first and last seen times and its document count."""

    _SCHEMA = """endpoint_id bigint, path string, first_seen_at timestamp, last_seen_at timestamp,
        first_doc_id bigint, doc_count bigint"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bytes_per_task: int = JSON_BYTES_PER_TASK,
    ) -> None:
        super().__init__(spark, folder)
        self.bytes_per_task = bytes_per_task
        self.table = UpsertTable(spark, self.path, self._SCHEMA, self._merge)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("endpoint_id", "doc_id", "landed_at", "body")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        json_bytes = batch_df.agg(F.sum(F.octet_length("body"))).first()[0] or 0
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(json_bytes / self.bytes_per_task),
        )
        # Partitioning by doc_id lets Spark deduplicate each document's paths without shuffling its values.
        documents = batch_df.repartition(num_partitions, "doc_id")
        scalars = walk(parse_documents(documents).drop("body"), kinds=SCALAR_KINDS)
        document_paths = scalars.select(
            "endpoint_id", "path", "doc_id", "landed_at"
        ).distinct()
        updates = document_paths.select(
            "endpoint_id",
            "path",
            F.col("landed_at").alias("first_seen_at"),
            F.col("landed_at").alias("last_seen_at"),
            F.col("doc_id").alias("first_doc_id"),
            F.lit(1).cast("bigint").alias("doc_count"),
        )
        self.table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("endpoint_id", "path").agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.min_by("first_doc_id", F.struct("first_seen_at", "first_doc_id")).alias(
                "first_doc_id"
            ),
            F.sum("doc_count").alias("doc_count"),
        )
