"""Append documents from raw JSON files as they arrive in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import persisted
from tablewright.sinks.incremental import AppendTables
from tablewright.sources.landing import RUN_COLUMNS, file_items, response_files
from tablewright.streaming.job import StreamingJob

_FILE = "tenant string, schema_name string, endpoint string, run_at timestamp, file_path string"
_SCHEMAS = {
    "documents": f"{_FILE}, pos int, document string",
    "files": f"{_FILE}, readable boolean, doc_count bigint",
}


class LandedDocuments(StreamingJob):
    """Maintains the ``documents`` and ``files`` tables. ``files`` also lists files that produced no documents."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = AppendTables(spark, self.path, _SCHEMAS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return response_files(stream).select(*RUN_COLUMNS, "file_path", "content")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        file_cols = [*RUN_COLUMNS, "file_path"]
        document = F.when(F.col("doc").isNotNull(), F.col("document")).alias("document")
        with persisted(
            file_items(batch_df, keep_text=True).select(
                *file_cols, "readable", "pos", document
            )
        ) as items:
            documents = items.filter(F.col("document").isNotNull()).drop("readable")
            files = items.groupBy(*file_cols, "readable").agg(
                F.count("document").alias("doc_count")
            )
            self.tables.append({"documents": documents, "files": files}, batch_id)

    def result(self) -> DataFrame:
        """Count each run's files, documents, and files that produced no documents."""
        return (
            self.tables.read("files")
            .groupBy(*RUN_COLUMNS)
            .agg(
                F.count("*").alias("file_count"),
                F.sum("doc_count").alias("doc_count"),
                F.count_if(F.col("doc_count") == 0).alias("barren_files"),
            )
        )
