"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.workspace import child_path


class StreamingJob(ABC):
    """A job that stores its checkpoint and tables in ``folder``. Reusing the folder resumes from the checkpoint.

    After a restart, Spark replays the last micro-batch with the same batch ID, so
    :meth:`take_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.checkpoint = child_path(folder, "checkpoint")
        self.path = child_path(folder, "tables")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it is split into micro-batches."""
        return stream

    @abstractmethod
    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` by default."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).foreachBatch(self.take_batch).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
