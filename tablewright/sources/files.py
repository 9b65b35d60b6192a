"""Read a directory tree as a table of files: ``file_path``, ``modified_at``, ``size_bytes`` and ``content``.

Paths are relative to the root. Content is only read when a job uses it, and is null unless it is valid UTF-8.
Spark's file sources skip empty files and names that start with ``.`` or ``_``, so the tree is listed and read
with Arrow on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tablewright.frames import create_local_frame
from tablewright.session import register_pickle_by_value
from tablewright.storage import Folder
from tablewright.workspace import cut_lineage, new_folder_path, path_exists

BYTES_PER_TASK = 64 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 64 * 1024
# Repartition after each of this many directory levels; below them, one task lists a whole subtree.
REPARTITIONED_LEVELS = 4
ENTRIES_PER_PART = 1000

_ENTRY_SCHEMA = "file_path string, modified_at timestamp, size_bytes bigint"
_BYTES_PER_BATCH = 8 * 1024 * 1024


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return all files currently under ``root``. Reading a file of 2 GiB or more fails on the string size limit."""
    return with_content(repartition_by_size(list_files(spark, root)), root)


@dataclass(frozen=True)
class FileFeed:
    """A streaming source that emits each file under ``root`` once, regardless of name, size or modification time.

    Each poll appends new paths to the Parquet table ``ledger``, and streams read that table. If a poll is
    interrupted, the next one picks up the missed files. Files must be fully written when they appear under their
    names. Only one process should poll for a given ledger, but any number of jobs may read it.
    """

    spark: SparkSession
    root: str
    ledger: str

    def poll(self) -> FileFeed:
        """Append the files added since the last poll to the ledger."""
        new_files = list_files(self.spark, self.root)
        if path_exists(self.spark, self.ledger):
            new_files = new_files.join(
                self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.ledger),
                "file_path",
                "anti",
            )
            if new_files.isEmpty():
                return self
        new_files.write.option("maxRecordsPerFile", ENTRIES_PER_PART).parquet(
            self.ledger, "append"
        )
        return self

    def keep_polling(self, interval: str) -> StreamingQuery:
        """Poll at an interval such as ``"1 minute"``, until the returned query is stopped."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.option(
            "checkpointLocation", new_folder_path(self.spark, "polls")
        )
        return (
            writer.trigger(processingTime=interval)
            .foreachBatch(lambda batch_df, batch_id: self.poll())
            .start()
        )

    def stream(self, max_files_per_batch: int = 100_000) -> DataFrame:
        """Stream the files in the ledger with their content. Requires at least one prior poll."""
        max_part_files = max(1, max_files_per_batch // ENTRIES_PER_PART)
        entries = (
            self.spark.readStream.schema(_ENTRY_SCHEMA)
            .option("maxFilesPerTrigger", max_part_files)
            .parquet(self.ledger)
        )
        return with_content(
            entries.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            ),
            self.root,
        )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the tree once, so all steps of a job see the same files. A null size marks a directory not yet listed."""
    folder = Folder.at(spark, root)
    entries = create_local_frame(spark, [("", None, None)], _ENTRY_SCHEMA)
    schema = to_arrow_schema(entries.schema)

    def make_directory_lister(recursive: bool):
        def list_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["size_bytes"].is_valid()).cast(schema)
                for directory in (
                    batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
                ):
                    children = [
                        {
                            "file_path": path,
                            "modified_at": entry.mtime,
                            "size_bytes": entry.size,
                        }
                        for path, entry in folder.entries(directory, recursive)
                        if entry.is_file or not recursive
                    ]
                    yield pa.RecordBatch.from_pylist(children, schema)

        return list_directories

    register_pickle_by_value()
    for _ in range(REPARTITIONED_LEVELS):
        entries = entries.mapInArrow(
            make_directory_lister(recursive=False), _ENTRY_SCHEMA
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return cut_lineage(
        entries.mapInArrow(make_directory_lister(recursive=True), _ENTRY_SCHEMA)
    )


def repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition a listing based on its total ``size_bytes``, since Spark only sees the small metadata rows."""
    total_bytes = (
        listing.agg(F.sum(F.col("size_bytes") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )
    return listing.repartition(num_partitions, *listing.columns)


def read_byte_range(
    folder: Folder, path: Column, start: Column, stop: Column
) -> Column:
    """Read the byte range ``[start, stop)`` of each row's file."""

    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ranges in batches:
            contents, batch_bytes = [], 0
            for file_path, range_start, range_stop in map(
                dict.values, ranges.to_pylist()
            ):
                if (
                    contents
                    and batch_bytes + range_stop - range_start > _BYTES_PER_BATCH
                ):
                    yield pa.array(contents, pa.binary())
                    contents, batch_bytes = [], 0
                contents.append(
                    folder.read(file_path, range_start, range_stop)
                    if range_stop > range_start
                    else b""
                )
                batch_bytes += range_stop - range_start
            yield pa.array(contents, pa.binary())

    register_pickle_by_value()
    return read(F.struct(path.alias("path"), start.alias("start"), stop.alias("stop")))


def decode_utf8(content: Column) -> Column:
    return F.try_validate_utf8(content.cast("string"))


def with_content(files: DataFrame, root: str) -> DataFrame:
    content = read_byte_range(
        Folder.at(files.sparkSession, root),
        F.col("file_path"),
        F.lit(0),
        F.col("size_bytes"),
    )
    return files.withColumn("content", decode_utf8(content))
