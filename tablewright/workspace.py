"""Manage the shared directory used for checkpoints and intermediate staging tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_FOLDER_NAME_LENGTH = 200


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tablewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Truncate lineage by checkpointing ``df`` to shared storage, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return child_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize_parquet(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet table ``name`` under ``folder`` and read it back."""
    path = child_path(folder, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique staging directory path and delete the directory on exit."""
    folder = new_folder_path(spark, "staging")
    try:
        yield folder
    finally:
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.delete(path, True)


def encode_path_segment(name: object) -> str:
    """Encode a value as a single, non-hidden path segment to prevent path traversal."""
    segment = quote(str(name), safe="") or "%"
    if segment[0] in "._":
        segment = f"%{ord(segment[0]):02X}{segment[1:]}"
    if len(segment) > MAX_FOLDER_NAME_LENGTH:
        digest = hashlib.sha256(segment.encode()).hexdigest()
        segment = f"{segment[: MAX_FOLDER_NAME_LENGTH - len(digest) - 1]}-{digest}"
    return segment


def child_path(root: str, *names: object) -> str:
    """Append each name to ``root`` as an encoded path segment."""
    return "/".join([str(root).rstrip("/"), *map(encode_path_segment, names)])


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def get_folder_size(spark: SparkSession, location: str) -> int:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, target = _get_filesystem_and_path(spark, destination)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target
    ):
        raise OSError(f"cannot move {source} to {destination}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small sidecar file, such as a schema or a marker."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with a scheme, matching how Spark reports paths."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def encoded_path(spark: SparkSession, location: str) -> str:
    """Return the qualified path as a URI, matching the format of ``_metadata.file_path``."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path(qualified_path(spark, location))
        .toUri()
        .toString()
    )


def resolve_mount_path(spark: SparkSession, location: str) -> str:
    """Return the qualified path, resolving ViewFS mounts to the underlying storage."""
    fs, path = _get_filesystem_and_path(spark, location)
    ancestor = path = fs.makeQualified(path)
    if path.toUri().getScheme() != "viewfs":
        return path.toString()
    while not fs.exists(ancestor):
        ancestor = ancestor.getParent()
    return fs.resolvePath(ancestor).toString() + path.toString().removeprefix(
        ancestor.toString()
    )


def get_hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a Hadoop setting, preferring session over application config as Spark's readers do."""
    return (
        spark.conf.get(name, None) or spark._jsc.hadoopConfiguration().get(name) or None
    )


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
