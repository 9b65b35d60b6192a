"""List, read and write files from inside tasks when Spark's built-in readers and writers cannot handle them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import SparkSession

from tablewright.workspace import list_folder, resolve_mount_path, get_hadoop_setting

Settings = Callable[[str], str | None]

# Maps Arrow's S3 options to the equivalent Hadoop settings, without the "fs.s3a." prefix.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


@dataclass(frozen=True)
class Folder:
    """A folder on storage that all executors share and that Arrow can open: a mount, S3, GCS or HDFS."""

    file_system: FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Open a Spark path using the session's storage settings and credentials."""
        return cls.from_uri(
            quote(resolve_mount_path(spark, location), safe="/:@"),
            partial(get_hadoop_setting, spark),
        )

    @classmethod
    def from_uri(cls, uri: str, settings: Settings = {}.get) -> Folder:
        """Open a URI. For options missing from the Hadoop ``settings``, Arrow falls back to each node's environment."""
        scheme, authority, path, _, _ = urlsplit(uri)
        if scheme in ("s3", "s3a"):
            if options := _s3_options(authority, settings):
                return cls(fs.S3FileSystem(**options), authority + unquote(path))
            uri = f"s3://{authority}{path}"
        container, _, host = authority.partition("@")
        if scheme in ("abfs", "abfss") and (
            key := settings(f"fs.azure.account.key.{host}")
        ):
            return cls(
                fs.AzureFileSystem(host.partition(".")[0], account_key=key),
                container + unquote(path),
            )
        return cls(*FileSystem.from_uri(uri))

    @classmethod
    def new(cls, spark: SparkSession, location: str) -> Folder:
        """Create an output folder, raising ``FileExistsError`` if it already contains files."""
        if list_folder(spark, location):
            raise FileExistsError(f"{location} is not empty")
        folder = cls.at(spark, location)
        folder.file_system.create_dir(folder.path)
        return folder

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so failed or duplicate tasks expose no partial file."""
        temp_path = f"{self.path}/.{uuid.uuid4().hex}"
        with self.file_system.open_output_stream(temp_path) as stream:
            yield stream
        self.file_system.move(temp_path, f"{self.path}/{name}")

    def entries(self, name: str, recursive: bool) -> Iterator[tuple[str, FileInfo]]:
        """List a subfolder, or this folder if ``name`` is empty. Yielded paths are relative to this folder."""
        root = self.path.rstrip("/") + "/"
        for entry in self.file_system.get_file_info(
            FileSelector(root + name, recursive=recursive)
        ):
            yield entry.path.removeprefix(root), entry

    def open(self, name: str) -> pa.NativeFile:
        return self.file_system.open_input_file(f"{self.path}/{name}")

    def read(self, name: str, start: int = 0, stop: int | None = None) -> bytes:
        with self.open(name) as file:
            return file.read_at((file.size() if stop is None else stop) - start, start)


def _s3_options(bucket: str, settings: Settings) -> dict[str, object]:
    def get_setting(name: str) -> str:
        return (
            settings(f"fs.s3a.bucket.{bucket}.{name}")
            or settings(f"fs.s3a.{name}")
            or ""
        )

    options = {option: get_setting(name) for option, name in _S3_SETTINGS.items()}
    if not options["access_key"]:
        options["role_arn"] = get_setting("assumed.role.arn")
        options["anonymous"] = get_setting("aws.credentials.provider").endswith(
            ".AnonymousAWSCredentialsProvider"
        )
    if get_setting("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    return {option: value for option, value in options.items() if value}
