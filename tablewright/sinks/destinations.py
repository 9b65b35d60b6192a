"""Destinations for published tables: versioned Parquet, the Spark catalog, CSV folders and JDBC databases.

Each destination stages an endpoint's tables individually, invisible to readers, and then commits them together.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Lock
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tablewright.frames import create_local_frame, run_concurrently
from tablewright.functions.names import sql_name, sql_string
from tablewright.operators.normalize import SOURCE_COLUMN
from tablewright.operators.union import NESTED_TYPES
from tablewright.sinks.table_sets import ManifestStore, StoredTable
from tablewright.sources.extracts import (
    MANIFESTS_FOLDER,
    NAMES_FILE,
    TABLES_FOLDER,
    VERSIONS_FOLDER,
)
from tablewright.sources.key_ranges import (
    Key,
    quantile_bounds,
    range_conditions,
    sql_literal,
)
from tablewright.workspace import (
    child_path,
    encoded_path,
    encode_path_segment,
    move,
    path_exists,
    qualified_path,
    read_text,
    write_text,
)

BATCH_ROWS = 100_000
BATCH_COLUMN = "load.batch"
# Identifies each row's source table when multiple tables are read in a single scan.
TABLE_COLUMN = "load.table"

# RFC 4180: escape quotes by doubling them, and preserve whitespace and line breaks within values.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_ROWS_PER_FILE = 500_000
_SCHEMA_FILE = "_schema.json"
_CREATE_SCHEMA_LOCK = Lock()
_SECRET_IN_URL = re.compile(
    r"(?i)[;?&][^;?&=]*(?:user|uid|pass|pwd|token|secret|key)[^;?&=]*=[^;&]*|(?<=[/:])[^/:@]*[/:][^/@]*@"
)
_PLAIN_IDENTIFIER = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")


@dataclass(frozen=True)
class Target:
    """Identifies an endpoint run and where its tables are published."""

    endpoint_id: int
    run_id: int
    tenant: str
    api: str
    database: str
    schema: str
    destination: str = "warehouse"
    input_version: str = ""
    """A fingerprint of the run's input. The run is republished if the fingerprint changes."""
    batch_rows: int | None = None
    """If set, warehouses load the root table in batches of at most this many rows."""
    booleans_as_text: bool = False
    """Whether to store booleans in the root table and the first two array levels as ``true``/``false`` strings."""


class Destination(Protocol):
    def location(self, target: Target) -> str:
        """Return the schema or folder within which the target's table names must be unique."""

    def prepare(self, target: Target, table: str, rows: DataFrame) -> StoredTable:
        """Stage a table's new rows without making them visible to readers."""

    def commit(
        self,
        target: Target,
        revision: str,
        tables: Mapping[str, StoredTable],
        retired: Sequence[str],
    ) -> None:
        """Publish all staged tables together and stop serving the rows of the ``retired`` tables."""

    def read(self, target: Target, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class BatchedLoad:
    """A staged table version that is loaded in batches and is not visible to readers until committed.

    ``append`` takes a DataFrame with ``BATCH_COLUMN`` and the batch IDs it contains. It overwrites any data
    that a previous attempt wrote for those batches and returns the row count per batch.
    """

    empty: Callable[[], None]
    append: Callable[[DataFrame, Sequence[int]], dict[int, int]]
    table: StoredTable


@runtime_checkable
class Warehouse(Destination, Protocol):
    def batched_load(
        self, target: Target, table: str, schema: StructType, load_id: str
    ) -> BatchedLoad:
        """Start or resume the batched table load identified by ``load_id``."""


@dataclass(frozen=True)
class FileDestination(ABC):
    """Stores tables as folders under ``root``, committed with one manifest per endpoint and version.

    :meth:`snapshot` always returns a consistent version. After a commit, tables are also *served* under stable
    names for tools that do not read manifests. Those names cannot be swapped atomically, so old tables are
    unpublished before any new one is served: such tools may briefly find a table missing, but never see mixed
    versions. Cleanup of old versions is left to the storage retention policy.
    """

    spark: SparkSession
    root: str

    def manifests(self, target: Target) -> ManifestStore:
        path_segments = (target.tenant, target.endpoint_id)
        return ManifestStore(
            self.spark,
            child_path(f"{child_path(self.root)}/{MANIFESTS_FOLDER}", *path_segments),
        )

    def snapshot(
        self, target: Target, number: int | None = None
    ) -> dict[str, DataFrame]:
        """Return all of an endpoint's tables at version ``number``, defaulting to the current version."""
        version = (
            self.manifests(target).current()
            if number is None
            else self.manifests(target).version(number)
        )
        tables = version.tables if version else {}
        return {
            name: self._open(self._located(target, name, table))
            for name, table in tables.items()
        }

    def current_tables(self, target: Target) -> dict[str, StoredTable]:
        """Return the location and schema of each table in the endpoint's current version."""
        version = self.manifests(target).current()
        return (
            {
                name: self._located(target, name, table)
                for name, table in version.tables.items()
            }
            if version
            else {}
        )

    def read(self, target: Target, table: str) -> DataFrame:
        version = self.manifests(target).current()
        if version and table in version.tables:
            return self._open(self._located(target, table, version.tables[table]))
        return self._read_served(target, table)

    def scan(
        self, tables: Mapping[int, StoredTable], schema: StructType | None = None
    ) -> DataFrame:
        """Read tables sharing ``schema`` in one scan, adding ``TABLE_COLUMN`` (the only column if no schema is given)."""
        if not tables:
            return create_local_frame(
                self.spark,
                [],
                StructType([*(schema or ())]).add(TABLE_COLUMN, "integer"),
            )
        lookup_rows = [
            (encoded_path(self.spark, table.place), table_id)
            for table_id, table in tables.items()
        ]
        rows = self._reader(
            schema or StructType([StructField("any.name", StringType())])
        )
        rows = rows.option("mode", "FAILFAST" if schema else "PERMISSIVE").load(
            [table.place for table in tables.values()]
        )
        folder_column = _table_folder(rows.metadataColumn("_metadata")).alias(
            "load.folder"
        )
        columns = [sql_name(field.name) for field in schema or ()]
        lookup_df = create_local_frame(
            self.spark,
            lookup_rows,
            f"`load.place` string, {sql_name(TABLE_COLUMN)} int",
        )
        joined_df = rows.select(*columns, folder_column).join(
            F.broadcast(lookup_df), F.expr("`load.folder` = `load.place`")
        )
        return joined_df.select(*columns, sql_name(TABLE_COLUMN))

    def prepare(self, target: Target, table: str, rows: DataFrame) -> StoredTable:
        folder = self._new_folder(target, table)
        return self._finish(
            target, table, StoredTable(folder, self._write(rows, folder))
        )

    def prepare_alike(
        self, tables: Mapping[int, tuple[Target, str]], rows: DataFrame
    ) -> dict[int, StoredTable]:
        """Stage tables that share a schema in one job. ``tables`` maps each ``SOURCE_COLUMN`` value to its table."""
        staging_path = f"{child_path(self.root)}/{VERSIONS_FOLDER}/{uuid.uuid4().hex}"
        staged_tables = {}
        schema = StructType(
            [
                column
                for column in self._write(rows, staging_path, SOURCE_COLUMN)
                if column.name != SOURCE_COLUMN
            ]
        )
        for source_id, (target, table) in tables.items():
            folder = self._new_folder(target, table)
            move(self.spark, f"{staging_path}/{SOURCE_COLUMN}={source_id}", folder)
            staged_tables[source_id] = self._finish(
                target, table, StoredTable(folder, schema)
            )
        return staged_tables

    def commit(
        self,
        target: Target,
        revision: str,
        tables: Mapping[str, StoredTable],
        retired: Sequence[str],
    ) -> None:
        """Commit idempotently: a retry creates no new version and finishes publishing the current one."""
        manifests = self.manifests(target)
        manifests.commit(target.run_id, f"{self.location(target)} {revision}", tables)
        self._serve(target, manifests.current().tables, retired)

    @abstractmethod
    def location(self, target: Target) -> str: ...

    @abstractmethod
    def _new_folder(self, target: Target, table: str) -> str: ...

    @abstractmethod
    def _write(self, rows: DataFrame, folder: str, *partition_by: str) -> StructType:
        """Write ``rows`` and return the schema needed to read them back."""

    @abstractmethod
    def _reader(self, schema: StructType) -> DataFrameReader: ...

    @abstractmethod
    def _serve(
        self, target: Target, tables: Mapping[str, StoredTable], retired: Sequence[str]
    ) -> None: ...

    @abstractmethod
    def _read_served(self, target: Target, table: str) -> DataFrame: ...

    def _finish(self, target: Target, name: str, table: StoredTable) -> StoredTable:
        return table

    def _located(self, target: Target, name: str, table: StoredTable) -> StoredTable:
        return table

    def _open(self, table: StoredTable) -> DataFrame:
        return self._reader(table.schema).load(table.place)


@dataclass(frozen=True)
class VersionedWarehouse(FileDestination):
    """Parquet tables tracked only by manifests, so publishing requires no catalog calls."""

    schema_prefix: str = ""

    def location(self, target: Target) -> str:
        names = (
            target.tenant,
            target.database.upper().lower(),
            target.schema.upper().lower(),
        )
        return self.schema_prefix + "__".join(map(_sanitize_identifier, names))

    def batched_load(
        self, target: Target, table: str, schema: StructType, load_id: str
    ) -> BatchedLoad:
        folder = self._folder(target, table, load_id)

        def append_batches(rows: DataFrame, batch_ids: Sequence[int]) -> dict[int, int]:
            rows.write.option("partitionOverwriteMode", "dynamic").parquet(
                folder, "overwrite", BATCH_COLUMN
            )
            partition_paths = [
                f"{folder}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids
            ]
            return _count_rows_by_batch(
                self.spark.read.schema(rows.schema)
                .option("basePath", folder)
                .parquet(*partition_paths)
            )

        create_empty_table = partial(
            create_local_frame(self.spark, [], schema).write.parquet, folder, "ignore"
        )
        return BatchedLoad(
            create_empty_table, append_batches, StoredTable(folder, schema)
        )

    def _folder(self, target: Target, *segments: str) -> str:
        return child_path(
            qualified_path(self.spark, self.root), self.location(target), *segments
        )

    def _new_folder(self, target: Target, table: str) -> str:
        return self._folder(target, table, uuid.uuid4().hex)

    def _write(self, rows: DataFrame, folder: str, *partition_by: str) -> StructType:
        rows.write.partitionBy(*partition_by).parquet(folder)
        return rows.schema

    def _reader(self, schema: StructType) -> DataFrameReader:
        return (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("recursiveFileLookup", True)
        )

    def _serve(
        self, target: Target, tables: Mapping[str, StoredTable], retired: Sequence[str]
    ) -> None:
        """No-op: this destination does not serve tables under stable names."""

    def _read_served(self, target: Target, table: str) -> DataFrame:
        raise LookupError(f"endpoint {target.endpoint_id} has no table {table}")


class CatalogWarehouse(VersionedWarehouse):
    """Versioned Parquet tables in the Spark catalog, with one catalog schema per tenant, database and schema.

    Each version is registered in a separate schema and published through a view. Running queries keep their files.
    """

    def table_name(self, target: Target, table: str) -> str:
        return f"`{self.location(target)}`.`{_sanitize_identifier(table.lower())}`"

    def _read_served(self, target: Target, table: str) -> DataFrame:
        return self.spark.table(self.table_name(target, table))

    def _serve(
        self, target: Target, tables: Mapping[str, StoredTable], retired: Sequence[str]
    ) -> None:
        """Publish tables as views. The first is altered in place, so the endpoint's root table is always available."""
        sql = self.spark.sql
        versions_schema = f"`{self.location(target)}__versions`"
        with _CREATE_SCHEMA_LOCK:
            for schema in (f"`{self.location(target)}`", versions_schema):
                if is_new := not self.spark.catalog.databaseExists(schema):
                    sql(
                        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {sql_string(self._folder(target))}"
                    )
        prefix = f"e{hashlib.md5(str(target.endpoint_id).encode()).hexdigest()}"
        old_tables = (
            []
            if is_new
            else sql(f"SHOW TABLES IN {versions_schema} LIKE '{prefix}_*'").collect()
        )
        for name in [*list(tables)[1:], *retired] if old_tables else retired:
            sql(f"DROP VIEW IF EXISTS {self.table_name(target, name)}")

        def publish_view(name: str) -> None:
            view = self.table_name(target, name)
            backing_table = f"{versions_schema}.{prefix}_{uuid.uuid4().hex}"
            table = tables[name]
            self.spark.catalog.createTable(
                backing_table,
                table.place,
                "parquet",
                table.schema,
                recursiveFileLookup="true",
            )
            sql(
                f"{'ALTER' if self.spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS SELECT * FROM {backing_table}"
            )

        for names in (list(tables)[:1], list(tables)[1:]):
            run_concurrently(self.spark, publish_view, names)
        for old_table in old_tables:
            sql(f"DROP TABLE IF EXISTS {versions_schema}.{old_table.tableName}")


class CsvExtracts(FileDestination):
    """CSV tables for BI tools, each served as a ``tenant/api/endpoints/TABLE.csv`` folder that includes its schema.

    A table is staged under ``_versions``, moved to its served path after the commit, and moved back when it is
    replaced. A retired table keeps its header, so workbooks that reference it still open.
    """

    def location(self, target: Target) -> str:
        return child_path(self.root, target.tenant, target.api, TABLES_FOLDER)

    def _served_folder(self, target: Target, table: str) -> str:
        return child_path(self.location(target), f"{table}.csv")

    def _new_folder(self, target: Target, table: str) -> str:
        return f"{child_path(self.root)}/{VERSIONS_FOLDER}/{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, folder: str, *partition_by: str) -> StructType:
        serialized_df = _serialize_nested_columns(rows)
        serialized_df.write.partitionBy(*partition_by).options(
            **_CSV_FORMAT, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        ).csv(folder)
        return serialized_df.schema

    def _finish(self, target: Target, name: str, table: StoredTable) -> StoredTable:
        metadata = {
            "tenant": target.tenant,
            "api": target.api,
            "table_name": name,
            "home": table.place.rpartition("/")[2],
        }
        write_text(self.spark, f"{table.place}/{_SCHEMA_FILE}", table.schema.json())
        write_text(self.spark, f"{table.place}/{NAMES_FILE}", json.dumps(metadata))
        return table

    def _reader(self, schema: StructType) -> DataFrameReader:
        """Return a CSV reader with a random ``nullValue``, so ``""`` is read as an empty string rather than null."""
        options = {
            **_CSV_FORMAT,
            "multiLine": True,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        return self.spark.read.format("csv").schema(schema).options(**options)

    def _located(self, target: Target, name: str, table: StoredTable) -> StoredTable:
        is_served = not path_exists(self.spark, table.place)
        return (
            replace(table, place=self._served_folder(target, name))
            if is_served
            else table
        )

    def _read_served(self, target: Target, table: str) -> DataFrame:
        folder = self._served_folder(target, table)
        schema = StructType.fromJson(
            json.loads(read_text(self.spark, f"{folder}/{_SCHEMA_FILE}"))
        )
        return self._open(StoredTable(folder, schema))

    def _serve(
        self, target: Target, tables: Mapping[str, StoredTable], retired: Sequence[str]
    ) -> None:
        staged_tables = {
            name: table
            for name, table in tables.items()
            if path_exists(self.spark, table.place)
        }
        served_names = [
            name
            for name in (*staged_tables, *retired)
            if path_exists(self.spark, self._served_folder(target, name))
        ]
        for name in set(served_names).difference(staged_tables, tables):
            empty_df = create_local_frame(
                self.spark, [], self._read_served(target, name).schema
            )
            staged_tables[name] = self.prepare(target, name, empty_df)
        for name in staged_tables.keys() & served_names:
            self._withdraw(self._served_folder(target, name))
        for name, table in staged_tables.items():
            move(self.spark, table.place, self._served_folder(target, name))

    def _withdraw(self, served_folder: str) -> None:
        metadata_path = f"{served_folder}/{NAMES_FILE}"
        version_folder = (
            json.loads(read_text(self.spark, metadata_path)).get("home")
            if path_exists(self.spark, metadata_path)
            else None
        )
        move(
            self.spark,
            served_folder,
            f"{child_path(self.root)}/{VERSIONS_FOLDER}/{encode_path_segment(version_folder or uuid.uuid4().hex)}",
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """Stores tables in a SQL database. ``url`` may contain ``{tenant}`` and ``{database}`` placeholders.

    An endpoint's data is loaded into staging tables, which are swapped in within one transaction. A task retried
    after committing would insert duplicates, so row counts are validated first and a mismatch fails the load.
    If the first column is an integer or string, reads are range-partitioned on it, at about ``rows_per_task`` rows each.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_task: int = 2_000_000
    random_sql: str = "RANDOM()"
    """SQL expression that generates a random number between 0 and 1 for each row."""

    def location(self, target: Target) -> str:
        """Return the qualified schema and a hash of the URL, excluding credentials so rotating them has no effect."""
        server_hash = hashlib.sha256(
            _SECRET_IN_URL.sub("", self._url(target)).encode()
        ).hexdigest()[:12]
        return f"{target.database}.{target.schema}".upper() + f"@{server_hash}"

    def prepare(self, target: Target, table: str, rows: DataFrame) -> StoredTable:
        staging_table = f"LOADING_{uuid.uuid4().hex}"
        expected_count = rows.count()
        self._write(target, staging_table, rows, "errorifexists")
        actual_count = self._count(target, _qualify_table_name(target, staging_table))
        if expected_count != actual_count:
            raise RuntimeError(
                f"{table} would hold {actual_count} rows after {expected_count} were sent"
            )
        return StoredTable(staging_table, rows.schema)

    def batched_load(
        self, target: Target, table: str, schema: StructType, load_id: str
    ) -> BatchedLoad:
        staging_table = f"LOADING_{load_id}"
        batch_column = _quote_identifier(BATCH_COLUMN)
        empty_df = create_local_frame(self.spark, [], schema).withColumn(
            BATCH_COLUMN, F.lit(None).cast("bigint")
        )

        def append_batches(rows: DataFrame, batch_ids: Sequence[int]) -> dict[int, int]:
            filtered_table = f"{_qualify_table_name(target, staging_table)} WHERE {batch_column} IN ({', '.join(map(str, batch_ids))})"
            with self._transaction(target) as connection:
                connection.createStatement().execute(f"DELETE FROM {filtered_table}")
            self._write(target, staging_table, rows, "append")
            counts_query = f"(SELECT {batch_column}, COUNT(*) AS n FROM {filtered_table} GROUP BY {batch_column}) sizes"
            return dict(self._select(target, counts_query).collect())

        create_empty_table = partial(
            self._write, target, staging_table, empty_df, "overwrite"
        )
        return BatchedLoad(
            create_empty_table,
            append_batches,
            StoredTable(staging_table, empty_df.schema),
        )

    def commit(
        self,
        target: Target,
        revision: str,
        tables: Mapping[str, StoredTable],
        retired: Sequence[str],
    ) -> None:
        """Swap in the staging tables, skipping any renamed by a previous attempt, and empty the retired tables."""
        tables = dict(tables)
        for name in retired:
            schema = self._select(target, _qualify_table_name(target, name)).schema
            tables[name] = self.prepare(
                target, name, create_local_frame(self.spark, [], schema)
            )
        rename_template = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with _CREATE_SCHEMA_LOCK, self._transaction(target) as connection:

            def table_exists(name: str) -> bool:
                with closing(
                    connection.getMetaData().getTables(
                        None, target.schema.upper(), name, None
                    )
                ) as result_set:
                    return any(
                        result_set.getString("TABLE_NAME") == name
                        for _ in iter(result_set.next, False)
                    )

            statements = []
            for name, table in tables.items():
                if table_exists(table.place):
                    staging_table = _qualify_table_name(target, table.place)
                    if BATCH_COLUMN in table.schema.names:
                        statements.append(
                            f"ALTER TABLE {staging_table} DROP COLUMN {_quote_identifier(BATCH_COLUMN)}"
                        )
                    if table_exists(name):
                        statements.append(
                            f"DROP TABLE {_qualify_table_name(target, name)}"
                        )
                    statements.append(
                        rename_template.format(staging_table, _quote_identifier(name))
                    )
            for statement in statements:
                connection.createStatement().execute(statement)

    def read(self, target: Target, table: str) -> DataFrame:
        qualified_name = _qualify_table_name(target, table)
        table_df = self._select(target, qualified_name)
        key, is_string_key = _quote_identifier(table_df.schema[0].name), isinstance(
            table_df.schema[0].dataType, StringType
        )
        if not (is_string_key or isinstance(table_df.schema[0].dataType, IntegralType)):
            return table_df
        # Spark stores strings in Derby as CLOBs, which do not support comparison.
        key = (
            f"CAST({key} AS VARCHAR(255))" if is_string_key and self._is_derby else key
        )

        def sample_keys(fraction: float) -> DataFrame:
            return self._select(
                target,
                f"(SELECT {key} AS k FROM {qualified_name} WHERE {self.random_sql} < {fraction:.12f}) drawn",
            )

        if not (
            bounds := quantile_bounds(
                sample_keys, self._count(target, qualified_name), self.rows_per_task
            )
        ):
            return table_df
        bounds = (
            self._in_own_order(target, qualified_name, key, bounds)
            if is_string_key
            else bounds
        )
        return self._select(target, qualified_name, range_conditions(key, bounds))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby")

    def _select(
        self, target: Target, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return self.spark.read.jdbc(
            self._url(target),
            relation,
            predicates=predicates,
            properties=dict(self.options),
        )

    def _count(self, target: Target, name: str) -> int:
        return int(
            self._select(
                target, f"(SELECT COUNT(*) AS n FROM {name}) counted"
            ).collect()[0][0]
        )

    def _in_own_order(
        self, target: Target, name: str, key: str, bounds: Sequence[Key]
    ) -> list[str]:
        """Sort the bounds in the database. Otherwise, ranges would overlap if its collation differs from Spark's."""
        query = f"SELECT DISTINCT {key} FROM {name} WHERE {key} IN ({', '.join(map(sql_literal, bounds))}) ORDER BY 1"
        with self._transaction(target) as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def _url(self, target: Target) -> str:
        return self.url.format(tenant=target.tenant, database=target.database.upper())

    def _write(self, target: Target, table: str, rows: DataFrame, mode: str) -> None:
        with _CREATE_SCHEMA_LOCK, self._transaction(target) as connection:
            if (
                not connection.getMetaData()
                .getSchemas(None, target.schema.upper())
                .next()
            ):
                connection.createStatement().execute(
                    f"CREATE SCHEMA {_quote_identifier(target.schema.upper())}"
                )
        properties = {"batchsize": str(BATCH_ROWS), **self.options}
        _serialize_nested_columns(rows).write.jdbc(
            self._url(target), _qualify_table_name(target, table), mode, properties
        )

    @contextmanager
    def _transaction(self, target: Target) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self._url(target), properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except Exception:
                connection.rollback()
                raise


def _table_folder(file: Column) -> Column:
    """Strip the file name and any batch partition folder from a file's path. Avoids a regex because it runs per row."""
    path = file.file_path
    batch_prefix = f"{BATCH_COLUMN}="
    last_two_segments = F.substring_index(path, "/", -2)
    suffix = F.when(
        path.contains(batch_prefix) & last_two_segments.startswith(batch_prefix),
        last_two_segments,
    ).otherwise(file.file_name)
    return F.left(path, F.length(path) - F.length(suffix) - 1)


def _count_rows_by_batch(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy(sql_name(BATCH_COLUMN)).count().collect())


def _serialize_nested_columns(rows: DataFrame) -> DataFrame:
    def serialize_column(column: StructField) -> Column:
        value = F.col(sql_name(column.name))
        is_nested = isinstance(column.dataType, NESTED_TYPES)
        return (
            F.to_json(value).alias(column.name, metadata=column.metadata)
            if is_nested
            else value
        )

    return rows.select(*map(serialize_column, rows.schema))


def _qualify_table_name(target: Target, table: str) -> str:
    return f"{_quote_identifier(target.schema.upper())}.{_quote_identifier(table)}"


def _sanitize_identifier(name: str) -> str:
    """Convert a name to a valid catalog identifier, appending a hash to modified names to avoid collisions."""
    if _PLAIN_IDENTIFIER.fullmatch(name):
        return name
    return re.sub(
        r"[^a-z0-9]+",
        "_",
        f"{name.lower()}_{hashlib.md5(name.encode()).hexdigest()[:8]}",
    ).lstrip("_")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
