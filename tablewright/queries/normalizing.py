"""Queries that normalize documents of unknown schema into sets of tables, and reports on that normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata, run_concurrently, union_all
from tablewright.functions.names import KEY_SUFFIX, LINEAGE_COLUMN
from tablewright.operators.naming import resolve_root_column_names
from tablewright.operators.profiling import dropped_paths
from tablewright.operators.snapshots import RUN_KEYS, find_dropped_tables
from tablewright.operators.split import Policy, array_name, catalog_tables
from tablewright.operators.typed import fields_by_table, normalize_typed
from tablewright.operators.typed_cells import extract_document_cells
from tablewright.operators.walk import route_to_path
from tablewright.queries.inputs import (
    read_all_documents,
    read_raw_bodies,
    create_temp_publisher,
    build_snapshot_target,
)
from tablewright.sources.client import MAX_ENDPOINTS
from tablewright.sources.tables import read_table
from tablewright.workspace import new_folder_path, materialize_parquet


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as tables using the default policy, and return the value count for each field."""
    pointer = F.col("pointer")
    field = F.when(pointer == "", array_name(F.col("row_route"))).otherwise(
        route_to_path(pointer)
    )
    cell_profile = _publish_history(spark, data_dir, Policy.DEFAULT)
    return cell_profile.groupBy("table_name", field.alias("field")).agg(
        F.sum("count").alias("value_count")
    )


def normalize_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as tables using the lossless policy, and return the control totals for each field."""
    return (
        _publish_history(spark, data_dir, Policy.LOSSLESS)
        .groupBy(
            F.col("source_name").alias("endpoint_name"),
            route_to_path(F.col("row_route")).alias("table_path"),
            route_to_path(F.col("pointer")).alias("field"),
        )
        .agg(
            F.sum("count").alias("value_count"),
            F.sum("text_length").alias("text_length"),
            F.sum("number_sum").alias("number_sum"),
        )
    )


def normalize_to_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell of every table with its final column name, cast to the column's final type."""
    return extract_document_cells(
        _read_documents_by_endpoint_name(spark, data_dir)
    ).withColumnRenamed("source_name", "endpoint_name")


def normalize_typed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pay batches as flat tables, then read back the row count and non-null count of each data column."""
    folder = new_folder_path(spark, "pay-tables")
    table_fields = fields_by_table(
        read_table(spark, data_dir, "pay_batches").schema, "pay_batches"
    )

    def write_and_count(name: str) -> DataFrame:
        batches = read_table(
            spark, data_dir, "pay_batches", ["batch_id", *table_fields[name]]
        )
        stored_df = materialize_parquet(
            normalize_typed(batches, "pay_batches", ["batch_id"])[name], folder, name
        )
        data_columns = [
            column
            for column in stored_df.columns
            if not column.endswith(KEY_SUFFIX) and column != LINEAGE_COLUMN
        ]
        counts = stored_df.agg(
            F.count("*").alias("row_count"),
            *[F.count(column).alias(column) for column in data_columns],
        )
        return counts.unpivot(
            "row_count", data_columns, "column_name", "value_count"
        ).withColumn("table_name", F.lit(name))

    column_stats = union_all(
        run_concurrently(spark, write_and_count, table_fields)
    ).filter(F.col("row_count") > 0)
    return column_stats.select("table_name", "column_name", "row_count", "value_count")


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the tables derived from each run's documents, with their parent table, key column and size."""
    return catalog_tables(read_all_documents(spark, data_dir), RUN_KEYS).fillna(
        {"parent_table": ""}
    )


def find_vanished_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables produced by earlier runs but not by the latest, which would be left holding stale rows."""
    return find_dropped_tables(
        read_table(spark, data_dir, "sync_runs"), read_raw_bodies(spark, data_dir)
    )


def report_dropped_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that the default policy drops, to show where the lossless policy is needed."""
    return dropped_paths(read_all_documents(spark, data_dir), ["endpoint_name"])


def resolve_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each root field to a column name that does not collide with another field or a key column."""
    name_mapping = resolve_root_column_names(read_all_documents(spark, data_dir))
    return name_mapping.select(
        F.col("source_name").alias("endpoint_name"),
        "pointer",
        "table_name",
        "base_name",
        "column_name",
    )


def _read_documents_by_endpoint_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, treating endpoints with the same name as one source."""
    return read_all_documents(spark, data_dir).withColumn(
        "source_id", F.xxhash64("endpoint_name")
    )


def _publish_history(spark: SparkSession, data_dir: str, policy: Policy) -> DataFrame:
    """Write one set of tables per endpoint name, across all runs, and return their cell profile."""
    name_hashes = (
        read_table(spark, data_dir, "raw_documents")
        .select(F.xxhash64("endpoint_name"))
        .distinct()
    )
    source_ids = [
        source_id
        for (source_id,) in collect_metadata(name_hashes, "endpoints", MAX_ENDPOINTS)
    ]
    targets = [
        build_snapshot_target(source_id, run_id=0) for source_id in source_ids or [0]
    ]
    documents = _read_documents_by_endpoint_name(spark, data_dir).withColumn(
        "endpoint_id", F.col("source_id")
    )
    publication = create_temp_publisher(
        spark, new_folder_path(spark, "history")
    ).publish_documents(documents, targets, policy)
    return union_all(publication.raise_for_failures().profiles).filter("is_cell")
