"""Schema and profiling reports on the documents, to help choose types, keys and normalization policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import run_concurrently
from tablewright.operators import profiling
from tablewright.operators.renames import match_renames
from tablewright.operators.snapshots import RUN_KEYS
from tablewright.operators.timestamps import convert_root_timestamps
from tablewright.operators.validation import FieldSpec, validate_documents
from tablewright.queries.inputs import (
    TRANSACTIONS,
    read_all_documents,
    read_current_documents,
    read_raw_bodies,
)
from tablewright.sources.tables import read_table
from tablewright.workspace import cut_lineage, new_folder_path, materialize_parquet

TRANSACTION_SCHEMA = (
    FieldSpec("id", "string", required=True),
    FieldSpec("posted", "time", required=True),
    FieldSpec("amount", "number", required=True),
    FieldSpec("currency", "string"),
    FieldSpec("memo", "string"),
    FieldSpec("pending", "boolean"),
    FieldSpec("ref", "integer"),
    FieldSpec("counterparty", "object"),
    FieldSpec("splits", "array"),
    FieldSpec("attachments", "array"),
)


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's nested schema from all its documents, showing mixed-type and always-null paths."""
    return profiling.infer_schema(
        read_all_documents(spark, data_dir), ["endpoint_name"]
    )


def detect_timestamp_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths in each run that contain ISO timestamps with a time zone."""
    return profiling.timestamp_paths(read_all_documents(spark, data_dir), RUN_KEYS)


def promote_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the root fields detected as timestamps in each run's first documents."""
    return convert_root_timestamps(
        read_all_documents(spark, data_dir),
        read_table(spark, data_dir, "endpoint_specs"),
    )


def detect_map_like_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects keyed by IDs, which would add an unbounded number of columns to a table."""
    return profiling.map_like_objects(
        read_all_documents(spark, data_dir), ["endpoint_name"]
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the paths that are added, are removed or change type between consecutive snapshots."""
    return profiling.schema_drift(
        read_table(spark, data_dir, "sync_runs"), read_raw_bodies(spark, data_dir)
    )


def match_renamed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely renames by matching removed paths to new paths on their values and names."""
    return match_renames(
        read_table(spark, data_dir, "sync_runs"), read_raw_bodies(spark, data_dir)
    )


def profile_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every scalar path in each endpoint's latest snapshot."""
    return profiling.field_profile(
        read_current_documents(spark, data_dir), ["endpoint_id"]
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct strings at each path, to identify keys and categorical fields."""
    return profiling.text_cardinality(
        read_all_documents(spark, data_dir), ["endpoint_name"]
    )


def approx_array_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many child rows each array produces per parent, to predict table sizes and skew."""
    return profiling.array_sizes(read_all_documents(spark, data_dir), ["endpoint_name"])


def validate_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bank transactions matching the declared schema, quarantine the rest, and return all validation results."""
    folder = new_folder_path(spark, "validated")
    result_columns = ["doc_id", "verdict", "bad_members", "extra_members"]
    is_valid = F.col("verdict") == "ok"
    validated_df = validate_documents(
        read_raw_bodies(spark, data_dir, TRANSACTIONS), TRANSACTION_SCHEMA
    )
    validated_df = cut_lineage(
        validated_df.select(
            *result_columns, "record", F.when(~is_valid, F.col("body")).alias("body")
        )
    )
    outputs = {
        "transactions": validated_df.filter(is_valid).select("doc_id", "record.*"),
        "quarantine": validated_df.filter(~is_valid).drop("record"),
    }
    run_concurrently(
        spark, lambda name: materialize_parquet(outputs[name], folder, name), outputs
    )
    return validated_df.select(*result_columns)
