"""Record-level queries across snapshots: change tracking, duplicates and missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.gaps import missing_pages
from tablewright.operators.snapshots import (
    RECORD_KEYS,
    RUN_KEYS,
    diff_last_runs,
    record_history,
    find_duplicate_records,
)
from tablewright.plans.changes import MergedTables
from tablewright.plans.merge import upsert_history
from tablewright.queries.inputs import read_raw_bodies
from tablewright.sources.tables import read_table
from tablewright.workspace import new_folder_path, materialize_parquet


def upsert_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all completed runs into a stored table of latest records, soft-deleting those no longer present."""
    latest_records = upsert_history(
        read_table(spark, data_dir, "sync_runs"),
        read_raw_bodies(spark, data_dir),
        new_folder_path(spark, "latest"),
    )
    return latest_records.select(
        *RECORD_KEYS,
        "doc_id",
        "run_id",
        F.col("first_run.run_id").alias("first_run_id"),
        "deleted",
        "body",
    )


def merge_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each run into its endpoint's tables, and count the inserted, deleted and remaining rows."""
    tables = MergedTables(spark, new_folder_path(spark, "merged"))
    tables.apply(
        read_table(spark, data_dir, "sync_runs"), read_raw_bodies(spark, data_dir)
    )
    return tables.changes()


def build_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each record with its validity period (SCD Type 2)."""
    history = record_history(
        read_table(spark, data_dir, "sync_runs"), read_raw_bodies(spark, data_dir)
    )
    return materialize_parquet(history, new_folder_path(spark, "history"), "versions")


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records added, removed or changed between each endpoint's last two snapshots."""
    return diff_last_runs(
        read_table(spark, data_dir, "sync_runs"), read_raw_bodies(spark, data_dir)
    )


def find_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated within a run because pages overlapped or were landed twice."""
    return find_duplicate_records(read_raw_bodies(spark, data_dir))


def find_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page ranges missing from each scan, so that only those need to be refetched."""
    return missing_pages(
        read_table(spark, data_dir, "raw_documents"), [*RUN_KEYS, "account_id"]
    )
