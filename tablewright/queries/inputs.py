"""Shared inputs and temporary destinations for the built-in queries."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.documents import parse_keyed_documents
from tablewright.operators.snapshots import get_latest_runs, filter_by_runs
from tablewright.plans.sync import Sources
from tablewright.sinks.destinations import Target
from tablewright.sinks.publish import Publisher
from tablewright.sources.keyed import KeySource
from tablewright.sources.recorded import RecordedApi
from tablewright.sources.tables import read_for_parsing, read_table
from tablewright.sources.warehouse import keys_by_tenant
from tablewright.workspace import new_folder_path

# Reference time for age calculations in reports: the end of the quarter that the tables cover.
REPORT_TIME = datetime(2024, 4, 1, tzinfo=UTC)
RUN_ID = int(REPORT_TIME.timestamp())

COMPANIES = "companies"
CONTACTS = "crm_contacts"
TRANSACTIONS = "v1_bank.transactions"
REPORTS = "reports"


def read_raw_bodies(
    spark: SparkSession, data_dir: str, endpoint_name: str | None = None
) -> DataFrame:
    raw_df = read_for_parsing(spark, data_dir, "raw_documents")
    return (
        raw_df
        if endpoint_name is None
        else raw_df.filter(F.col("endpoint_name") == endpoint_name)
    )


def read_all_documents(
    spark: SparkSession, data_dir: str, endpoint_name: str | None = None
) -> DataFrame:
    """Return the keyed documents of all runs."""
    return parse_keyed_documents(read_raw_bodies(spark, data_dir, endpoint_name))


def read_current_documents(
    spark: SparkSession, data_dir: str, endpoint_name: str | None = None
) -> DataFrame:
    """Return the keyed documents of each endpoint's latest completed run. Other runs are not parsed."""
    latest_runs = get_latest_runs(read_table(spark, data_dir, "sync_runs"))
    return parse_keyed_documents(
        filter_by_runs(read_raw_bodies(spark, data_dir, endpoint_name), latest_runs)
    )


def load_recorded_api(spark: SparkSession, data_dir: str) -> RecordedApi:
    keyed_replies = read_table(spark, data_dir, "keyed_replies").withColumnRenamed(
        "worker_key", "key"
    )
    specs = read_table(spark, data_dir, "endpoint_specs")
    responses = read_table(spark, data_dir, "api_responses")
    return RecordedApi(specs, responses, keyed_replies)


def load_worker_keys(spark: SparkSession, data_dir: str) -> KeySource:
    """Return a key source that uses ``worker_key``, the tables' only key column, for every keyed endpoint."""
    return keys_by_tenant(
        read_table(spark, data_dir, "warehouse_workers"), "worker_key"
    )


def load_recorded_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Return all endpoints and their queued scans, backed by recorded API responses."""
    specs = read_table(spark, data_dir, "endpoint_specs")
    scans = read_table(spark, data_dir, "scan_requests")
    return Sources(
        specs,
        scans,
        load_recorded_api(spark, data_dir),
        load_worker_keys(spark, data_dir),
    )


def create_temp_publisher(spark: SparkSession, folder: str | None = None) -> Publisher:
    """Create a publisher with a unique schema prefix that writes to ``folder`` (a new folder by default)."""
    folder = folder or new_folder_path(spark, "published")
    return Publisher.in_folder(
        spark, folder, schema_prefix=f"scratch_{uuid.uuid4().hex[:12]}_"
    )


def build_snapshot_target(
    endpoint_id: int, run_id: int, destination: str = "warehouse"
) -> Target:
    """Build a dedicated target for an endpoint, for jobs that do not read the endpoint's settings."""
    namespace = f"endpoint_{endpoint_id}"
    return Target(
        endpoint_id, run_id, "all", namespace, "snapshots", namespace, destination
    )
