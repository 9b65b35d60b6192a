"""Queries that run each streaming job over a table's files until all available data is processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.queries.inputs import (
    read_raw_bodies,
    create_temp_publisher,
    build_snapshot_target,
)
from tablewright.sources.tables import read_table, stream_table
from tablewright.streaming.documents import LatestDocuments, PathRegistry
from tablewright.streaming.landing import LandedDocuments
from tablewright.streaming.monitoring import LoadVolume, ResponseHealth
from tablewright.streaming.pay import PayTables
from tablewright.streaming.refresh import SnapshotRefresh
from tablewright.workspace import new_folder_path


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each endpoint's latest snapshot as run markers arrive, and list the final published tables."""
    folder = new_folder_path(spark, "refresh")
    job = SnapshotRefresh(
        spark,
        folder,
        partial(read_raw_bodies, data_dir=data_dir),
        create_temp_publisher(spark, folder),
        build_snapshot_target,
    )
    return job.catch_up(stream_table(spark, data_dir, "sync_runs"))


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the documents from incoming files exactly once, and count files and documents per run."""
    return LandedDocuments(spark, new_folder_path(spark, "landed")).catch_up(
        stream_table(spark, data_dir, "landing_files")
    )


def stream_split_pay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize incoming pay batches into related tables, and aggregate them to one row per batch."""
    return PayTables(spark, new_folder_path(spark, "pay")).catch_up(
        stream_table(spark, data_dir, "pay_batches")
    )


def stream_upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each record's latest document without waiting for its run to complete."""
    job = LatestDocuments(
        spark,
        new_folder_path(spark, "latest"),
        partial(read_table, data_dir=data_dir, name="sync_runs"),
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_documents"))


def stream_new_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every JSON path in incoming documents, along with when it was first seen."""
    return PathRegistry(spark, new_folder_path(spark, "paths")).catch_up(
        stream_table(spark, data_dir, "raw_documents")
    )


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor errors, throttling, timeouts and bytes per endpoint and hour."""
    return ResponseHealth(spark, new_folder_path(spark, "health")).catch_up(
        stream_table(spark, data_dir, "api_responses")
    )


def stream_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tenant's daily row counts and job results, deduplicating redelivered events."""
    job = LoadVolume(
        spark,
        new_folder_path(spark, "volume"),
        read_table(spark, data_dir, "endpoint_specs"),
    )
    return job.catch_up(stream_table(spark, data_dir, "endpoint_logs"))
