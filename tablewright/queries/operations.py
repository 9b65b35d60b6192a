"""Operational reports built from audit events and HTTP traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import forecast, job_logs, traffic
from tablewright.queries.inputs import REPORT_TIME
from tablewright.sources.tables import read_table
from tablewright.workspace import new_folder_path, materialize_parquet

# The row count model is trained on loads before this cutoff and scores the loads of the last two weeks.
FORECAST_START = REPORT_TIME - timedelta(weeks=2)


def summarize_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each job's events into its time span, tables, rows and actual outcome."""
    return job_logs.job_outcomes(read_table(spark, data_dir, "endpoint_logs"))


def find_silent_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the jobs that reported success although a table was not written or lost most of its rows."""
    return job_logs.silent_failures(read_table(spark, data_dir, "endpoint_logs"))


def find_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each endpoint's outages (two or more consecutive failed jobs) and when they ended."""
    return job_logs.failure_streaks(read_table(spark, data_dir, "endpoint_logs"))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's last write time and row count, and whether it is stale (at least a day old)."""
    tenants = read_table(spark, data_dir, "endpoint_specs").select(
        "endpoint_id", "tenant"
    )
    freshness = job_logs.compute_freshness(
        read_table(spark, data_dir, "endpoint_logs"), REPORT_TIME
    ).join(tenants, "endpoint_id", "left")
    return freshness.select(
        "endpoint_id",
        "table_name",
        "tenant",
        "load_count",
        "written_at",
        "records",
        "stale",
    )


def forecast_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a row count model for each table, and compare recent loads with its forecast."""
    loads = forecast.get_load_row_counts(read_table(spark, data_dir, "endpoint_logs"))
    model = materialize_parquet(
        forecast.fit_row_count_model(loads, FORECAST_START),
        new_folder_path(spark, "forecast"),
        "model",
    )
    recent_loads = forecast.with_forecast(
        loads.filter(loads.logged_at >= FORECAST_START), model
    )
    return recent_loads.select(
        "log_id", "endpoint_id", "table_name", "records", "expected_records", "unusual"
    )


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's daily response time percentiles, to help set timeouts."""
    return traffic.estimate_latency_percentiles(
        read_table(spark, data_dir, "api_responses")
    )


def fit_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each endpoint's fixed latency and latency per kilobyte, to help choose page sizes."""
    return traffic.response_cost(read_table(spark, data_dir, "api_responses"))
