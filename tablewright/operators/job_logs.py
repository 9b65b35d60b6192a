"""Derive job and table health metrics from audit events.

A job is identified by ``endpoint_id`` and a non-null ``job_id``. Rows with the same ``log_id`` are duplicates. An
endpoint's history is unbounded, so its jobs are ordered with range partitioning instead of a single window.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import get_latest_by_key
from tablewright.functions.times import is_stale
from tablewright.operators.ordering import with_position, with_exclusive_running_total
from tablewright.sinks.audit import COMPLETED, FAILED, NO_DATA, WRITTEN

JOB_KEYS = ["endpoint_id", "job_id"]
JOB_ORDER = ["first_at", "job_id"]
MAX_TABLE_AGE = timedelta(days=1)

# Ordered from highest to lowest precedence.
_OUTCOMES = [FAILED, NO_DATA, COMPLETED]


def filter_table_loads(logs: DataFrame) -> DataFrame:
    """Return the write events that have a table name."""
    return logs.filter((F.col("kind") == WRITTEN) & F.col("table_name").isNotNull())


def job_outcomes(logs: DataFrame) -> DataFrame:
    """Aggregate each job's time span, table and row counts, and overall ``outcome``, counting each table once."""
    written_table = F.when(F.col("kind") == WRITTEN, F.col("table_name")).alias(
        "written_table"
    )
    return (
        logs.filter(F.col("job_id").isNotNull())
        .groupBy(*JOB_KEYS, written_table)
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.max_by("records", "log_id").alias("records"),
            *[F.bool_or(F.col("kind") == kind).alias(kind) for kind in _OUTCOMES],
        )
        .groupBy(*JOB_KEYS)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.count("written_table").alias("table_count"),
            F.coalesce(
                F.sum(F.when(F.col("written_table").isNotNull(), F.col("records"))),
                F.lit(0),
            ).alias("total_records"),
            _outcome(F.col),
        )
    )


def silent_failures(logs: DataFrame) -> DataFrame:
    """Find tables that are ``missing``, or ``shrunk`` by more than half, between consecutive successful jobs."""
    successful_jobs = with_position(
        _aggregate_job_outcomes(logs).filter(F.col("outcome") == COMPLETED),
        ["endpoint_id"],
        JOB_ORDER,
    )
    previous_jobs = successful_jobs.select(
        "endpoint_id",
        (F.col("position") + 1).alias("position"),
        F.col("job_id").alias("previous_job_id"),
    )
    loads = get_latest_by_key(
        filter_table_loads(logs).select(*JOB_KEYS, "table_name", "log_id", "records"),
        [*JOB_KEYS, "table_name"],
        ["log_id"],
    )
    previous_loads = loads.drop("log_id").withColumnsRenamed(
        {"job_id": "previous_job_id", "records": "previous_records"}
    )

    has_shrunk = F.col("records").cast("decimal(20, 0)") * 2 < F.col("previous_records")
    problem = F.when(F.col("log_id").isNull(), "missing").when(has_shrunk, "shrunk")
    return (
        successful_jobs.join(previous_jobs, ["endpoint_id", "position"])
        .join(previous_loads, ["endpoint_id", "previous_job_id"])
        .join(loads, [*JOB_KEYS, "table_name"], "left")
        .select(
            *JOB_KEYS,
            "table_name",
            problem.alias("problem"),
            "previous_job_id",
            "previous_records",
            "records",
        )
        .filter(F.col("problem").isNotNull())
    )


def failure_streaks(logs: DataFrame, min_jobs: int = 2) -> DataFrame:
    """Find streaks of consecutive failed jobs.

    Uses gaps and islands: the jobs in a streak, and the job that ends it, share the same count of prior non-failed jobs.
    """
    is_failed = F.col("outcome") == FAILED
    started_at = F.col("first_at")
    return (
        with_exclusive_running_total(
            _aggregate_job_outcomes(logs),
            ["endpoint_id"],
            JOB_ORDER,
            ~is_failed,
            "sound_jobs_before",
        )
        .groupBy("endpoint_id", "sound_jobs_before")
        .agg(
            F.min(F.struct(*JOB_ORDER)).getField("job_id").alias("first_job_id"),
            F.count_if(is_failed).alias("job_count"),
            F.min(started_at).alias("began_at"),
            F.max(F.when(is_failed, started_at)).alias("last_failed_at"),
            F.max(F.when(~is_failed, started_at)).alias("recovered_at"),
        )
        .filter(F.col("job_count") >= min_jobs)
        .drop("sound_jobs_before")
    )


def compute_freshness(
    logs: DataFrame, as_of: datetime, max_age: timedelta = MAX_TABLE_AGE
) -> DataFrame:
    """Return each table's load count, latest write and ``stale`` flag at ``as_of``."""
    return (
        filter_table_loads(logs)
        .filter(F.col("logged_at") <= F.lit(as_of))
        .select("log_id", "endpoint_id", "table_name", "logged_at", "records")
        .distinct()
        .groupBy("endpoint_id", "table_name")
        .agg(
            F.count("*").alias("load_count"),
            F.max("logged_at").alias("written_at"),
            F.max_by("records", F.struct("logged_at", "log_id")).alias("records"),
        )
        .withColumn("stale", is_stale(F.col("written_at"), as_of, max_age))
    )


def _aggregate_job_outcomes(logs: DataFrame) -> DataFrame:
    events = logs.filter(F.col("job_id").isNotNull())
    return events.groupBy(*JOB_KEYS).agg(
        F.min("logged_at").alias("first_at"),
        _outcome(lambda kind: F.col("kind") == kind),
    )


def _outcome(matches_kind: Callable[[str], Column]) -> Column:
    candidates = [F.when(F.bool_or(matches_kind(kind)), kind) for kind in _OUTCOMES]
    return F.coalesce(*candidates, F.lit("unfinished")).alias("outcome")
