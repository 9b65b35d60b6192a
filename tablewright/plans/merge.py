"""Merge full snapshots into one table of each record's latest document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata, is_in_ids
from tablewright.operators.snapshots import (
    RECORD_KEYS,
    RUN_KEYS,
    RUN_ORDER,
    number_completed_runs,
    get_latest_runs,
    parse_records_with_id,
)
from tablewright.sinks.incremental import UpsertTable

_LATEST_RECORD_SCHEMA = """endpoint_id bigint, account_id bigint, record_id string, started_at timestamp, run_id bigint,
    doc_id bigint, body string, first_run struct<started_at timestamp, run_id bigint>, deleted boolean"""


def upsert_history(runs: DataFrame, raw: DataFrame, path: str) -> DataFrame:
    """Upsert all completed runs in order, one run per endpoint in each step, and return the table.

    Committed steps are skipped, so repeating the call resumes after an interruption.
    """
    steps = number_completed_runs(runs).groupBy("run_no").agg(F.collect_list("run_id"))
    for run_no, run_ids in sorted(collect_metadata(steps, "steps")) or [(0, [])]:
        table = upsert_runs(
            runs, raw.filter(is_in_ids("run_id", run_ids)), path, run_no
        )
    return table


def upsert_runs(
    runs: DataFrame, raw: DataFrame, path: str, step: int | None = None
) -> DataFrame:
    """Upsert the completed runs in ``raw`` into the table at ``path``, and return that table.

    ``runs`` holds all run markers so far, and ``raw`` need only hold the new runs. The latest run takes
    precedence, so runs may arrive individually, in batches, out of order or more than once. A record is flagged
    as ``deleted`` while it is missing from its endpoint's latest run.
    """
    latest_runs = get_latest_runs(runs).select(
        "endpoint_id", F.col("run_id").alias("newest_run_id")
    )

    def merge_records(df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct(*RUN_ORDER, "doc_id", "body"))
        merged = df.groupBy(*RECORD_KEYS).agg(
            latest_record.alias("winner"), F.min("first_run").alias("first_run")
        )
        is_deleted = ~F.equal_null("winner.run_id", "newest_run_id")
        return merged.join(latest_runs, "endpoint_id", "left").select(
            *RECORD_KEYS, "winner.*", "first_run", is_deleted.alias("deleted")
        )

    records = parse_records_with_id(
        raw.join(runs.filter(F.col("status") == "completed"), RUN_KEYS)
    ).select(
        *RECORD_KEYS,
        *RUN_ORDER,
        "doc_id",
        "body",
        F.struct(*RUN_ORDER).alias("first_run"),
        F.lit(False).alias("deleted"),
    )
    table = UpsertTable(raw.sparkSession, path, _LATEST_RECORD_SCHEMA, merge_records)
    table.upsert(records, step)
    return table.read()
