"""Compare an endpoint's successive full snapshots (runs) at the record level.

Document bodies are reduced to an ID and a fingerprint before any shuffle, and records are deduplicated
within each run by aggregation. Window partitions therefore hold at most one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.frames import with_column_evaluated_once, get_latest_by_key
from tablewright.operators.documents import (
    parse_keyed_documents,
    parse_documents,
    record_id,
    with_fingerprint,
)
from tablewright.operators.split import catalog_tables

RUN_KEYS = ["endpoint_id", "run_id"]
RECORD_KEYS = ["endpoint_id", "account_id", "record_id"]
RUN_ORDER = ["started_at", "run_id"]


def number_completed_runs(runs: DataFrame) -> DataFrame:
    """Assign each endpoint's completed runs a ``run_no`` from 1 to ``last_run_no``, ordered by start time."""
    endpoint_window = Window.partitionBy("endpoint_id")
    ordered_window = endpoint_window.orderBy(*RUN_ORDER)
    return runs.filter(F.col("status") == "completed").select(
        *RUN_KEYS,
        "started_at",
        F.row_number().over(ordered_window).alias("run_no"),
        F.count("*").over(endpoint_window).alias("last_run_no"),
        F.lead("started_at").over(ordered_window).alias("next_started_at"),
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest completed run for each endpoint."""
    return get_latest_by_key(
        runs.filter(F.col("status") == "completed").select(*RUN_KEYS, "started_at"),
        ["endpoint_id"],
        RUN_ORDER,
    )


def filter_by_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return rows.join(runs.select(*RUN_KEYS), RUN_KEYS, "semi")


def parse_records_with_id(raw: DataFrame) -> DataFrame:
    """Parse raw documents, add ``record_id``, and drop rows where it is null."""
    return with_column_evaluated_once(
        parse_documents(raw), "record_id", record_id()
    ).filter(F.col("record_id").isNotNull())


def diff_last_runs(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the records ``added``, ``removed`` or ``changed`` in each endpoint's latest completed run."""
    last_two_runs = number_completed_runs(runs).filter(
        F.col("run_no") >= F.col("last_run_no") - 1
    )
    is_latest_run = F.col("run_no") == F.col("last_run_no")
    version = F.struct("doc_id", "fingerprint")
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        with_fingerprint(parse_records_with_id(raw.join(last_two_runs, RUN_KEYS)))
        .groupBy(*RECORD_KEYS)
        .agg(
            F.max(F.when(~is_latest_run, version)).alias("old"),
            F.max(F.when(is_latest_run, version)).alias("new"),
        )
        .filter(~F.equal_null("old.fingerprint", "new.fingerprint"))
        .select(
            *RECORD_KEYS,
            change_kind.alias("change_kind"),
            F.col("old.doc_id").alias("old_doc_id"),
            F.col("new.doc_id").alias("new_doc_id"),
        )
    )


def record_history(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per sequence of consecutive runs in which a record is unchanged."""
    records = with_fingerprint(
        parse_records_with_id(raw.join(number_completed_runs(runs), RUN_KEYS))
    )
    dedup_keys = [*RECORD_KEYS, "run_no", "started_at", "next_started_at"]
    deduplicated = get_latest_by_key(
        records.select(*dedup_keys, "doc_id", "fingerprint"), dedup_keys, ["doc_id"]
    )

    record_window = Window.partitionBy(*RECORD_KEYS).orderBy("run_no")
    is_same_version = (F.lag("run_no").over(record_window) == F.col("run_no") - 1) & (
        F.lag("fingerprint").over(record_window) == F.col("fingerprint")
    )
    return (
        deduplicated.withColumn("is_new", ~F.coalesce(is_same_version, F.lit(False)))
        .withColumn("version_no", F.count_if("is_new").over(record_window).cast("int"))
        .groupBy(*RECORD_KEYS, "version_no")
        .agg(
            F.min_by("doc_id", "run_no").alias("doc_id"),
            F.min("started_at").alias("valid_from"),
            F.max_by("next_started_at", "run_no").alias("valid_to"),
            F.count("*").cast("int").alias("run_count"),
        )
    )


def find_duplicate_records(raw: DataFrame) -> DataFrame:
    """Find records duplicated within a run, with their distinct page and version counts."""
    return (
        with_fingerprint(parse_records_with_id(raw))
        .groupBy("endpoint_id", "run_id", "account_id", "record_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("page_no").alias("page_count"),
            F.count_distinct("fingerprint").alias("version_count"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
        .filter(F.col("copies") > 1)
    )


def find_dropped_tables(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Find tables produced by an earlier completed run but missing from the latest one."""
    run_columns = [*RUN_KEYS, "run_no", "last_run_no"]
    catalog = catalog_tables(
        parse_keyed_documents(raw.join(number_completed_runs(runs), RUN_KEYS)),
        run_columns,
    )
    row_counts = catalog.groupBy(*run_columns, "table_name").agg(
        F.sum("row_count").alias("row_count")
    )
    last_seen = get_latest_by_key(row_counts, ["endpoint_id", "table_name"], ["run_no"])
    dropped_tables = last_seen.filter(F.col("run_no") < F.col("last_run_no"))
    return dropped_tables.select(
        "endpoint_id", "table_name", F.col("run_id").alias("last_run_id"), "row_count"
    )
