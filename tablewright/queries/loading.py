"""Queries that run each load strategy on the raw documents and read the output back for verification."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata, create_local_frame, union_all
from tablewright.functions.variants import (
    as_boolean,
    as_double,
    as_identifier,
    as_long,
    as_string,
)
from tablewright.operators.documents import parse_documents, record_id, select_fields
from tablewright.operators.layout import Lineage
from tablewright.operators.snapshots import (
    RUN_KEYS,
    number_completed_runs,
    get_latest_runs,
)
from tablewright.operators.split import Policy
from tablewright.operators.typed import booleans_to_text
from tablewright.operators.union import align_to_schema
from tablewright.queries.flattening import COMPANY_FIELDS
from tablewright.queries.inputs import (
    COMPANIES,
    CONTACTS,
    TRANSACTIONS,
    read_current_documents,
    read_raw_bodies,
    create_temp_publisher,
    build_snapshot_target,
)
from tablewright.sinks.destinations import BATCH_ROWS
from tablewright.sinks.publish import LoadsByTarget, TableLoad
from tablewright.sinks.raw import (
    RUN_PARTITION_COLUMNS,
    write_raw,
    read_chunks,
    read_raw_rows,
    write_chunks,
)
from tablewright.sources.client import MAX_ENDPOINTS
from tablewright.sources.tables import read_table
from tablewright.workspace import new_folder_path, staging_folder, materialize_parquet

PREVIEW_ROWS = 10

CONTACT_FIELDS = {
    "id": as_long,
    "name": as_string,
    "mail": as_string,
    "email": as_string,
    "opt_in": as_boolean,
    "score": as_identifier,
}
TRANSACTION_FIELDS = {
    "id": as_string,
    "amount": as_double,
    "currency": as_string,
    "channel": as_string,
    "pending": as_boolean,
    "counterparty_name": ("counterparty.name", as_string),
    "bank_code": ("counterparty.bank.code", as_string),
}
EXPORTED_COMPANY_FIELDS = (
    "id",
    "name",
    "code",
    "industry",
    "active",
    "employees",
    "balance",
    "founded",
    "note",
)


def land_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw bodies partitioned by tenant, schema, endpoint and run, and summarize each partition."""
    endpoint_owners = read_table(spark, data_dir, "endpoint_specs").select(
        "endpoint_id", "tenant", "schema_name"
    )
    raw_df = (
        read_table(spark, data_dir, "raw_documents")
        .join(endpoint_owners, "endpoint_id", "left")
        .fillna("unknown", ["tenant", "schema_name"])
    )
    root = new_folder_path(spark, "landing")
    write_raw(raw_df, root)
    return (
        read_raw_rows(spark, root, raw_df.schema)
        .groupBy(*RUN_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("doc_count"),
            F.count_if(F.col("body").isNull()).alias("null_bodies"),
            F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def write_chunked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each endpoint's documents as JSON files of at most ``record_limit`` rows, and count rows and files."""
    limits = (
        read_table(spark, data_dir, "endpoint_specs")
        .filter(F.col("record_limit") > 0)
        .select("endpoint_id", "record_limit")
    )
    root = new_folder_path(spark, "chunks")
    write_chunks(
        parse_documents(read_raw_bodies(spark, data_dir).join(limits, "endpoint_id")),
        root,
    )

    stored_df = read_chunks(spark, root)
    doc_counts = stored_df.groupBy("endpoint_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("doc_id").alias("distinct_docs"),
    )
    rows_per_file = stored_df.groupBy("endpoint_id", "file").count()
    file_stats = rows_per_file.groupBy("endpoint_id").agg(
        F.count("*").alias("file_count"), F.max("count").alias("largest_file")
    )
    return limits.join(doc_counts, "endpoint_id").join(file_stats, "endpoint_id")


def replace_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each contacts endpoint's first run, overwrite it with its last run, and return the resulting tables.

    Each load omits columns that are all null in its run, and ``score`` is numeric unless the run has string scores.
    """
    publisher = create_temp_publisher(spark, new_folder_path(spark, "replace"))
    runs = number_completed_runs(read_table(spark, data_dir, "sync_runs"))
    documents = parse_documents(
        read_raw_bodies(spark, data_dir, CONTACTS).join(runs, RUN_KEYS)
    )
    score_text_field = {"score_text": ("score", as_string)}
    contacts = select_fields(
        documents,
        ["doc_id", *RUN_KEYS, "run_no"],
        "doc",
        CONTACT_FIELDS | score_text_field,
    )

    with staging_folder(spark) as folder:
        staged_df = materialize_parquet(
            contacts, folder, "contacts", partition_by=RUN_KEYS
        )
        non_null_counts = [
            F.count(name).alias(name)
            for name in ("doc_id", "score_text", *CONTACT_FIELDS)
        ]
        sorted_runs = sorted(
            collect_metadata(
                staged_df.groupBy("run_no", *RUN_KEYS).agg(*non_null_counts), "runs"
            )
        )
        first_runs = {run.endpoint_id: run for run in reversed(sorted_runs)}
        last_runs = {run.endpoint_id: run for run in sorted_runs}
        publisher.publish_tables(
            _build_contact_loads(staged_df, first_runs.values())
        ).raise_for_failures()
        tables = (
            publisher.publish_tables(
                _build_contact_loads(staged_df, last_runs.values())
            )
            .raise_for_failures()
            .tables
        )
    empty_df = contacts.drop("run_no", "score_text").limit(0)
    return union_all(
        [
            empty_df,
            *(
                align_to_schema(publisher.read(table), empty_df.schema)
                for table in tables
            ),
        ]
    )


def append_root_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table of current bank transactions in batches, with booleans as strings, and return it."""
    publisher = create_temp_publisher(spark, new_folder_path(spark, "batches"))
    documents = read_current_documents(spark, data_dir, TRANSACTIONS)
    transactions = select_fields(
        documents, ["doc_id", "endpoint_id"], "doc", TRANSACTION_FIELDS
    )
    target = replace(
        build_snapshot_target(endpoint_id=0, run_id=0), batch_rows=BATCH_ROWS
    )
    with staging_folder(spark) as folder:
        staged_df = materialize_parquet(
            booleans_to_text(transactions), folder, "transactions"
        )
        table_load = TableLoad(
            "TRANSACTIONS", staged_df.count(), lambda: staged_df, batch_key="doc_id"
        )
        [published_table] = (
            publisher.publish_tables({target: [table_load]}).raise_for_failures().tables
        )
    return publisher.read(published_table)


def export_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each endpoint's current companies as a CSV table, then read the tables back and return their union."""
    publisher = create_temp_publisher(spark, new_folder_path(spark, "export"))
    fields = {name: COMPANY_FIELDS[name] for name in EXPORTED_COMPANY_FIELDS}
    documents = read_current_documents(spark, data_dir, COMPANIES)
    companies = booleans_to_text(
        select_fields(documents, ["doc_id", *RUN_KEYS], "doc", fields)
    )
    empty_df = companies.drop("run_id").limit(0)

    with staging_folder(spark) as folder:
        staged_df = materialize_parquet(
            companies, folder, "companies", partition_by=RUN_KEYS
        )

        def get_endpoint_rows(endpoint_id: int) -> DataFrame:
            return staged_df.filter(F.col("endpoint_id") == endpoint_id).select(
                *empty_df.columns
            )

        loads = {}
        for endpoint_id, run_id, row_count in collect_metadata(
            staged_df.groupBy(*RUN_KEYS).count(), "endpoints", MAX_ENDPOINTS
        ):
            table_load = TableLoad(
                COMPANIES.upper(), row_count, partial(get_endpoint_rows, endpoint_id)
            )
            loads[build_snapshot_target(endpoint_id, run_id, "csv")] = [table_load]
        tables = publisher.publish_tables(loads).raise_for_failures().tables
    return union_all([empty_df, *map(publisher.read, tables)])


def preview_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each endpoint's current root table, then read back its first ten rows and its row count."""
    publisher = create_temp_publisher(spark, new_folder_path(spark, "preview"))
    latest_runs = get_latest_runs(read_table(spark, data_dir, "sync_runs")).select(
        *RUN_KEYS
    )
    targets = [
        build_snapshot_target(*run)
        for run in collect_metadata(latest_runs, "endpoints", MAX_ENDPOINTS)
    ]
    documents = read_current_documents(spark, data_dir).withColumn(
        "record_id", record_id()
    )
    publication = publisher.publish_documents(
        documents,
        targets,
        Policy.ROOT_ONLY,
        Lineage(["endpoint_id", "doc_id", "record_id"]),
    )

    empty_df = create_local_frame(
        spark, [], "endpoint_id bigint, doc_id bigint, record_id string"
    )
    preview_columns = [F.col(name.upper()).alias(name) for name in empty_df.columns]
    stored_df = union_all(
        [
            empty_df,
            *[
                publisher.read(table).select(*preview_columns)
                for table in publication.raise_for_failures().tables
            ],
        ]
    )
    numbered_df = stored_df.withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy("endpoint_id").orderBy("doc_id")),
    )
    row_counts = stored_df.groupBy("endpoint_id").agg(F.count("*").alias("table_rows"))
    preview = numbered_df.filter(F.col("row_no") <= PREVIEW_ROWS).join(
        row_counts, "endpoint_id"
    )
    return preview.select("endpoint_id", "row_no", "doc_id", "record_id", "table_rows")


def _build_contact_loads(contacts: DataFrame, runs: Iterable[Row]) -> LoadsByTarget:
    """Build a contacts table load for each run, using the run's non-null count for each column."""

    def get_run_rows(run: Row) -> DataFrame:
        run_df = contacts.filter(
            (F.col("endpoint_id") == run.endpoint_id) & (F.col("run_id") == run.run_id)
        )
        typed_df = (
            run_df
            if run.score_text
            else run_df.withColumn("score", F.col("score").cast("bigint"))
        )
        return typed_df.select(
            "doc_id", *RUN_KEYS, *[name for name in CONTACT_FIELDS if run[name]]
        )

    return {
        build_snapshot_target(run.endpoint_id, run.run_id): [
            TableLoad(CONTACTS.upper(), run.doc_id, partial(get_run_rows, run))
        ]
        for run in runs
    }
