"""Schemas and readers for the service's tables, stored as ``NAME.parquet`` (a file or a folder) in one data folder."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tablewright.frames import repartition_small_scan

_PAIRS = "array<struct<key string, value string>>"
_STORED_FILE = (
    "file_path string, modified_at timestamp, size_bytes bigint, content string"
)
_STATEMENT = """struct<
    statement_no bigint, paid string, method string,
    net struct<cents bigint, currency string, bank struct<code string>, shares array<bigint>>,
    earnings array<struct<
        kind string, cents bigint, hours double, rate struct<cents bigint, unit string>, codes array<string>>>,
    deductions array<struct<name string, cents bigint, pre_tax boolean>>>"""

SCHEMAS = {
    "endpoint_specs": f"""
        endpoint_id bigint, tenant string, api string, database_name string, schema_name string,
        endpoint string, custom_name string, http_method string, data_url string,
        params {_PAIRS}, headers {_PAIRS}, payload {_PAIRS},
        auth_mode string, auth_url string, username string, password string, access_token string,
        paging string, count_path string, limit_path string, offset_param string, limit_param string,
        static_limit int, next_path string, record_limit int, format_limit int,
        destination_type string, schedule string""",
    "sync_runs": "run_id bigint, endpoint_id bigint, started_at timestamp, finished_at timestamp, status string",
    "raw_documents": """
        doc_id bigint, endpoint_id bigint, endpoint_name string, run_id bigint, account_id bigint,
        page_no int, pos int, landed_at timestamp, body string""",
    "scan_requests": f"request_id bigint, endpoint_id bigint, account_id bigint, params {_PAIRS}, queued_at timestamp",
    "api_responses": """
        response_id bigint, endpoint_id bigint, http_method string, url string, status int, body string,
        fetched_at timestamp, elapsed_ms int""",
    "warehouse_workers": """
        worker_gid string, tenant string, account_id bigint, worker_key string, full_name string,
        department string, active boolean, updated_at timestamp""",
    "keyed_replies": "reply_id bigint, endpoint_id bigint, worker_key string, body string",
    "pay_batches": f"""
        batch_id bigint, endpoint_id bigint, run_id bigint, landed_at timestamp,
        origin struct<system string, client struct<version bigint, sandbox boolean>>, warnings array<string>,
        responses array<struct<worker_key string, code bigint, body struct<
            status string, paging struct<count bigint, offset bigint>, statements array<{_STATEMENT}>>>>""",
    "landing_files": _STORED_FILE,
    "extract_files": _STORED_FILE,
    "endpoint_logs": """
        log_id bigint, endpoint_id bigint, job_id bigint, kind string, table_name string, records bigint,
        message string, logged_at timestamp, received_at timestamp""",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, fields: Collection[str] | None = None
) -> DataFrame:
    """Read a table, or only the dotted paths in ``fields``. Spark cannot prune fields under nested arrays itself."""
    schema = (
        SCHEMAS[name]
        if fields is None
        else _prune_schema(StructType.fromDDL(SCHEMAS[name]), fields)
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, with at least one partition per core.

    JSON compresses so well that a modest table is read into too few partitions. A table that already
    has enough input splits, as any large one does, is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    return repartition_small_scan(df, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream. The braces make the path a glob, which can match a file or a folder."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def _prune_schema(data_type: DataType, fields: Collection[str]) -> DataType:
    if "" in fields:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, fields))
    pruned_schema = StructType()
    for field in data_type:
        if subpaths := [
            rest
            for name, _, rest in (path.partition(".") for path in fields)
            if name == field.name
        ]:
            pruned_schema.add(
                StructField(field.name, _prune_schema(field.dataType, subpaths))
            )
    return pruned_schema
