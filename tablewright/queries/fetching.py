"""Individual API ingestion steps, replayed against recorded traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.variants import array_length, as_long, is_object, get_member
from tablewright.operators.documents import document_summary, split_pages, with_json
from tablewright.operators.traffic import replay_retries
from tablewright.queries.inputs import load_recorded_api, load_worker_keys
from tablewright.sources.client import ApiClient
from tablewright.sources.gate import (
    ACCEPTED,
    OK,
    validate_responses,
    extract_paging_text,
)
from tablewright.sources.keyed import (
    select_keyed_endpoints,
    pack_keys,
    unpack_keys,
    count_key_occurrences,
)
from tablewright.sources.paging import (
    PROBE_PAGE,
    scan_by_links,
    scan_by_offset,
    scan_until_empty,
)
from tablewright.sources.recorded import get_latest_replies
from tablewright.sources.specs import build_initial_requests, validate_scans
from tablewright.sources.tables import read_for_parsing, read_table
from tablewright.workspace import new_folder_path, materialize_parquet


def validate_scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation error, if any, in each queued scan's settings."""
    specs = read_table(spark, data_dir, "endpoint_specs")
    scans = read_table(spark, data_dir, "scan_requests")
    return validate_scans(specs, scans).select("request_id", "endpoint_id", "verdict")


def build_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP method, initial URL and JSON payload of each scan whose endpoint has a data URL."""
    specs = read_table(spark, data_dir, "endpoint_specs").filter(
        F.col("data_url") != ""
    )
    requests = build_initial_requests(
        specs, read_table(spark, data_dir, "scan_requests")
    )
    return requests.select("request_id", "http_method", "url", "payload_json")


def resolve_request_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers that each scan sends, with the authorization value masked by a hash."""
    client = ApiClient.connect(
        read_table(spark, data_dir, "endpoint_specs"),
        load_recorded_api(spark, data_dir),
    )
    request_headers = read_table(spark, data_dir, "scan_requests").join(
        client.masked_headers(spark), "endpoint_id"
    )
    return request_headers.select("request_id", "header_name", "header_value")


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final response for each URL, retrying transient failures once."""
    return replay_retries(read_table(spark, data_dir, "api_responses"))


def fetch_offset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all pages reported by each offset scan's probe request, and return their status and item count."""
    pages = scan_by_offset(
        *_build_requests_and_client(spark, data_dir, "offset")
    ).filter(F.col("page_no") != PROBE_PAGE)
    item_count = F.when(
        F.col("verdict") == "ok", array_length(get_member("page", "items"))
    )
    return pages.select(
        "request_id", "page_no", "url", "status", item_count.alias("item_count")
    )


def fetch_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each fixed-limit scan until an empty page (``end``) or its first ``failed`` page."""
    pages = scan_until_empty(
        *_build_requests_and_client(spark, data_dir, "fixed_limit")
    )
    element_count = F.when(F.col("verdict") == "ok", array_length(F.col("page")))
    outcome = (
        F.when(element_count > 0, "data")
        .when(element_count == 0, "end")
        .otherwise("failed")
    )
    return pages.select(
        "request_id",
        "page_no",
        "url",
        outcome.alias("outcome"),
        element_count.alias("element_count"),
    )


def follow_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each next-link scan to its ``end``, a ``cycle`` or a ``failed`` page."""
    pages = scan_by_links(*_build_requests_and_client(spark, data_dir, "next_link"))
    outcome = (
        F.when(F.col("verdict") != "ok", "failed")
        .when(F.col("link").isNull(), "end")
        .when(F.col("is_last"), "cycle")
        .otherwise("more")
    )
    return pages.select("request_id", "page_no", "url", outcome.alias("outcome"))


def batch_key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed endpoints' request bodies, and return batching statistics for every key written."""
    endpoints = select_keyed_endpoints(
        read_table(spark, data_dir, "endpoint_specs")
    ).filter(F.col("payload_key").isNotNull())
    key_batches = pack_keys(
        endpoints, count_key_occurrences(load_worker_keys(spark, data_dir)(endpoints))
    )
    bodies = materialize_parquet(
        key_batches, new_folder_path(spark, "keys"), "requests"
    )
    key_stats = (
        unpack_keys(bodies)
        .groupBy("endpoint_id", F.col("key").alias("worker_key"), "payload_key")
        .agg(F.count("*").alias("times_sent"), F.max("key_count").alias("largest_body"))
    )
    return key_stats.join(
        bodies.groupBy("endpoint_id").agg(F.count("*").alias("body_count")),
        "endpoint_id",
    )


def fetch_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each worker key as ``answered``, ``missing`` or ``malformed``, and flag truncated responses."""
    keys = count_key_occurrences(
        load_worker_keys(spark, data_dir)(
            select_keyed_endpoints(read_table(spark, data_dir, "endpoint_specs"))
        )
    )
    replies = with_json(
        read_for_parsing(spark, data_dir, "keyed_replies"), "body", "reply"
    ).select(
        "endpoint_id",
        F.col("worker_key").alias("key"),
        "reply_id",
        F.when(is_object(F.col("reply")), "answered")
        .otherwise("malformed")
        .alias("outcome"),
        as_long(get_member("reply", "code")).alias("code"),
        as_long(get_member("reply", "body", "paging", "count")).alias("declared_count"),
        array_length(get_member("reply", "body", "statements")).alias(
            "statement_count"
        ),
    )
    return keys.join(
        get_latest_replies(replies), ["endpoint_id", "key"], "left"
    ).select(
        "endpoint_id",
        F.col("key").alias("worker_key"),
        F.col("times").alias("times_asked"),
        F.coalesce("outcome", F.lit("missing")).alias("outcome"),
        "code",
        "declared_count",
        "statement_count",
        F.coalesce(
            F.col("declared_count") > F.col("statement_count"), F.lit(False)
        ).alias("truncated"),
    )


def gate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every recorded response and quarantine the rejected ones."""
    specs = read_table(spark, data_dir, "endpoint_specs")
    responses = read_for_parsing(spark, data_dir, "api_responses")
    return validate_responses(
        specs, responses, new_folder_path(spark, "rejected")
    ).select("response_id", "endpoint_id", "verdict")


def extract_paging_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the total count, page size and next link from every response, using its endpoint's configured paths."""
    paths = read_table(spark, data_dir, "endpoint_specs").select(
        "endpoint_id", "count_path", "limit_path", "next_path"
    )
    pages = with_json(
        read_for_parsing(spark, data_dir, "api_responses").join(
            paths, "endpoint_id", "left"
        ),
        "body",
        "page",
    )
    return pages.select(
        "response_id",
        *[
            extract_paging_text(f"{name}_path").alias(f"{name}_text")
            for name in ("count", "limit", "next")
        ],
    )


def pages_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the accepted responses into documents, excluding auth token responses."""
    token_urls = read_table(spark, data_dir, "endpoint_specs").select(
        F.col("auth_url").alias("url")
    )
    pages = read_for_parsing(spark, data_dir, "api_responses").filter(
        F.col("status").isin(OK, ACCEPTED)
    )
    documents = split_pages(pages.join(token_urls, "url", "anti"), keep_text=True)
    return documents.select(
        "response_id", "pos", "endpoint_id", *document_summary(), "document"
    )


def _build_requests_and_client(
    spark: SparkSession, data_dir: str, paging: str
) -> tuple[DataFrame, ApiClient]:
    specs = read_table(spark, data_dir, "endpoint_specs").filter(
        F.col("paging") == paging
    )
    requests = build_initial_requests(
        specs, read_table(spark, data_dir, "scan_requests")
    )
    return requests, ApiClient.connect(specs, load_recorded_api(spark, data_dir))
