"""Query API endpoints with lookup keys read from a warehouse column."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.urls import build_url, merge_pairs_to_map
from tablewright.operators.ordering import with_exclusive_running_total
from tablewright.sources.client import ApiClient
from tablewright.sources.paging import PAGE_COLUMNS, validate_pages, scan_by_offset
from tablewright.sources.specs import (
    PAGING_SETTINGS,
    destination_kind,
    has_valid_paging,
)

KEYS_PER_REQUEST = 100
# Payload entries that give the source table and column of an endpoint's keys, and their field name in a request.
TABLE_ENTRY = "Table"
COLUMN_ENTRY = "Column"
NAME_ENTRY = "PayloadKey"


@dataclass(frozen=True)
class LookupKeys:
    """Keys to look up: ``rows`` has ``endpoint_id`` and ``key``; ``failures`` maps endpoint IDs to key read errors."""

    rows: DataFrame
    failures: dict[int, Exception] = field(default_factory=dict)


KeySource = Callable[[DataFrame], LookupKeys]
"""Reads the lookup keys for the endpoints returned by :func:`select_keyed_endpoints`."""


def select_keyed_endpoints(specs: DataFrame) -> DataFrame:
    """Return the keyed endpoints with their ``url``, ``key_table``, ``key_column`` and ``payload_key``."""
    entries = {
        "key_table": TABLE_ENTRY,
        "key_column": COLUMN_ENTRY,
        "payload_key": NAME_ENTRY,
    }
    keyed_specs = specs.filter(F.col("paging") == "keyed").withColumns(
        {name: merge_pairs_to_map(F.col(name)) for name in ("params", "payload")}
    )
    return keyed_specs.select(
        "endpoint_id",
        "tenant",
        "api",
        "database_name",
        "schema_name",
        destination_kind().alias("destination"),
        build_url(F.col("data_url"), F.col("endpoint"), F.col("params")).alias("url"),
        *[
            F.try_element_at("payload", F.lit(entry)).alias(name)
            for name, entry in entries.items()
        ],
    )


def count_key_occurrences(keys: LookupKeys) -> DataFrame:
    """Return each endpoint's distinct non-null keys, with their occurrence count in ``times``."""
    return (
        keys.rows.filter(F.col("key").isNotNull())
        .groupBy("endpoint_id", "key")
        .agg(F.count("*").alias("times"))
    )


def pack_keys(
    endpoints: DataFrame,
    key_counts: DataFrame,
    keys_per_request: int = KEYS_PER_REQUEST,
) -> DataFrame:
    """Batch keys, including duplicates, into the fewest request bodies ``{"requests": [{payload_key: key}, ...]}``.

    Each endpoint's keys are sorted and split into batches of ``keys_per_request``. Duplicates are kept
    as a count until then, so even a hot key that makes up a third of the table takes only one row.
    """
    key_offsets = with_exclusive_running_total(
        key_counts, ["endpoint_id"], ["key"], F.col("times"), "start"
    )
    start = F.col("start")
    stop = F.col("start") + F.col("times")
    request_ids = F.expr(
        f"sequence(start DIV {keys_per_request}, (start + times - 1) DIV {keys_per_request})"
    )
    request_start = F.col("request_id") * keys_per_request
    count_in_request = F.least(stop, request_start + keys_per_request) - F.greatest(
        start, request_start
    )
    batches = (
        key_offsets.withColumn("request_id", F.explode(request_ids))
        .groupBy("endpoint_id", "request_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("key", count_in_request.cast("int").alias("share"))
                )
            ).alias("keys")
        )
    )
    key_name = F.coalesce("payload_key", "key_column", F.lit("id"))
    entries = F.flatten(
        F.transform(
            "keys",
            lambda entry: F.array_repeat(
                F.create_map(key_name, entry.key), entry.share
            ),
        )
    )
    payload = F.to_json(F.struct(entries.alias("requests")))
    return batches.join(endpoints, "endpoint_id").select(
        "endpoint_id", "request_id", "url", payload.alias("payload_json")
    )


def unpack_keys(requests: DataFrame) -> DataFrame:
    """Explode each request body into one row per key, with ``slot``, ``key_count``, ``payload_key`` and ``key``."""
    entries = F.from_json(
        "payload_json", "requests array<map<string, string>>"
    ).getField("requests")
    return (
        requests.withColumn("_entries", entries)
        .select(
            *requests.columns,
            F.size("_entries").alias("key_count"),
            F.posexplode("_entries").alias("slot", "_entry"),
        )
        .select(
            *requests.columns,
            "key_count",
            "slot",
            F.explode("_entry").alias("payload_key", "key"),
        )
    )


def scan_by_keys(specs: DataFrame, keys: LookupKeys, client: ApiClient) -> DataFrame:
    """Query every keyed endpoint for all its keys, and return the ``PAGE_COLUMNS``.

    Each request is a separate scan. It has one page, unless the endpoint is also configured for
    offset pagination, in which case every page is requested with the same keys.
    """
    requests = pack_keys(select_keyed_endpoints(specs), count_key_occurrences(keys))
    offset_specs = (
        specs.select("endpoint_id", *PAGING_SETTINGS)
        .withColumn("paging", F.lit("offset"))
        .filter(has_valid_paging())
    )
    if not client.transport.pages_keyed_answers or offset_specs.isEmpty():
        return _fetch_single_page(requests, client)
    offset_pages = scan_by_offset(
        requests.join(offset_specs, "endpoint_id"), client, client.send_keys
    ).select(*PAGE_COLUMNS)
    return offset_pages.unionByName(
        _fetch_single_page(requests.join(offset_specs, "endpoint_id", "anti"), client)
    )


def _fetch_single_page(requests: DataFrame, client: ApiClient) -> DataFrame:
    responses = client.send_keys(
        requests.withColumn("page_no", F.lit(0).cast("bigint"))
    )
    return validate_pages(responses, "keyed", "object", "array").select(*PAGE_COLUMNS)
