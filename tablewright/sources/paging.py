"""Four pagination strategies, each handling any number of scans at once.

Each takes the rows from ``build_initial_requests`` and returns one row per fetched page, with the
``PAGE_COLUMNS`` and the parsed ``page``. ``verdict`` is ``ok``, or the reason the page invalidates
its scan. A probe is not part of the data and has page number -1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import union_all
from tablewright.functions.urls import add_parameter
from tablewright.functions.variants import array_length
from tablewright.operators.documents import OVERFLOW, with_overflow_flag, with_json
from tablewright.sources.client import ApiClient
from tablewright.sources.gate import (
    ACCEPTED,
    OK,
    next_link,
    extract_paging_number,
    response_verdict,
)
from tablewright.sources.specs import has_valid_paging
from tablewright.workspace import cut_lineage

PAGE_COLUMNS = (
    "endpoint_id",
    "request_id",
    "page_no",
    "url",
    "status",
    "body",
    "verdict",
)
PROBE_PAGE = -1
# Verdicts for data that exists but was not ingested. Publishing the other scans would make it look deleted.
INCOMPLETE_VERDICTS = ("too_many_pages", "too_large")

_PAGES_PER_BLOCK = 1024

Send = Callable[[DataFrame], DataFrame]


def can_start_scan() -> Column:
    """Return whether a scan has a URL and valid pagination settings."""
    return F.col("url").isNotNull() & has_valid_paging()


def validate_pages(responses: DataFrame, paging: str, *allowed_kinds: str) -> DataFrame:
    """Add the parsed ``page`` and its ``verdict`` for the given pagination mode."""
    verdict = response_verdict(F.lit(paging), allowed_kinds)
    verdict = F.when(
        F.col(OVERFLOW) & F.col("status").isin(OK, ACCEPTED), "too_large"
    ).otherwise(verdict)
    return (
        with_json(with_overflow_flag(responses), "body", "page")
        .withColumn("verdict", verdict)
        .drop(OVERFLOW)
    )


def scan_single_page(requests: DataFrame, client: ApiClient) -> DataFrame:
    """Fetch a single page for each request to an unpaginated endpoint."""
    responses = client.send(
        _scans(requests, "none").withColumn("page_no", F.lit(0).cast("bigint"))
    )
    return validate_pages(responses, "none", "object", "array")


def scan_by_offset(
    requests: DataFrame, client: ApiClient, send: Send | None = None
) -> DataFrame:
    """Probe each scan for its total and page size, then fetch all pages of all scans in parallel."""
    scans = _scans(requests, "offset", "count_path", "limit_path", "offset_param")
    send = send or client.send
    probes = cut_lineage(fetch_probe_pages(scans, send, client.transport.max_pages))
    non_empty_scans = probes.filter("verdict = 'ok' AND total > 0").select(
        *scans.columns, "total", "page_size"
    )
    pages = fetch_offset_page_range(
        non_empty_scans, F.lit(0), last_offset_page_no(), send
    ).select(*PAGE_COLUMNS, "page")
    return pages.unionByName(probes.select(*PAGE_COLUMNS), allowMissingColumns=True)


def scan_until_empty(requests: DataFrame, client: ApiClient) -> DataFrame:
    """Advance each scan's offset by its fixed limit, up to and including its first empty or failed page.

    The page count is unknown, so active scans prefetch pages in exponentially growing batches. Pages
    fetched past the end of a scan are dropped.
    """
    growth_factor = client.transport.wave_growth
    active_scans = _scans(
        requests, "fixed_limit", "offset_param", "limit_param", "static_limit"
    )
    batches, start, stop = [], 0, growth_factor
    while not batches or not active_scans.isEmpty():
        pages = fetch_fixed_limit_page_range(
            active_scans, F.lit(start), F.lit(stop - 1), client
        )
        batch = cut_lineage(pages.select(*PAGE_COLUMNS, "has_data"))
        last_pages = (
            batch.filter(~F.col("has_data"))
            .groupBy("request_id")
            .agg(F.min("page_no").alias("last_page"))
        )
        scans = cut_lineage(active_scans.join(last_pages, "request_id", "left"))
        in_scan = F.col("last_page").isNull() | (F.col("page_no") <= F.col("last_page"))
        batches.append(
            batch.join(scans.select("request_id", "last_page"), "request_id").filter(
                in_scan
            )
        )
        active_scans = scans.filter(F.col("last_page").isNull()).drop("last_page")
        start, stop = stop, stop * growth_factor
    return with_json(
        with_overflow_flag(union_all(batches).select(*PAGE_COLUMNS)), "body", "page"
    ).drop(OVERFLOW)


def scan_by_links(requests: DataFrame, client: ApiClient) -> DataFrame:
    """Follow each scan's next links until one is missing, fails or forms a cycle. Pages also include their ``link``."""
    initial_state = {
        "page_no": F.lit(0).cast("bigint"),
        "visited": F.lit(None).cast("array<string>"),
    }
    return fetch_linked_pages(
        _scans(requests, "next_link", "next_path").withColumns(initial_state), client
    )


def fetch_probe_pages(scans: DataFrame, send: Send, max_pages: int | None) -> DataFrame:
    """Send a probe request for each scan, and add the response with the ``total`` and ``page_size`` it reports."""
    verdict = (
        F.when(F.col("verdict") != "ok", F.col("verdict"))
        .when(~F.expr("(total >= 0 AND page_size > 0) IS TRUE"), "no_counts")
        .when(last_offset_page_no() >= F.lit(max_pages), "too_many_pages")
        .otherwise("ok")
    )
    return (
        validate_pages(send(scans), "offset", "object")
        .withColumns(
            {
                "total": extract_paging_number("count_path"),
                "page_size": extract_paging_number("limit_path"),
            }
        )
        .withColumns({"verdict": verdict, "page_no": F.lit(PROBE_PAGE).cast("bigint")})
        .drop("page")
    )


def last_offset_page_no() -> Column:
    return F.expr("(total - 1) DIV page_size")


def fetch_offset_page_range(
    scans: DataFrame, first_page: Column, last_page: Column, send: Send
) -> DataFrame:
    """Fetch ``first_page`` through ``last_page`` of scans that have been probed."""
    url = add_parameter(
        F.col("url"), F.col("offset_param"), F.col("page_no") * F.col("page_size")
    )
    return validate_pages(
        send(
            _explode_page_numbers(scans, first_page, last_page).withColumn("url", url)
        ),
        "offset",
        "object",
    )


def fetch_fixed_limit_page_range(
    scans: DataFrame, first_page: Column, last_page: Column, client: ApiClient
) -> DataFrame:
    """Fetch ``first_page`` through ``last_page`` of fixed-limit scans, and add a ``has_data`` flag to each page."""
    url = add_parameter(
        F.col("url"), F.col("offset_param"), F.col("page_no") * F.col("static_limit")
    )
    url = add_parameter(url, F.col("limit_param"), F.col("static_limit"))
    has_data = (F.col("verdict") == "ok") & (array_length(F.col("page")) > 0)
    exceeds_max_pages = has_data & (
        F.col("page_no") >= F.lit(client.transport.max_pages)
    )
    pages = validate_pages(
        client.send(
            _explode_page_numbers(scans, first_page, last_page).withColumn("url", url)
        ),
        "fixed_limit",
        "array",
    )
    verdict = F.when(exceeds_max_pages, "too_many_pages").otherwise(F.col("verdict"))
    return pages.withColumn("verdict", verdict).withColumn("has_data", has_data)


def fetch_linked_pages(
    scans: DataFrame, client: ApiClient, most_pages: int | None = None
) -> DataFrame:
    """Follow next links from each scan's ``url``, numbering from ``page_no``, to the end or for ``most_pages`` pages."""
    pages = validate_pages(client.follow(scans, most_pages), "next_link", "object")
    exceeds_max_pages = F.col("page_no") >= F.lit(client.transport.max_pages)
    pages = pages.withColumn(
        "verdict",
        F.when(exceeds_max_pages, "too_many_pages").otherwise(F.col("verdict")),
    )
    return pages.select(
        *PAGE_COLUMNS, "page", "is_last", next_link(F.col("next_path")).alias("link")
    )


def _scans(requests: DataFrame, paging: str, *setting_cols: str) -> DataFrame:
    valid_requests = requests.filter((F.col("paging") == paging) & can_start_scan())
    return valid_requests.select(
        "endpoint_id", "request_id", "url", "payload_json", *setting_cols
    )


def _explode_page_numbers(
    scans: DataFrame, first_page: Column, last_page: Column
) -> DataFrame:
    """Explode each scan into one row per ``page_no``, repartitioning in blocks to spread long scans across the cluster."""
    block_start = F.col("_block")
    blocks = scans.withColumn(
        "_block",
        F.explode(
            F.sequence(first_page.cast("bigint"), last_page, F.lit(_PAGES_PER_BLOCK))
        ),
    )
    page_numbers = F.sequence(
        block_start,
        block_start + F.least(last_page - block_start, F.lit(_PAGES_PER_BLOCK - 1)),
    )
    num_partitions = scans.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(num_partitions, "request_id", "_block").select(
        *scans.columns, F.explode(page_numbers).alias("page_no")
    )
