"""Ingest endpoints and overwrite their tables: validate, authenticate, fetch, land, normalize, publish, log."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import (
    collect_metadata,
    fingerprint,
    is_in_ids,
    run_concurrently,
)
from tablewright.functions.keys import document_key
from tablewright.operators.documents import with_overflow_flag, split_pages
from tablewright.operators.layout import Lineage
from tablewright.operators.split import Policy
from tablewright.sinks.audit import AuditLog, Event, failure_event
from tablewright.sinks.destinations import Target
from tablewright.sinks.publish import Publication, Publisher
from tablewright.sinks.raw import RUN_PARTITION_COLUMNS, write_raw, read_raw_rows
from tablewright.sources.client import MAX_ENDPOINTS, ApiClient, Transport
from tablewright.sources.journal import ScanJournal
from tablewright.sources.keyed import KeySource, select_keyed_endpoints, scan_by_keys
from tablewright.sources.paging import (
    INCOMPLETE_VERDICTS,
    PAGE_COLUMNS,
    PROBE_PAGE,
    can_start_scan,
    scan_by_links,
    scan_by_offset,
    scan_single_page,
    scan_until_empty,
)
from tablewright.sources.specs import (
    PAGING_MODES,
    destination_kind,
    settings_verdict,
    source_name,
    build_initial_requests,
    validate_scans,
)
from tablewright.workspace import child_path, cut_lineage

FAULTY_SETTINGS = "faulty_settings"
LANDED = "landed"
SCANS_FAILED = "scans_failed"

_SCANNERS = {
    "none": scan_single_page,
    "offset": scan_by_offset,
    "fixed_limit": scan_until_empty,
    "next_link": scan_by_links,
}
SCANNED_MODES = tuple(_SCANNERS)
_PAGE_PARTITION_COLUMNS = (*RUN_PARTITION_COLUMNS, "endpoint_id")
_LANDED_PAGE_SCHEMA = """request_id bigint, page_no bigint, url string, status int, body string, verdict string,
    tenant string, schema_name string, endpoint_name string, run_id bigint, endpoint_id bigint"""

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sources:
    """Ingestion inputs: endpoint settings, their queued scans, and the key columns of keyed endpoints."""

    specs: DataFrame
    scans: DataFrame
    transport: Transport
    read_keys: KeySource | None = None
    attempt: int | None = None
    """Zero-based attempt number for the run. Each new attempt resumes interrupted scans from their checkpoints.

    Defaults to the first attempt, with scan positions checkpointed only if the transport makes external calls.
    """

    @property
    def keeps_positions(self) -> bool:
        return self.attempt is not None or self.transport.calls_out


@dataclass(frozen=True)
class LoadOptions:
    """Options for building and writing tables.

    The SQL expressions are evaluated on ``endpoint_specs`` to populate the matching ``Target`` fields.
    """

    policy: Policy = Policy.DEFAULT
    batch_rows: str = "NULL"
    booleans_as_text: str = "false"
    lineage: Lineage = field(default_factory=Lineage)


def sync_endpoints(
    sources: Sources,
    landing_root: str,
    publisher: Publisher,
    run_id: int,
    options: LoadOptions = LoadOptions(),
) -> Publication:
    """Take one full snapshot of every endpoint and publish it.

    A scan with a missing or rejected page is excluded, as a partial scan would look like
    deleted records. Rerun the same ``run_id`` to resume: endpoints that have landed are not
    refetched, and those that are finished are not rewritten. Rerun with a higher ``attempt`` to finish
    interrupted scans; only the endpoints that receive new pages are republished.
    """
    pages, fetch_failures = pull_snapshot(
        sources, landing_root, publisher.audit, run_id
    )
    documents = split_pages(with_overflow_flag(pages)).withColumns(
        {
            "source_name": F.col("endpoint_name"),
            "root_gid": document_key(
                "run_id", "endpoint_id", "request_id", "page_no", "pos"
            ),
        }
    )
    targets = build_targets(
        sources.specs.filter(~is_in_ids("endpoint_id", fetch_failures)),
        F.lit(run_id),
        options,
    )
    if sources.keeps_positions:
        targets = with_input_versions(targets, pages, "request_id", "page_no")
    publication = publisher.publish_documents(
        documents, targets, options.policy, options.lineage
    )
    publication.failures |= fetch_failures
    return publication


def pull_snapshot(
    sources: Sources, landing_root: str, audit: AuditLog, run_id: int
) -> tuple[DataFrame, dict[int, Exception]]:
    """Fetch and land a run. Return the data pages of the successful scans, and each failed endpoint's error.

    An endpoint also fails if one of its scans exceeded the length limit, or had a page too large for Spark.
    """
    failures = fetch_and_land(sources, landing_root, audit, run_id)
    pages = read_landed_pages(sources.specs.sparkSession, landing_root, run_id)
    failed_scans = cut_lineage(find_failed_scans(pages))
    events = []
    for endpoint_id, reason, scan_count in collect_metadata(
        failed_scans.groupBy("endpoint_id", "reason").count(), "reasons"
    ):
        events.append(
            Event(
                endpoint_id,
                run_id,
                SCANS_FAILED,
                f"{scan_count} scan(s) gave nothing: {reason}",
            )
        )
        if reason in INCOMPLETE_VERDICTS:
            failures[endpoint_id] = OverflowError(
                f"{scan_count} scan(s) could not be taken in: {reason}"
            )
            events.append(
                failure_event(endpoint_id, run_id, "fetching", failures[endpoint_id])
            )
    audit.record(events)
    pages = pages.filter(
        (F.col("page_no") != PROBE_PAGE) & ~is_in_ids("endpoint_id", failures)
    )
    return pages.join(failed_scans, ["endpoint_id", "request_id"], "anti"), failures


def fetch_and_land(
    sources: Sources, landing_root: str, audit: AuditLog, run_id: int
) -> dict[int, Exception]:
    """Fetch and land all pages, including rejected ones, for the endpoints not yet landed in this attempt.

    Invalid settings are logged, and the endpoint is still fetched if its requests can be built. Endpoints with the
    same paging mode share Spark jobs, in which a failed request only produces a rejected page. A job-level error,
    such as a storage failure, fails all of them and is not retried. Return each failed endpoint's error.
    """
    spark = sources.specs.sparkSession
    attempt = sources.attempt or 0
    landed_events = (
        event for event in audit.events_of([run_id]) if event.kind == LANDED
    )
    landed_ids = [
        event.endpoint_id
        for event in landed_events
        if int(event.revision or 0) >= attempt
    ]
    specs = sources.specs.filter(~is_in_ids("endpoint_id", landed_ids))
    endpoints = collect_metadata(
        specs.select("endpoint_id", "paging", settings_verdict()),
        "endpoints",
        MAX_ENDPOINTS,
    )
    if not endpoints:
        return {}
    client = ApiClient.connect(specs, sources.transport)

    def fetch_mode(paging: str) -> dict[int, Exception]:
        mode_specs = specs.filter(F.col("paging") == paging)
        journal = get_scan_journal(spark, landing_root, run_id, paging)
        try:
            pages, key_failures = _fetch_pages(journal, mode_specs, sources, client)
            write_raw(
                _with_partition_columns(pages, mode_specs, run_id),
                landing_root,
                _PAGE_PARTITION_COLUMNS,
            )
        except Exception as error:
            logger.error(
                "the endpoints with paging %r were not landed: %s", paging, error
            )
            return {row.endpoint_id: error for row in endpoints if row.paging == paging}
        return key_failures

    modes = {row.paging for row in endpoints}.intersection(PAGING_MODES)
    failures = dict(ChainMap(*run_concurrently(spark, fetch_mode, modes)))

    events = []
    for endpoint_id, _, verdict in endpoints:
        if verdict != "ok":
            events.append(Event(endpoint_id, run_id, FAULTY_SETTINGS, verdict))
        if endpoint_id in failures:
            events.append(
                failure_event(endpoint_id, run_id, "fetching", failures[endpoint_id])
            )
        else:
            events.append(
                Event(
                    endpoint_id,
                    run_id,
                    LANDED,
                    "all scans have landed",
                    revision=str(attempt),
                )
            )
    audit.record(events)
    return failures


def get_scan_journal(
    spark: SparkSession, landing_root: str, run_id: int, paging: str
) -> ScanJournal:
    """Return the journal of a run's scan positions. The underscore in ``_scans`` hides it from landed page readers."""
    return ScanJournal(
        spark, child_path(f"{child_path(landing_root)}/_scans", run_id, paging), paging
    )


def read_landed_pages(spark: SparkSession, landing_root: str, run_id: int) -> DataFrame:
    """Return the pages that a run has landed, each with its ``verdict``."""
    return read_raw_rows(spark, landing_root, _LANDED_PAGE_SCHEMA, run_id)


def find_failed_scans(pages: DataFrame) -> DataFrame:
    """Return each scan that has a rejected page, with the first such ``page_no`` and its ``reason``."""
    rejected = pages.filter(F.col("verdict") != "ok").groupBy(
        "endpoint_id", "request_id"
    )
    return rejected.agg(
        F.min("page_no").alias("page_no"),
        F.min_by("verdict", "page_no").alias("reason"),
    )


def find_incomplete_scans(
    specs: DataFrame, scans: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the result of ``find_failed_scans``, plus the queued scans that were never sent (null ``page_no``).

    Keyed endpoints are queried with batches of keys instead of their queued scans, so their failed requests are
    listed by batch number.
    """
    keyed = specs.filter(F.col("paging") == "keyed")
    sent = (
        pages.join(keyed, "endpoint_id", "anti")
        .select("endpoint_id", "request_id")
        .distinct()
    )
    reason = (
        F.when(F.col("verdict") == "ok", "asked_by_keys")
        .otherwise(F.col("verdict"))
        .alias("reason")
    )
    unsent = validate_scans(specs, scans).join(
        sent, ["endpoint_id", "request_id"], "anti"
    )
    return find_failed_scans(pages).unionByName(
        unsent.select("endpoint_id", "request_id", reason), allowMissingColumns=True
    )


def build_targets(
    specs: DataFrame, run_id: Column, options: LoadOptions = LoadOptions()
) -> Sequence[Target]:
    """Build each endpoint's write target, for the run given by the ``run_id`` column."""
    destination_columns = [
        "tenant",
        "api",
        "database_name",
        "schema_name",
        destination_kind(),
    ]
    option_columns = [
        F.lit(""),
        F.expr(options.batch_rows),
        F.expr(f"({options.booleans_as_text}) IS TRUE"),
    ]
    targets = specs.select("endpoint_id", run_id, *destination_columns, *option_columns)
    return [
        Target(*row) for row in collect_metadata(targets, "endpoints", MAX_ENDPOINTS)
    ]


def with_input_versions(
    targets: Sequence[Target], inputs: DataFrame, *key_columns: str
) -> list[Target]:
    """Set each target's ``input_version`` to a fingerprint of its input's key columns; no content is read."""
    versions = inputs.groupBy("endpoint_id").agg(fingerprint(*key_columns))
    versions = dict(collect_metadata(versions, "endpoints", MAX_ENDPOINTS))
    return [
        replace(target, input_version=versions.get(target.endpoint_id, ""))
        for target in targets
    ]


def _fetch_pages(
    journal: ScanJournal, specs: DataFrame, sources: Sources, client: ApiClient
) -> tuple[DataFrame, dict[int, Exception]]:
    """Return the pages of one paging mode, and the endpoints whose keys could not be read.

    Each scan that cannot start gets a rejected placeholder page. Key batches are not checkpointed, so each
    attempt sends all of them.
    """
    if journal.paging == "keyed":
        if sources.read_keys is None:
            raise ValueError("keyed endpoints need Sources.read_keys")
        keys = sources.read_keys(select_keyed_endpoints(specs))
        return scan_by_keys(specs, keys, client), keys.failures
    requests = build_initial_requests(specs, sources.scans)
    unsent = requests.filter(~can_start_scan()).select(
        "endpoint_id",
        "request_id",
        "url",
        F.lit(PROBE_PAGE).alias("page_no"),
        F.lit("bad_settings").alias("verdict"),
    )
    if sources.keeps_positions:
        pages = journal.run(requests, client, sources.attempt or 0).pages()
    else:
        pages = _SCANNERS[journal.paging](requests, client)
    return pages.select(*PAGE_COLUMNS).unionByName(unsent, allowMissingColumns=True), {}


def _with_partition_columns(
    pages: DataFrame, specs: DataFrame, run_id: int
) -> DataFrame:
    """Add the landing partition columns. Rebalancing writes a small endpoint to one file and a large one to several."""
    partition_values = specs.select(
        "endpoint_id", "tenant", "schema_name", source_name().alias("endpoint_name")
    )
    return (
        pages.hint("rebalance", "endpoint_id")
        .join(partition_values, "endpoint_id")
        .withColumn("run_id", F.lit(run_id))
    )
