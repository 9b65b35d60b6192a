"""Run the jobs from a shell or a scheduler. The exit status is 1 if any endpoint failed."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata, is_in_ids
from tablewright.operators.split import Policy
from tablewright.plans.bundle import rebuild_bundles
from tablewright.plans.exports import load_exports
from tablewright.plans.history import sync_into_history
from tablewright.plans.load import load_newest_files, publish_snapshots
from tablewright.plans.sync import LoadOptions, Sources, sync_endpoints
from tablewright.queries.inputs import load_recorded_api, load_worker_keys
from tablewright.session import build_session
from tablewright.sinks.bundles import BundleWriter
from tablewright.sinks.destinations import JdbcWarehouse, Target
from tablewright.sinks.publish import Publication, Publisher
from tablewright.sources.client import MAX_ENDPOINTS, ApiClient
from tablewright.sources.extracts import ExtractArea
from tablewright.sources.files import list_files, read_file_tree
from tablewright.sources.landing import LargeFiles
from tablewright.sources.live import LiveApi
from tablewright.sources.offset_source import read_offset_pages
from tablewright.sources.paging import validate_pages
from tablewright.sources.specs import build_initial_requests
from tablewright.sources.tables import read_for_parsing, read_table
from tablewright.sources.warehouse import published_keys
from tablewright.workspace import child_path


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    return arguments.run(SparkSession.getActiveSession() or build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--out",
        required=True,
        help="folder for the warehouse, the extracts and the audit log",
    )
    output_args.add_argument(
        "--policy",
        choices=[policy.value for policy in Policy],
        default=Policy.DEFAULT.value,
    )
    output_args.add_argument(
        "--warehouses",
        type=Path,
        help="JSON list of {tenant, database, url, options} for JDBC",
    )
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--data",
        required=True,
        help="folder with endpoint_specs.parquet and the other tables",
    )
    table_args.add_argument(
        "--batch-rows",
        default="NULL",
        help="rows per appended batch; SQL over the settings",
    )
    table_args.add_argument(
        "--booleans-as-text",
        nargs="?",
        const="true",
        default="false",
        help="or where this SQL holds",
    )

    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    sync = commands.add_parser(
        "sync",
        parents=[table_args, output_args],
        help="pull endpoints and replace their tables",
    )
    sync.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="give the id of a stopped run to resume it",
    )
    sync.add_argument(
        "--attempt",
        type=int,
        help="1, 2 and so on: finish the run's scans that stopped at a bad answer",
    )
    sync.add_argument(
        "--endpoint",
        type=int,
        action="append",
        help="pull only this endpoint; may be repeated",
    )
    sync.add_argument(
        "--replay",
        action="store_true",
        help="answer from the recorded traffic and call no one",
    )
    sync.add_argument(
        "--history",
        help="also keep the runs, as sync_runs and raw_documents in this folder",
    )
    sync.add_argument(
        "--concurrency",
        type=int,
        default=LiveApi.max_concurrency,
        help="parallel calls in all",
    )
    sync.add_argument(
        "--per-host",
        type=int,
        default=LiveApi.per_host,
        help="parallel calls to one host",
    )
    sync.add_argument(
        "--max-pages",
        type=int,
        help="fail an endpoint if a scan goes on beyond this many pages",
    )
    sync.set_defaults(run=_run_sync)

    publish = commands.add_parser(
        "publish",
        parents=[table_args, output_args],
        help="publish the newest landed snapshots",
    )
    publish.set_defaults(run=_publish)

    load = commands.add_parser(
        "load", parents=[output_args], help="load the newest runs of landed JSON files"
    )
    load.add_argument(
        "--landing", required=True, help="root of the tree of landed files"
    )
    load.set_defaults(run=_run_load)

    bulk_import = commands.add_parser(
        "import", parents=[output_args], help="load bulk exports of any size"
    )
    bulk_import.add_argument(
        "--exports",
        required=True,
        help="folder in which each NAME.json holds the endpoint NAME",
    )
    bulk_import.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="give the id of a stopped run to resume it",
    )
    bulk_import.add_argument("--tenant", required=True)
    bulk_import.add_argument("--database", default="exports")
    bulk_import.add_argument("--schema", default="raw")
    bulk_import.set_defaults(run=_run_import)

    fetch = commands.add_parser(
        "fetch", help="fetch only chosen pages of the count-and-offset endpoints"
    )
    fetch.add_argument(
        "--data",
        required=True,
        help="folder with endpoint_specs.parquet and scan_requests.parquet",
    )
    fetch.add_argument(
        "--where", required=True, help="SQL over endpoint_id, request_id and page_no"
    )
    fetch.add_argument(
        "--out",
        required=True,
        help="new Parquet table for the pages and their verdicts",
    )
    fetch.set_defaults(run=_run_fetch)

    bundle = commands.add_parser(
        "bundle", help="rebuild the bundles that are missing or a day old"
    )
    bundle.add_argument("--extracts", required=True, help="root of the CSV extracts")
    bundle.set_defaults(run=_run_bundle)
    return parser


def _run_sync(spark: SparkSession, arguments: argparse.Namespace) -> int:
    publisher = _build_publisher(spark, arguments)
    options = _build_load_options(arguments)
    specs = read_table(spark, arguments.data, "endpoint_specs")
    if arguments.endpoint:
        specs = specs.filter(is_in_ids("endpoint_id", arguments.endpoint))
    if arguments.replay:
        transport = load_recorded_api(spark, arguments.data)
        keys = load_worker_keys(spark, arguments.data)
    else:
        transport = LiveApi(
            arguments.concurrency, arguments.per_host, max_pages=arguments.max_pages
        )
        keys = published_keys(publisher)
    sources = Sources(
        specs,
        read_table(spark, arguments.data, "scan_requests"),
        transport,
        keys,
        arguments.attempt,
    )
    if arguments.history:
        sync = partial(sync_into_history, sources, arguments.out, arguments.history)
    else:
        sync = partial(sync_endpoints, sources, child_path(arguments.out, "landing"))
    return _report_publication(sync(publisher, arguments.run_id, options))


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    specs = read_table(spark, arguments.data, "endpoint_specs")
    runs = read_table(spark, arguments.data, "sync_runs")
    raw = read_for_parsing(spark, arguments.data, "raw_documents")
    publisher = _build_publisher(spark, arguments)
    quarantine = child_path(arguments.out, "rejected_bodies")
    return _report_publication(
        publish_snapshots(
            specs, runs, raw, publisher, quarantine, _build_load_options(arguments)
        )
    )


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    files = read_file_tree(spark, arguments.landing)
    publisher = _build_publisher(spark, arguments)
    quarantine = child_path(arguments.out, "rejected_files")
    policy = Policy(arguments.policy)
    large_files = LargeFiles(arguments.landing)
    return _report_publication(
        load_newest_files(files, publisher, quarantine, policy, large_files)
    )


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> int:
    destination = (
        arguments.tenant,
        arguments.schema,
        arguments.database,
        arguments.schema,
    )
    name = F.regexp_extract("file_path", r"(?s)\A(.+)\.json\z", 1)
    source_cols = {
        "endpoint_id": F.xxhash64(F.lit(list(destination)), name),
        "source_name": F.translate(name, "/", "_"),
    }
    exports = (
        list_files(spark, arguments.exports).filter(name != "").withColumns(source_cols)
    )
    endpoints = collect_metadata(
        exports.select("endpoint_id"), "exports", MAX_ENDPOINTS
    )
    targets = [
        Target(endpoint_id, arguments.run_id, *destination)
        for (endpoint_id,) in endpoints
    ]
    publisher = _build_publisher(spark, arguments)
    return _report_publication(
        load_exports(
            exports, arguments.exports, targets, publisher, Policy(arguments.policy)
        )
    )


def _run_fetch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    specs = read_table(spark, arguments.data, "endpoint_specs").filter(
        F.col("paging") == "offset"
    )
    requests = build_initial_requests(
        specs, read_table(spark, arguments.data, "scan_requests")
    )
    pages = read_offset_pages(
        requests, ApiClient.connect(specs, LiveApi()), F.expr(arguments.where)
    )
    validate_pages(pages, "offset", "object").drop("page").write.parquet(arguments.out)
    return 0


def _run_bundle(spark: SparkSession, arguments: argparse.Namespace) -> int:
    now = datetime.now(UTC)
    writer = BundleWriter.at(spark, arguments.extracts, now)
    rebuild_bundles(
        ExtractArea.on_storage(spark, arguments.extracts), writer, now
    ).groupBy("status").count().show()
    return 0


def _build_publisher(spark: SparkSession, arguments: argparse.Namespace) -> Publisher:
    warehouses = {
        (config["tenant"], config["database"].upper()): JdbcWarehouse(
            spark, config["url"], config.get("options", {})
        )
        for config in (
            json.loads(arguments.warehouses.read_text()) if arguments.warehouses else ()
        )
    }
    return replace(Publisher.in_folder(spark, arguments.out), warehouses=warehouses)


def _build_load_options(arguments: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        Policy(arguments.policy), arguments.batch_rows, arguments.booleans_as_text
    )


def _report_publication(publication: Publication) -> int:
    for table in publication.tables:
        print(table.message)
    for endpoint_id, error in sorted(publication.failures.items()):
        print(f"endpoint {endpoint_id} failed: {error}", file=sys.stderr)
    return 1 if publication.failures else 0
