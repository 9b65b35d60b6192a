"""Refresh each endpoint's tables to its latest completed snapshot as run markers arrive.

State is tracked per endpoint: the published run and any newer pending or failed runs, each with a fingerprint of
its documents as of the last attempt. A *check* compares those fingerprints with the current documents, without
reading their bodies, and publishes only new, changed or previously failed runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.frames import (
    collect_metadata,
    fingerprint,
    is_in_ids,
    create_local_frame,
)
from tablewright.operators.documents import parse_keyed_documents, with_overflow_flag
from tablewright.operators.snapshots import RUN_KEYS, filter_by_runs
from tablewright.sinks.destinations import Target
from tablewright.sinks.incremental import UpsertTable
from tablewright.sinks.publish import Publisher, describe_published_table
from tablewright.streaming.job import StreamingJob
from tablewright.workspace import new_folder_path

PENDING = "pending"
FAILED = "failed"
PUBLISHED = "published"

_STATE = """endpoint_id bigint, started_micros bigint, run_id bigint, status string, fingerprint string, failures int,
    tables array<string>, check_no bigint"""


class _Run(NamedTuple):
    """The state of a run, ordered by endpoint and then by start time.

    ``tables`` lists the tables the run published, even if a later attempt failed.
    """

    endpoint_id: int
    started_micros: int
    run_id: int
    status: str = PENDING
    fingerprint: str | None = None
    failures: int = 0
    tables: Sequence[str] = ()
    check_no: int = 0


class SnapshotRefresh(StreamingJob):
    """Publishes a completed run unless it has no documents or a newer run is already published.

    ``read_raw`` returns the current raw documents, and ``get_target`` returns the target for an
    endpoint and run. When several runs arrive together, only the latest is normalized into tables.

    A failed endpoint is logged, keeps its existing tables and is retried on every check without blocking the others.
    A run whose marker arrives before its documents stays pending, and a run that receives a late page is republished.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_raw: Callable[[SparkSession], DataFrame],
        publisher: Publisher,
        get_target: Callable[[int, int], Target],
    ) -> None:
        super().__init__(spark, folder)
        self.read_raw = read_raw
        self.publisher = publisher
        self.target_of = get_target
        self.state = UpsertTable(
            spark, self.path, _STATE, _filter_latest_check, steps_per_rewrite=1
        )
        self._checking, self._checks = Lock(), 0

    def prepare(self, stream: DataFrame) -> DataFrame:
        completed = stream.filter(F.col("status") == "completed")
        return completed.select(
            "endpoint_id", F.unix_micros("started_at").alias("started_micros"), "run_id"
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.check(collect_metadata(batch_df, "run markers"))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available run markers, running one check even if there are none."""
        initial_check_count = self._checks
        self.start(stream).awaitTermination()
        if initial_check_count == self._checks:
            self.check()
        return self.result()

    def keep_checking(self, interval: str) -> StreamingQuery:
        """Also run checks at an interval such as ``"5 minutes"``, since late pages and retries produce no marker."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.option(
            "checkpointLocation", new_folder_path(self.spark, "checks")
        )
        return (
            writer.trigger(processingTime=interval)
            .foreachBatch(lambda batch_df, batch_id: self.check())
            .start()
        )

    def check(self, markers: Iterable[tuple[int, int, int]] = ()) -> None:
        """Register run markers and publish new, changed or failed runs. An interrupted check is safe to retry."""
        with self._checking:
            stored_runs = [
                _Run(*row) for row in collect_metadata(self.state.read(), "runs")
            ]
            runs = {
                run[:3]: run
                for run in _drop_superseded_runs(
                    [*(_Run(*marker) for marker in markers), *stored_runs]
                )
            }
            raw_df = self.read_raw(self.spark)
            fingerprints_df = (
                _filter_by_runs(raw_df, list(runs))
                .groupBy(*RUN_KEYS)
                .agg(fingerprint("doc_id", "landed_at"))
            )
            fingerprints = {
                row[:2]: row[2] for row in collect_metadata(fingerprints_df, "runs")
            }
            candidates = [
                run._replace(fingerprint=current_fingerprint)
                for _, run in sorted(runs.items())
                if (
                    current_fingerprint := fingerprints.get(
                        (run.endpoint_id, run.run_id)
                    )
                )
                if current_fingerprint != run.fingerprint or run.status == FAILED
            ]
            while candidates:
                attempted, done_endpoints = self._publish(
                    list({run.endpoint_id: run for run in candidates}.values()), raw_df
                )
                runs |= attempted
                candidates = [
                    run
                    for run in candidates
                    if run[:3] not in attempted
                    and run.endpoint_id not in done_endpoints
                ]
            if sorted(active_runs := _drop_superseded_runs(runs.values())) != sorted(
                stored_runs
            ):
                check_no = max((run.check_no for run in stored_runs), default=0) + 1
                self.state.upsert(
                    create_local_frame(
                        self.spark,
                        [run._replace(check_no=check_no) for run in active_runs],
                        _STATE,
                    )
                )
            self._checks += 1

    def backlog(self) -> DataFrame:
        """List the ``pending`` and ``failed`` runs with their number of consecutive ``failures``."""
        return (
            self.state.read()
            .filter(F.col("status") != PUBLISHED)
            .select(*RUN_KEYS, "status", "failures")
        )

    def result(self) -> DataFrame:
        """List the published tables with their run IDs and row counts."""
        rows = collect_metadata(
            self.state.read().select(*RUN_KEYS, F.explode("tables")), "published tables"
        )
        tables = [
            describe_published_table(self.target_of(endpoint_id, run_id), name, 0)
            for endpoint_id, run_id, name in rows
        ]
        runs = create_local_frame(
            self.spark, {row[:2] for row in rows}, "endpoint_id bigint, run_id bigint"
        )
        row_counts = self.publisher.count_stored_rows(tables).join(runs, "endpoint_id")
        return row_counts.select("endpoint_id", "table_name", "run_id", "row_count")

    def _publish(
        self, runs: Sequence[_Run], raw_df: DataFrame
    ) -> tuple[dict[tuple, _Run], set[int]]:
        """Publish the given runs, one per endpoint. Return their new states and the endpoints that need no fallback.

        An endpoint falls back to an older run if this run's documents are missing or unreadable. After any other
        failure the newer run may have been committed, so the endpoint waits for the next check.
        """
        targets = [
            replace(
                self.target_of(run.endpoint_id, run.run_id),
                input_version=run.fingerprint,
            )
            for run in runs
        ]
        publish_result = self.publisher.publish_documents(
            parse_keyed_documents(with_overflow_flag(_filter_by_runs(raw_df, runs))),
            targets,
        )
        tables = {run.endpoint_id: [] for run in runs}
        for table in publish_result.tables:
            tables[table.target.endpoint_id].append(table.stored_as)

        def get_next_state(run: _Run) -> _Run:
            if run.endpoint_id in publish_result.failures:
                return run._replace(status=FAILED, failures=run.failures + 1)
            table_names = tables[run.endpoint_id] or run.tables
            return run._replace(
                status=PUBLISHED if table_names else PENDING,
                failures=0,
                tables=table_names,
            )

        deferred_endpoints = {
            endpoint_id
            for endpoint_id, error in publish_result.failures.items()
            if not isinstance(error, OverflowError)
        }
        return {run[:3]: get_next_state(run) for run in runs}, deferred_endpoints | {
            endpoint_id for endpoint_id, table_names in tables.items() if table_names
        }


def _drop_superseded_runs(runs: Iterable[_Run]) -> list[_Run]:
    runs = list(runs)
    latest_published = {
        run.endpoint_id: run[:3]
        for run in sorted(runs, key=lambda run: run[:3])
        if run.tables
    }
    return [run for run in runs if run[:3] >= latest_published.get(run.endpoint_id, ())]


def _filter_by_runs(raw_df: DataFrame, runs: Sequence[tuple]) -> DataFrame:
    """Filter documents to the given runs. The run ID predicate lets the scan skip files from other runs."""
    run_keys = create_local_frame(
        raw_df.sparkSession,
        [(run[0], run[2]) for run in runs],
        "endpoint_id bigint, run_id bigint",
    )
    return filter_by_runs(
        raw_df.filter(is_in_ids("run_id", (run[2] for run in runs))), run_keys
    )


def _filter_latest_check(states: DataFrame) -> DataFrame:
    latest_check_no = F.max("check_no").over(Window.partitionBy("endpoint_id"))
    return (
        states.withColumn("last", latest_check_no)
        .filter("check_no = last")
        .drop("last")
    )
