"""Append-only audit log of job events."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import (
    collect_metadata,
    is_in_ids,
    get_latest_by_key,
    create_local_frame,
)
from tablewright.workspace import path_exists

WRITTEN = "written"
RETIRED = "retired"
NO_DATA = "no_data"
FAILED = "failed"
COMPLETED = "completed"
SUPERSEDED = "superseded"

_EVENT_SCHEMA = """endpoint_id bigint, job_id bigint, kind string, message string, table_name string, records bigint,
    location string, revision string"""
_LOG_SCHEMA = (
    f"log_id bigint, {_EVENT_SCHEMA}, logged_at timestamp, received_at timestamp"
)
_APPEND_LOCK = Lock()


class Event(NamedTuple):
    endpoint_id: int
    job_id: int
    kind: str
    message: str
    table_name: str | None = None
    records: int | None = None
    location: str | None = None
    revision: str | None = None
    """The run revision this event belongs to, if late-arriving input caused the run to be republished."""


def failure_event(
    endpoint_id: int, job_id: int, operation: str, error: Exception
) -> Event:
    """Build a failure event with only the exception type, as the message may contain data or a connection string."""
    return Event(
        endpoint_id, job_id, FAILED, f"{operation} failed with {type(error).__name__}"
    )


@dataclass(frozen=True)
class AuditLog:
    """A Parquet audit table with the ``endpoint_logs`` columns (so job reports can read it) plus ``location``.

    Writes are idempotent: ``log_id`` is a hash of the event's content, so a restarted job can record its
    events again without creating duplicates. Only one job should write to a log at a time.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_local_frame(self.spark, [], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.path)

    def record(self, events: Iterable[Event]) -> None:
        """Append events that are not already logged, writing a single file so the append is atomic.

        Timestamps are one microsecond apart to preserve event order.
        """
        unique_events = list(dict.fromkeys(events))
        if not unique_events:
            return
        indexed_events = [(*event, index) for index, event in enumerate(unique_events)]
        timestamp_expr = "timestamp_micros(unix_micros(now()) + place)"
        events_df = create_local_frame(
            self.spark, indexed_events, f"{_EVENT_SCHEMA}, place bigint"
        ).selectExpr(
            f"xxhash64(to_json(struct({', '.join(Event._fields)}))) AS log_id",
            *Event._fields,
            f"{timestamp_expr} AS logged_at",
            f"{timestamp_expr} AS received_at",
        )
        with _APPEND_LOCK:
            existing_df = self.read().filter(
                is_in_ids("job_id", (event.job_id for event in unique_events))
            )
            events_df.join(existing_df, "log_id", "anti").coalesce(1).write.mode(
                "append"
            ).parquet(self.path)

    def events_of(self, job_ids: Iterable[int]) -> list[Event]:
        """Return the events logged for the given jobs."""
        if not self.exists():
            return []
        events_df = (
            self.read().filter(is_in_ids("job_id", job_ids)).select(*Event._fields)
        )
        return [Event(*row) for row in collect_metadata(events_df, "audit events")]

    def table_owners(self) -> dict[str, dict[str, int]]:
        """Return the ID of the endpoint that owns each active table, keyed by location and table name."""
        owners = defaultdict(dict)
        if self.exists():
            changes_df = self.read().filter(F.col("kind").isin(WRITTEN, RETIRED))
            active_df = get_latest_by_key(
                changes_df, ["location", "table_name"], ["logged_at"]
            ).filter(F.col("kind") == WRITTEN)
            for row in collect_metadata(
                active_df.select("location", "table_name", "endpoint_id"), "tables"
            ):
                owners[row.location][row.table_name] = row.endpoint_id
        return owners
