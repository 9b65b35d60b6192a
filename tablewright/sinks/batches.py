"""Full refresh for tables too large for a single load: create an empty version, then append in batches."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.frames import is_in_ids
from tablewright.functions.names import sql_name
from tablewright.operators.ordering import with_position
from tablewright.sinks.audit import AuditLog, Event
from tablewright.sinks.destinations import BATCH_COLUMN, BatchedLoad
from tablewright.workspace import staging_folder, materialize_parquet

EMPTIED, APPENDED = "emptied", "appended"
BATCHES_PER_STEP = 1000


def append_in_batches(
    load: BatchedLoad,
    rows: DataFrame,
    key_column: str,
    batch_size: int,
    audit_log: AuditLog,
    make_event: Callable[..., Event],
) -> int:
    """Append ``rows`` to ``load`` in batches and return the row count. ``make_event`` builds the table's audit events.

    Rows are batched in order of the unique ``key_column``, so batches are deterministic. A restart skips
    logged batches and overwrites any that were written but not logged. Batches within a step are
    appended in parallel, and each is logged with the row count reported by the destination.
    """

    def make_batch_event(batch_id: int, size: int) -> Event:
        return make_event(APPENDED, f"batch {batch_id} appended", records=size)

    emptied_event = make_event(EMPTIED, "a new, empty version was begun")
    logged_events = set(audit_log.events_of([emptied_event.job_id]))
    if emptied_event not in logged_events:
        load.empty()
        audit_log.record([emptied_event])

    with staging_folder(audit_log.spark) as folder:
        keyed_df = rows.select(
            F.lit(0).alias("all"),
            F.col(sql_name(key_column)).alias("key"),
            F.struct("*").alias("row"),
        )
        numbered_df = with_position(
            materialize_parquet(keyed_df, folder, "rows"), ["all"], ["key"]
        )
        batches_df = materialize_parquet(
            numbered_df.selectExpr(f"position DIV {batch_size} AS batch", "row"),
            folder,
            "batches",
            ["batch"],
        )
        total_rows = batches_df.count()
        expected_counts = {
            batch_id: min(batch_size, total_rows - start)
            for batch_id, start in enumerate(range(0, total_rows, batch_size))
        }
        pending_ids = (
            batch_id
            for batch_id, size in expected_counts.items()
            if make_batch_event(batch_id, size) not in logged_events
        )
        for batch_ids in batched(pending_ids, BATCHES_PER_STEP):
            step_df = batches_df.filter(is_in_ids("batch", batch_ids)).select(
                "row.*", F.col("batch").alias(BATCH_COLUMN)
            )
            actual_counts = load.append(step_df, batch_ids)
            if actual_counts != {
                batch_id: expected_counts[batch_id] for batch_id in batch_ids
            }:
                raise RuntimeError(
                    f"batches {batch_ids[0]} to {batch_ids[-1]} of {emptied_event.table_name} were not stored exactly"
                )
            audit_log.record(
                make_batch_event(*batch) for batch in sorted(actual_counts.items())
            )
    return total_rows
