"""Refresh parent and child tables incrementally from the changes between snapshots, instead of overwriting them.

Each run applied to an endpoint has a sequence number (the ``turn`` column). A *record version* (stored under ``lives``)
spans the consecutive runs in which a record is unchanged. A merge step computes the versions for all pending runs at
once, normalizes only the documents that start a new version, and appends one batch to each table. Every row references
its record version, so closing a version deletes its rows from all tables at every nesting level.

A step is visible only once it is committed, and nothing is ever rewritten in place. Its checkpoint describes all the
tables, with the statistics of each batch, so neither readers nor the next step need an earlier checkpoint.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.frames import (
    collect_metadata,
    fingerprint,
    is_in_ids,
    get_latest_by_key,
    create_local_frame,
    run_concurrently,
    union_all,
)
from tablewright.functions.keys import document_key
from tablewright.functions.names import sql_name, sql_string, to_pointer, unique_names
from tablewright.operators.documents import (
    parse_keyed_documents,
    parse_documents,
    record_id,
    with_fingerprint,
)
from tablewright.operators.layout import UNPARSED_SUFFIX
from tablewright.operators.normalize import stage_tables
from tablewright.operators.projection import TableLayout
from tablewright.operators.snapshots import RUN_KEYS
from tablewright.operators.union import ColumnStats, observe_stats, union_batches
from tablewright.sinks.incremental import (
    commit_attempt,
    list_committed_attempts,
    new_attempt_id,
)
from tablewright.workspace import (
    child_path,
    path_exists,
    read_text,
    staging_folder,
    materialize_parquet,
    write_text,
)

# Identifies the table and record version of a row. Field names never contain a dot, so this cannot collide.
ORIGIN_COLUMN = "merge.origin"

_ORIGIN_SCHEMA = f"{sql_name(ORIGIN_COLUMN)} struct<table_name string, root_gid string>"
_RECORD_VERSION_SCHEMA = "endpoint_id bigint, record string, fingerprint string, root_gid string, inserted_in int, deleted_in int"
_RUN_SEQUENCE_SCHEMA = "endpoint_id bigint, run_id bigint, turn int, last_turn int"


@dataclass
class _EndpointState:
    """Checkpointed state of one endpoint. Folders are relative to the tables' path."""

    runs: list[list] = field(default_factory=list)
    """The start time, id and input fingerprint of each applied run, indexed by sequence number."""
    steps: list[str] = field(default_factory=list)
    """The steps whose closed versions still have rows in the batches. The last one also lists all active versions."""
    names: dict[str, dict[str, str]] = field(default_factory=dict)
    """Each table's column names by field."""
    batches: dict[str, list[dict]] = field(default_factory=dict)
    """Each table's batches, with their ``folder``, ``schema`` and ``stats``."""


@dataclass(frozen=True)
class MergedTables:
    """Incrementally merged tables for each endpoint, stored under ``path``.

    An endpoint's tables are compacted once they have accumulated changes from more than ``max_steps`` steps.
    """

    spark: SparkSession
    path: str
    max_steps: int = 8

    def apply(self, runs: DataFrame, raw: DataFrame) -> None:
        """Apply, in order, each endpoint's completed runs that have documents and are newer than the last applied.

        Records are keyed by account and ``id``, and deduplicated within a run by keeping the highest ``doc_id``. An
        unchanged record keeps its rows and keys. A document without an id is a separate record in each run.
        The last applied run is reapplied if it has late-arriving documents.
        """
        last_applied = defaultdict(
            tuple,
            {
                endpoint: tuple(state.runs[-1])
                for endpoint, state in self._checkpoint().items()
            },
        )
        markers = runs.filter("status = 'completed'").selectExpr(
            *RUN_KEYS, "unix_micros(started_at) AS start"
        )
        recent_runs = [
            run
            for run in collect_metadata(markers, "runs")
            if (run.start, run.run_id) >= last_applied[run[0]][:2]
        ]
        raw = raw.filter(is_in_ids("run_id", (run.run_id for run in recent_runs))).join(
            markers, RUN_KEYS
        )
        inputs = raw.groupBy("endpoint_id", "start", "run_id").agg(
            fingerprint("doc_id", "landed_at")
        )
        pending_runs = [
            run
            for run in collect_metadata(inputs, "runs")
            if run[1:] != last_applied[run.endpoint_id]
        ]
        raw = raw.filter(is_in_ids("run_id", (run.run_id for run in pending_runs)))
        with staging_folder(self.spark) as staging:
            records = materialize_parquet(_deduplicate_records(raw), staging, "records")
            non_empty_run_ids = {
                run_id
                for (run_id,) in collect_metadata(
                    records.select("run_id").distinct(), "runs"
                )
            }
            if pending_runs := sorted(
                run for run in pending_runs if run.run_id in non_empty_run_ids
            ):
                self._merge(pending_runs, records, raw, staging)
        self.compact(self.max_steps)

    def compact(self, max_steps: int = 0) -> None:
        """Rewrite each table as one batch without its deleted rows, for endpoints with over ``max_steps`` steps."""
        ids_to_compact = [
            endpoint_id
            for endpoint_id, state in self._checkpoint().items()
            if len(state.steps) > max_steps
        ]
        if not ids_to_compact:
            return
        with self._new_step() as (step, endpoints):

            def compact_table(table: tuple[int, str]) -> list[dict]:
                return [
                    self._write_batch(
                        self._living(endpoints, *table),
                        child_path(step, "compacted", *table),
                    )
                ]

            tables = [
                (endpoint_id, name)
                for endpoint_id in ids_to_compact
                for name in endpoints[endpoint_id].batches
            ]
            for (endpoint_id, name), batches in zip(
                tables, run_concurrently(self.spark, compact_table, tables), strict=True
            ):
                endpoints[endpoint_id].batches[name] = batches
                del endpoints[endpoint_id].steps[:-1]

    def read(self, endpoint_id: int, table: str) -> DataFrame:
        """Return a table's current rows, with every column it has ever had and types widened losslessly."""
        return self._living(self._checkpoint(), endpoint_id, table).drop(ORIGIN_COLUMN)

    def changes(self) -> DataFrame:
        """Count the inserted, deleted and remaining rows per applied run and table, based on the stored rows."""
        step_paths = [
            child_path(self.path, step)
            for step in list_committed_attempts(self.spark, self.path).values()
        ]

        def read_all_steps(name: str, schema: str) -> DataFrame:
            folders = (child_path(step_path, name) for step_path in step_paths)
            return self._scan(
                [folder for folder in folders if path_exists(self.spark, folder)],
                schema,
            )

        versions = read_all_steps("lives", _RECORD_VERSION_SCHEMA).groupBy(
            "root_gid", "endpoint_id", "inserted_in"
        )
        versions = versions.agg(F.max("deleted_in").alias("deleted_in"))
        rows = (
            read_all_steps("inserts", _ORIGIN_SCHEMA)
            .select(f"{sql_name(ORIGIN_COLUMN)}.*")
            .join(versions, "root_gid")
        )
        return (
            rows.groupBy("endpoint_id", "table_name", "inserted_in", "deleted_in")
            .count()
            .join(self._turns(self._checkpoint()), "endpoint_id")
            .filter("turn BETWEEN inserted_in AND nvl(deleted_in, turn)")
            .groupBy(*RUN_KEYS, "table_name", "turn")
            .agg(
                F.expr("sum(if(inserted_in = turn, count, 0)) AS inserted"),
                F.expr("sum(if(deleted_in = turn, count, 0)) AS deleted"),
                F.expr("sum(if(deleted_in = turn, 0, count)) AS remaining"),
            )
            .groupBy(*RUN_KEYS, "table_name")
            .agg(F.sum("inserted"), F.sum("deleted"), F.max_by("remaining", "turn"))
            .toDF(*RUN_KEYS, "table_name", "inserted_rows", "deleted_rows", "row_count")
        )

    def _merge(
        self, runs: list[tuple], records: DataFrame, raw: DataFrame, staging: str
    ) -> None:
        with self._new_step() as (step, endpoints):
            first_new_seqs = {
                endpoint_id: len(endpoints[endpoint_id].runs)
                for endpoint_id, *_ in runs
            }
            active_versions = self._last_lives(
                {endpoint_id: endpoints[endpoint_id] for endpoint_id in first_new_seqs}
            )
            for endpoint_id in first_new_seqs:
                endpoints[endpoint_id].steps.append(step)
            for endpoint_id, *run in runs:
                endpoints[endpoint_id].runs.append(run)

            previous_runs = self._turns(
                endpoints, lambda endpoint, seq: seq + 1 == first_new_seqs.get(endpoint)
            )
            new_runs = self._turns(
                endpoints,
                lambda endpoint, seq: seq >= first_new_seqs.get(endpoint, seq + 1),
            )
            snapshots = records.withColumn("root_gid", document_key("doc_id")).join(
                new_runs, RUN_KEYS
            )
            snapshots = snapshots.unionByName(
                active_versions.join(previous_runs, "endpoint_id"),
                allowMissingColumns=True,
            )
            versions = materialize_parquet(
                _build_record_versions(snapshots), child_path(self.path, step), "lives"
            )
            new_documents = parse_keyed_documents(raw.join(versions, "doc_id", "semi"))
            staged = stage_tables(
                new_documents.withColumn("source_id", F.col("endpoint_id")), staging
            )

            def append_batch(layout: TableLayout) -> None:
                state = endpoints[layout.source_id]
                state.names[layout.name] = _assign_stable_column_names(
                    layout, state.names.get(layout.name, {})
                )
                rows = staged.read(_to_merge_layout(layout, state.names[layout.name]))
                batch = self._write_batch(
                    rows, child_path(step, "inserts", layout.source_id, layout.name)
                )
                state.batches.setdefault(layout.name, []).append(batch)

            run_concurrently(self.spark, append_batch, staged.layouts)

    def _last_lives(self, endpoints: dict[int, _EndpointState]) -> DataFrame:
        """Return the record versions that are active as of each endpoint's last step."""
        ids_by_last_step = defaultdict(list)
        parts = [self._scan([], _RECORD_VERSION_SCHEMA)]
        for endpoint_id, state in endpoints.items():
            if state.steps:
                ids_by_last_step[state.steps[-1]].append(endpoint_id)
        for step, ids in ids_by_last_step.items():
            parts.append(
                self._scan(
                    [child_path(self.path, step, "lives")], _RECORD_VERSION_SCHEMA
                ).filter(is_in_ids("endpoint_id", ids))
            )
        return union_all(parts).filter("deleted_in IS NULL")

    def _living(
        self, endpoints: dict[int, _EndpointState], endpoint_id: int, table: str
    ) -> DataFrame:
        batches = endpoints[endpoint_id].batches[table]
        rows = union_batches(
            [
                self._scan(
                    [f"{self.path}/{batch['folder']}"],
                    StructType.fromJson(batch["schema"]),
                )
                for batch in batches
            ],
            [
                {name: ColumnStats(*stats) for name, stats in batch["stats"].items()}
                for batch in batches
            ],
        )
        versions = self._scan(
            [
                child_path(self.path, step, "lives")
                for step in endpoints[endpoint_id].steps
            ],
            _RECORD_VERSION_SCHEMA,
        )
        deleted_keys = versions.filter(
            f"endpoint_id = {endpoint_id:d} AND deleted_in IS NOT NULL"
        ).select("root_gid")
        return rows.join(
            deleted_keys,
            rows[sql_name(ORIGIN_COLUMN)].root_gid == deleted_keys.root_gid,
            "anti",
        )

    def _write_batch(self, rows: DataFrame, folder: str) -> dict:
        observed, get_stats = observe_stats(rows)
        observed.write.parquet(f"{self.path}/{folder}")
        return {
            "folder": folder,
            "schema": rows.schema.jsonValue(),
            "stats": get_stats(),
        }

    def _turns(
        self,
        endpoints: dict[int, _EndpointState],
        predicate: Callable[[int, int], bool] | None = None,
    ) -> DataFrame:
        run_sequence = [
            (endpoint_id, run_id, seq, len(state.runs) - 1)
            for endpoint_id, state in endpoints.items()
            for seq, (_, run_id, _) in enumerate(state.runs)
            if predicate is None or predicate(endpoint_id, seq)
        ]
        return create_local_frame(self.spark, run_sequence, _RUN_SEQUENCE_SCHEMA)

    def _scan(self, folders: list[str], schema: StructType | str) -> DataFrame:
        if not folders:
            return create_local_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _checkpoint(self) -> dict[int, _EndpointState]:
        endpoints = defaultdict(_EndpointState)
        if last_step := next(
            reversed(list_committed_attempts(self.spark, self.path).values()), None
        ):
            checkpoint = json.loads(
                read_text(
                    self.spark, child_path(self.path, last_step, "checkpoint.json")
                )
            )
            endpoints.update(
                (int(endpoint_id), _EndpointState(**state))
                for endpoint_id, state in checkpoint.items()
            )
        return endpoints

    @contextmanager
    def _new_step(self) -> Iterator[tuple[str, dict[int, _EndpointState]]]:
        """Yield a new step id and the mutable checkpoint state, and commit both if the block succeeds."""
        step = new_attempt_id(len(list_committed_attempts(self.spark, self.path)))
        endpoints = self._checkpoint()
        yield step, endpoints
        checkpoint = json.dumps(
            {endpoint_id: asdict(state) for endpoint_id, state in endpoints.items()}
        )
        write_text(
            self.spark, child_path(self.path, step, "checkpoint.json"), checkpoint
        )
        commit_attempt(self.spark, self.path, step)


def _deduplicate_records(raw: DataFrame) -> DataFrame:
    """Deduplicate each run's documents to one ``doc_id`` and ``fingerprint`` per ``record``."""
    record_key = F.coalesce(
        F.concat("account_id", F.lit(":"), record_id()),
        F.concat(F.lit("document "), "doc_id"),
    )
    documents = with_fingerprint(parse_documents(raw)).select(
        *RUN_KEYS, record_key.alias("record"), "doc_id", "fingerprint"
    )
    return get_latest_by_key(documents, [*RUN_KEYS, "record"], ["doc_id"])


def _build_record_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each record's consecutive unchanged snapshots into versions (gaps and islands).

    Expects at most one row per record and ``turn``. Only new versions have a ``doc_id``.
    """
    window = Window.partitionBy("endpoint_id", "record", "fingerprint").orderBy("turn")
    islands = snapshots.withColumn(
        "stretch", F.col("turn") - F.row_number().over(window)
    )
    return islands.groupBy("endpoint_id", "record", "fingerprint", "stretch").agg(
        F.min_by("doc_id", "turn").alias("doc_id"),
        F.min_by("root_gid", "turn").alias("root_gid"),
        F.min(F.coalesce("inserted_in", "turn")).alias("inserted_in"),
        F.when(F.max("turn") < F.max("last_turn"), F.max("turn") + 1).alias(
            "deleted_in"
        ),
    )


def _assign_stable_column_names(
    layout: TableLayout, existing_names: dict[str, str]
) -> dict[str, str]:
    """Map a table's fields to column names. Existing fields keep their names even if new fields collide with them."""
    new_names = {to_pointer(column.members): column.name for column in layout.columns}
    new_names = {
        pointer: name
        for pointer, name in new_names.items()
        if pointer not in existing_names
    }
    reserved_names = [
        *existing_names.values(),
        *(name + UNPARSED_SUFFIX for name in existing_names.values()),
        *layout.fixed_names,
    ]
    return existing_names | dict(
        zip(new_names, unique_names(new_names.values(), reserved_names), strict=True)
    )


def _to_merge_layout(layout: TableLayout, names: dict[str, str]) -> TableLayout:
    columns = []
    for column in layout.columns:
        name = names[to_pointer(column.members)]
        unparsed_name = (
            column.unparsed_name
            and unique_names([name + UNPARSED_SUFFIX], names.values())[0]
        )
        columns.append(replace(column, name=name, unparsed_name=unparsed_name))
    origin = f"struct({sql_string(layout.name)} AS table_name, root_gid)"
    return replace(layout, columns=tuple(columns)).with_fixed(ORIGIN_COLUMN, origin)
