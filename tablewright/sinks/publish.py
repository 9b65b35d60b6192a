"""Replace the tables of multiple endpoints at their destinations and record the outcome in the audit log."""

from __future__ import annotations

import hashlib
import logging
import operator
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import (
    is_in_ids,
    create_local_frame,
    run_concurrently,
    union_all,
)
from tablewright.functions.names import sql_name
from tablewright.operators.documents import OVERFLOW
from tablewright.operators.layout import Lineage
from tablewright.operators.normalize import SOURCE_COLUMN, StagedTables, stage_tables
from tablewright.operators.projection import TableLayout
from tablewright.operators.split import FIRST_LEVEL, SECOND_LEVEL, Policy
from tablewright.operators.typed import booleans_to_text
from tablewright.sinks.audit import (
    COMPLETED,
    NO_DATA,
    RETIRED,
    SUPERSEDED,
    WRITTEN,
    AuditLog,
    Event,
    failure_event,
)
from tablewright.sinks.batches import append_in_batches
from tablewright.sinks.destinations import (
    TABLE_COLUMN,
    CatalogWarehouse,
    CsvExtracts,
    Destination,
    FileDestination,
    Target,
    Warehouse,
)
from tablewright.sinks.table_sets import StoredTable
from tablewright.workspace import child_path, staging_folder

# Progress is logged after about this many tables; a restart repeats at most that much work.
TABLES_PER_STEP = 1024
# One Spark job writes up to TABLES_PER_JOB tables with the same schema, each with at most SMALL_TABLE_ROWS rows.
TABLES_PER_JOB, SMALL_TABLE_ROWS = 64, 1_000_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableBuildSpec:
    """How to build a table. Tables with the same ``recipe`` can be read as one DataFrame through ``rows_of``."""

    recipe: Hashable
    source_id: int
    rows_of: Callable[[Sequence[int]], DataFrame]


@dataclass(frozen=True)
class TableLoad:
    """A full refresh of one table. If ``row_count`` is set, the load fails unless the written row count matches."""

    name: str
    row_count: int | None
    rows: Callable[[], DataFrame]
    batch_key: str | None = None
    """A unique key column. If set, ``Target.batch_rows`` applies to this table."""
    likeness: TableBuildSpec | None = None


LoadsByTarget = Mapping[Target, Sequence[TableLoad]]
Action = Callable[[], None]


@dataclass(frozen=True)
class PublishedTable:
    target: Target
    name: str
    stored_as: str
    """The name at the destination, suffixed with the endpoint ID if another endpoint owns ``name`` there."""
    row_count: int
    """The row count observed during the write."""

    @property
    def message(self) -> str:
        return f"{self.row_count} record(s) written to {self.target.database}_{self.target.schema}_{self.name}"


@dataclass
class Publication:
    """The outcome of a run, including work completed by earlier attempts of the same run."""

    tables: list[PublishedTable] = field(default_factory=list)
    failures: dict[int, Exception] = field(default_factory=dict)
    profiles: list[DataFrame] = field(default_factory=list)
    """Data profiles of the documents normalized in this attempt."""

    def raise_for_failures(self) -> Publication:
        if self.failures:
            raise ExceptionGroup(
                f"endpoints {sorted(self.failures)} were not published",
                list(self.failures.values()),
            )
        return self


@dataclass(frozen=True)
class Publisher:
    """Publishes tables to the entry in ``destinations`` selected by ``Target.destination``.

    ``warehouses`` overrides the default warehouse per tenant and upper-case database name. Each override has its own
    connection settings.

    An endpoint's tables are committed together. If table names collide within a location, the first endpoint to
    publish owns the name and the other endpoints' tables get a suffix. With ``greatest_id_wins``, only the table of
    the endpoint with the highest ID is kept, and the others are logged as superseded.

    An endpoint with no data keeps its existing tables. A failed endpoint is logged as failed, never as completed, and
    does not block the others. An endpoint is skipped if the audit log shows that its run finished with the same input.
    """

    destinations: Mapping[str, Destination]
    audit: AuditLog
    warehouses: Mapping[tuple[str, str], Destination] = field(default_factory=dict)
    greatest_id_wins: bool = False

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, schema_prefix: str = ""
    ) -> Publisher:
        """Create a publisher that stores the warehouse, CSV extracts and audit log under one folder."""
        destinations = {
            "warehouse": CatalogWarehouse(
                spark, child_path(folder, "warehouse"), schema_prefix
            ),
            "csv": CsvExtracts(spark, child_path(folder, "extracts")),
        }
        return cls(destinations, AuditLog(spark, child_path(folder, "audit")))

    def destination_of(self, target: Target) -> Destination:
        override = self.warehouses.get((target.tenant, target.database.upper()))
        return (
            override
            if override and target.destination == "warehouse"
            else self.destinations[target.destination]
        )

    def publish_documents(
        self,
        documents: DataFrame,
        targets: Sequence[Target],
        policy: Policy = Policy.DEFAULT,
        lineage: Lineage = Lineage(),
        key_column: str = "endpoint_id",
    ) -> Publication:
        """Normalize and publish documents with ``endpoint_id``, ``source_name``, ``root_gid`` and ``doc`` columns.

        ``key_column`` names both the column and the ``Target`` field used to match documents to targets. With
        ``run_id``, an endpoint may have several targets, which are published as successive versions in the order given.

        A row flagged as ``overflow`` fails its endpoint. All endpoints share the normalization jobs, so any other
        error at that stage, such as a storage failure, fails all of them and is not retried.
        """
        publication, revisions = self._progress(targets)
        if not revisions:
            return publication
        targets_by_id = {getattr(target, key_column): target for target in revisions}
        observation = Observation()
        sources = documents.filter(is_in_ids(key_column, targets_by_id)).withColumn(
            "source_id", F.col(key_column)
        )
        overflow = F.col(OVERFLOW) if OVERFLOW in documents.columns else F.lit(False)
        sources = sources.observe(
            observation,
            F.collect_set(F.when(overflow, F.col(key_column))).alias("sources"),
        )
        with staging_folder(self.audit.spark) as folder:
            try:
                staged = stage_tables(sources, folder, policy, lineage)
            except Exception as error:
                self._fail(revisions, error, publication)
                return publication
            overflow_targets = {
                targets_by_id[source_id]
                for source_id in observation.get.get("sources", ())
            }
            self._fail(
                overflow_targets,
                OverflowError("a document is too large or too deep for Spark"),
                publication,
            )
            loads = {
                target: [] for target in revisions if target not in overflow_targets
            }
            for layout in staged.layouts:
                if (target := targets_by_id[layout.source_id]) in loads:
                    loads[target].append(_build_table_load(staged, layout, target))
            self._publish(loads, revisions, publication)
        publication.profiles.append(staged.profile)
        return publication

    def publish_tables(self, loads: LoadsByTarget) -> Publication:
        """Replace each target's full set of tables with the given loads."""
        publication, revisions = self._progress(loads)
        self._publish(
            {target: loads[target] for target in revisions}, revisions, publication
        )
        return publication

    def still_to_publish(self, rows: DataFrame, targets: Sequence[Target]) -> DataFrame:
        """Filter to rows whose ``endpoint_id`` belongs to a pending target."""
        return rows.filter(
            is_in_ids(
                "endpoint_id",
                (target.endpoint_id for target in self._progress(targets)[1]),
            )
        )

    def read(self, table: PublishedTable) -> DataFrame:
        return self.destination_of(table.target).read(table.target, table.stored_as)

    def find(self, target: Target, name: str, endpoint_id: int) -> DataFrame:
        """Read table ``name`` from the target's location, using ``endpoint_id`` to resolve name collisions."""
        destination = self.destination_of(target)
        suffixed_name = name + _collision_suffix(endpoint_id)
        owners = self.audit.table_owners()[destination.location(target)]
        name = suffixed_name if suffixed_name in owners else name
        return destination.read(
            replace(target, endpoint_id=owners.get(name, endpoint_id)), name
        )

    def read_alike(
        self, tables: Sequence[PublishedTable], *, with_columns: bool = True
    ) -> list[DataFrame]:
        """Read tables into one DataFrame per schema, with ``endpoint_id`` and ``table_name`` in ``TABLE_COLUMN``.

        With ``with_columns=False``, each file destination yields one DataFrame. Database tables are read individually.
        """
        spark = self.audit.spark
        table_column = sql_name(TABLE_COLUMN)
        file_targets = list(
            {
                t.target
                for t in tables
                if isinstance(self.destination_of(t.target), FileDestination)
            }
        )
        stored = run_concurrently(
            spark,
            lambda target: self.destination_of(target).current_tables(target),
            file_targets,
        )
        stored = dict(zip(file_targets, stored, strict=True))
        dfs = []
        scan_groups = defaultdict(dict)
        for index, table in enumerate(tables):
            if table.target in stored:
                entry = stored[table.target][table.stored_as]
                scan_groups[
                    self.destination_of(table.target),
                    with_columns and entry.schema.json(),
                ][index] = entry
            else:
                dfs.append(
                    self.read(table).selectExpr(
                        *["*"] * with_columns, f"{index} AS {table_column}"
                    )
                )
        for (destination, _), group in scan_groups.items():
            dfs.append(
                destination.scan(
                    group, next(iter(group.values())).schema if with_columns else None
                )
            )
        lookup = [
            (index, (table.target.endpoint_id, table.name))
            for index, table in enumerate(tables)
        ]
        lookup = create_local_frame(
            spark,
            lookup,
            f"`load.number` int, {table_column} struct<endpoint_id bigint, table_name string>",
        )
        indexed_dfs = (df.withColumnRenamed(TABLE_COLUMN, "load.number") for df in dfs)
        return [
            df.join(F.broadcast(lookup), "load.number").drop("load.number")
            for df in indexed_dfs
        ]

    def count_stored_rows(self, tables: Sequence[PublishedTable]) -> DataFrame:
        """Count the rows at the destination, returning ``endpoint_id``, ``table_name`` and ``row_count``."""
        empty_df = create_local_frame(
            self.audit.spark, [], "endpoint_id bigint, table_name string"
        )
        dfs = [
            df.select(f"{sql_name(TABLE_COLUMN)}.*")
            for df in self.read_alike(tables, with_columns=False)
        ]
        return (
            union_all([empty_df, *dfs])
            .groupBy("endpoint_id", "table_name")
            .agg(F.count("*").alias("row_count"))
        )

    def _publish(
        self,
        loads: LoadsByTarget,
        revisions: Mapping[Target, str],
        publication: Publication,
    ) -> None:
        """For each step, stage all tables, commit the endpoints that succeeded and record audit events."""
        owners = self.audit.table_owners()
        for step in _group_targets_into_steps(loads, descending=self.greatest_id_wins):
            queues = [
                [_Replacement(self, t, revisions[t], loads[t], owners) for t in targets]
                for targets in step
            ]
            jobs = [job for queue in queues for job in queue]
            run_concurrently(
                self.audit.spark, operator.call, list(_plan_staging_writes(jobs))
            )
            run_concurrently(self.audit.spark, _commit_in_order, queues)
            self.audit.record(event for job in jobs for event in job.events())
            publication.tables += [
                table for job in jobs if job.error is None for table in job.published()
            ]
            publication.failures |= {
                job.target.endpoint_id: job.error
                for job in jobs
                if job.error is not None
            }

    def _fail(
        self, targets: Collection[Target], error: Exception, publication: Publication
    ) -> None:
        self.audit.record(
            failure_event(target.endpoint_id, target.run_id, "splitting", error)
            for target in targets
        )
        publication.failures |= {target.endpoint_id: error for target in targets}

    def _progress(
        self, targets: Collection[Target]
    ) -> tuple[Publication, dict[Target, str]]:
        """Return the tables already published and the revision to use for each pending target.

        A revision combines the run's count of earlier publications with its input version.
        """
        events_by_run = defaultdict(list)
        for event in self.audit.events_of(target.run_id for target in targets):
            events_by_run[event.endpoint_id, event.job_id].append(event)
        publication, revisions = Publication(), {}
        for target in targets:
            events = events_by_run[target.endpoint_id, target.run_id]
            finished = sorted(
                event.revision or ""
                for event in events
                if event.kind in (COMPLETED, NO_DATA)
            )
            if (
                finished
                and finished[-1] == f"{len(finished) - 1:06d}:{target.input_version}"
            ):
                write_events = [
                    event
                    for event in events
                    if event.kind == WRITTEN and event.revision == finished[-1]
                ]
                publication.tables += [
                    describe_published_table(target, event.table_name, event.records)
                    for event in write_events
                ]
            else:
                revisions[target] = f"{len(finished):06d}:{target.input_version}"
        return publication, revisions


class _Replacement:
    """Stages and commits a full refresh of one endpoint's tables, skipping remaining actions after the first error."""

    def __init__(
        self,
        publisher: Publisher,
        target: Target,
        revision: str,
        tables: Sequence[TableLoad],
        owners: dict[str, dict[str, int]],
    ) -> None:
        self.audit = publisher.audit
        self.destination = publisher.destination_of(target)
        self.target = target
        location = self.destination.location(target)
        self.event = partial(
            Event,
            target.endpoint_id,
            target.run_id,
            location=location,
            revision=revision,
        )
        self.revision = revision
        self.has_data = bool(tables)
        self.error: Exception | None = None
        self.prepared: dict[str, StoredTable] = {}

        owner_by_table = owners.setdefault(location, {})
        self.tables: dict[str, TableLoad] = {}
        self.superseded: list[str] = []
        for table in tables:
            owner = owner_by_table.setdefault(table.name, target.endpoint_id)
            if not publisher.greatest_id_wins:
                self.tables[
                    table.name
                    + _collision_suffix(target.endpoint_id)
                    * (owner != target.endpoint_id)
                ] = table
            elif owner <= target.endpoint_id:
                owner_by_table[table.name], self.tables[table.name] = (
                    target.endpoint_id,
                    table,
                )
            else:
                self.superseded.append(table.name)
        owned_tables = {
            name
            for name, owner in owner_by_table.items()
            if owner == target.endpoint_id
        }
        self.vanished = sorted(owned_tables - self.tables.keys()) if tables else []

    def attempt(self, action: Action) -> None:
        try:
            if self.error is None:
                action()
        except Exception as error:
            logger.error(
                "endpoint %s was not published: %s", self.target.endpoint_id, error
            )
            self.error = error

    def prepare(self, name: str) -> None:
        table, target = self.tables[name], self.target
        df = table.rows()
        if self.is_batched(name):
            make_event = partial(self.event, table_name=name)
            load_id = hashlib.md5(
                repr((make_event(WRITTEN, ""), target.batch_rows)).encode()
            ).hexdigest()
            load = self.destination.batched_load(target, name, df.schema, load_id)
            make_event = partial(make_event, revision=load_id)
            written_count = append_in_batches(
                load, df, table.batch_key, target.batch_rows, self.audit, make_event
            )
            self.accept(name, load.table, written_count)
        else:
            observation = Observation()
            stored = self.destination.prepare(
                target, name, df.observe(observation, F.count("*").alias("rows"))
            )
            self.accept(name, stored, observation.get.get("rows", 0))

    def is_batched(self, name: str) -> bool:
        return bool(
            self.tables[name].batch_key and self.target.batch_rows
        ) and isinstance(self.destination, Warehouse)

    def accept(self, name: str, stored: StoredTable, written_count: int) -> None:
        if (expected_count := self.tables[name].row_count) not in (None, written_count):
            raise RuntimeError(
                f"{written_count} rows of {name} were written, and not {expected_count}"
            )
        self.prepared[name] = replace(stored, row_count=written_count)

    def commit(self) -> None:
        if self.has_data:
            ordered_tables = {name: self.prepared[name] for name in self.tables}
            self.destination.commit(
                self.target, self.revision, ordered_tables, self.vanished
            )

    def published(self) -> list[PublishedTable]:
        counts = {name: table.row_count for name, table in self.prepared.items()}
        return [
            PublishedTable(self.target, load.name, name, counts[name])
            for name, load in self.tables.items()
        ]

    def events(self) -> list[Event]:
        if self.error is not None:
            return [
                failure_event(
                    self.target.endpoint_id,
                    self.target.run_id,
                    "publishing",
                    self.error,
                )
            ]
        if not self.has_data:
            return [self.event(NO_DATA, "no data; the tables were left as they are")]
        return [
            *[
                self.event(WRITTEN, table.message, table.stored_as, table.row_count)
                for table in self.published()
            ],
            *[
                self.event(SUPERSEDED, f"another endpoint's {name} stands", name)
                for name in self.superseded
            ],
            *[
                self.event(RETIRED, f"the source no longer makes {name}", name)
                for name in self.vanished
            ],
            self.event(COMPLETED, "job completed"),
        ]


def _plan_staging_writes(jobs: Sequence[_Replacement]) -> Iterator[Action]:
    """Yield one write action per table, or per group of small tables that share a schema and file destination."""
    groups = defaultdict(list)
    for job in jobs:
        for name, table in job.tables.items():
            can_group = (
                table.likeness
                and table.row_count <= SMALL_TABLE_ROWS
                and not job.is_batched(name)
            )
            if can_group and isinstance(job.destination, FileDestination):
                groups[job.destination, table.likeness.recipe].append((job, name))
            else:
                yield partial(job.attempt, partial(job.prepare, name))
    yield from (
        partial(_stage_table_group, batch)
        for tables in groups.values()
        for batch in batched(tables, TABLES_PER_JOB)
    )


def _stage_table_group(tables: Sequence[tuple[_Replacement, str]]) -> None:
    """Stage tables in one Spark job. On failure, fall back to per-table writes to isolate the failing endpoints."""
    if len(tables) > 1:
        (first_job, name), observation = tables[0], Observation()
        by_source = {
            job.tables[name].likeness.source_id: (job, name) for job, name in tables
        }
        count_exprs = [
            F.expr(f"count_if({sql_name(SOURCE_COLUMN)} = {source}L) AS `{source}`")
            for source in by_source
        ]
        try:
            df = (
                first_job.tables[name]
                .likeness.rows_of(list(by_source))
                .observe(observation, *count_exprs)
            )
            target_tables = {
                source: (job.target, name) for source, (job, name) in by_source.items()
            }
            stored = first_job.destination.prepare_alike(target_tables, df)
            written_counts = observation.get
        except Exception as error:
            logger.warning(
                "%d tables could not be written together: %s", len(tables), error
            )
        else:
            for source, (job, name) in by_source.items():
                job.attempt(
                    partial(
                        job.accept, name, stored[source], written_counts[str(source)]
                    )
                )
            return
    for job, name in tables:
        job.attempt(partial(job.prepare, name))


def _commit_in_order(versions: Sequence[_Replacement]) -> None:
    """Commit an endpoint's versions in order. A failure blocks later versions so that a retry preserves the order."""
    error = None
    for job in versions:
        job.error = job.error or error
        job.attempt(job.commit)
        error = job.error


def describe_published_table(
    target: Target, stored_as: str, row_count: int
) -> PublishedTable:
    """Build a ``PublishedTable`` for a table written by an earlier job."""
    return PublishedTable(
        target,
        stored_as.removesuffix(_collision_suffix(target.endpoint_id)),
        stored_as,
        row_count,
    )


def _build_table_load(
    staged: StagedTables, layout: TableLayout, target: Target
) -> TableLoad:
    shapes = {origin.shape for origin in layout.origins}
    cast_booleans = target.booleans_as_text and bool(
        shapes & {"", FIRST_LEVEL, SECOND_LEVEL[0]}
    )

    def read_rows(source_ids: Sequence[int] | None = None) -> DataFrame:
        df = (
            staged.read(layout)
            if source_ids is None
            else staged.read_alike(layout, source_ids)
        )
        return booleans_to_text(df) if cast_booleans else df

    batch_key = layout.fixed_names[0] if shapes == {""} else None
    build_spec = TableBuildSpec(
        (layout.recipe, cast_booleans), layout.source_id, read_rows
    )
    return TableLoad(layout.name, layout.row_count, read_rows, batch_key, build_spec)


def _collision_suffix(endpoint_id: int) -> str:
    return f"__ENDPOINT_{endpoint_id}"


def _group_targets_into_steps(
    loads: LoadsByTarget, descending: bool
) -> Iterator[list[list[Target]]]:
    """Group targets by endpoint, then batch the endpoints into steps of about ``TABLES_PER_STEP`` tables."""
    step, table_count, get_endpoint_id = [], 0, operator.attrgetter("endpoint_id")
    for _, targets in groupby(
        sorted(loads, key=get_endpoint_id, reverse=descending), get_endpoint_id
    ):
        step.append(list(targets))
        table_count += sum(len(loads[target]) for target in step[-1])
        if table_count >= TABLES_PER_STEP:
            yield step
            step, table_count = [], 0
    if step:
        yield step
