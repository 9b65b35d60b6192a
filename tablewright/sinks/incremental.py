"""Parquet tables with idempotent, incremental writes.

A step is a streaming micro-batch or one batch job invocation. Each attempt at a step writes a new folder,
which becomes visible only once its empty commit marker exists. Data is never overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.frames import create_local_frame, run_concurrently
from tablewright.workspace import child_path, list_folder, write_text

_COMMIT_MARKERS_FOLDER = "committed"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table, where ``merge`` reduces rows of ``schema`` to one row per key.

    Each step writes only its own changes. Every ``steps_per_rewrite`` steps,
    the table is compacted with a full rewrite to limit read amplification.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    steps_per_rewrite: int = 16

    def upsert(self, changes_df: DataFrame, step: int | None = None) -> None:
        """Upsert ``changes_df`` as ``step``, defaulting to the next step. Compatible with ``foreachBatch``."""
        committed = list_committed_attempts(self.spark, self.path)
        step = max(committed, default=-1) + 1 if step is None else step
        if step in committed:
            return
        if committed and len(committed) % self.steps_per_rewrite == 0:
            changes_df = changes_df.unionByName(
                self._scan(self._since_rewrite(committed))
            )
        attempt = new_attempt_id(step)
        self.merge(changes_df).write.parquet(child_path(self.path, attempt))
        commit_attempt(self.spark, self.path, attempt)

    def read(self) -> DataFrame:
        committed = list_committed_attempts(self.spark, self.path)
        if not committed:
            return create_local_frame(self.spark, [], self.schema)
        attempts = self._since_rewrite(committed)
        return (
            self._scan(attempts)
            if len(attempts) == 1
            else self.merge(self._scan(attempts))
        )

    def _since_rewrite(self, committed: dict[int, str]) -> list[str]:
        last_rewrite_index = (
            (len(committed) - 1) // self.steps_per_rewrite * self.steps_per_rewrite
        )
        return list(committed.values())[last_rewrite_index:]

    def _scan(self, attempts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[child_path(self.path, name) for name in attempts]
        )


@dataclass(frozen=True)
class AppendTables:
    """Related append-only tables, where each step is committed atomically across all tables.

    Compaction is tiered: every ``fan``-th step compacts the steps since the last compaction, every ``fan``-th
    compaction does the same one tier up, and so on. Folders per read and rewrites per row grow only logarithmically.
    """

    spark: SparkSession
    path: str
    schemas: Mapping[str, StructType | str]
    fan: int = 16

    def append(self, tables: Mapping[str, DataFrame], step: int) -> None:
        committed = list_committed_attempts(self.spark, self.path)
        if step in committed:
            return
        attempt = new_attempt_id(step)
        active_attempts = self._current([*committed.values(), attempt])
        attempts_to_compact = [
            previous
            for previous in self._current([*committed.values()])
            if previous not in active_attempts
        ]

        def write_table(name: str) -> None:
            df = (
                tables[name].unionByName(self._scan(name, attempts_to_compact))
                if attempts_to_compact
                else tables[name]
            )
            df.write.parquet(child_path(self.path, name, attempt))

        run_concurrently(self.spark, write_table, self.schemas)
        commit_attempt(self.spark, self.path, attempt)

    def read(self, name: str) -> DataFrame:
        return self._scan(
            name,
            self._current([*list_committed_attempts(self.spark, self.path).values()]),
        )

    def _current(self, attempts: list[str]) -> list[str]:
        """Return the attempts that have not been compacted into a later one. ``attempts`` must be ordered by step."""
        active_attempts = []
        remaining = len(attempts)
        span = 1
        while remaining:
            while remaining % (span * self.fan) == 0:
                span *= self.fan
            active_attempts.append(attempts[remaining - 1])
            remaining -= span
        return active_attempts

    def _scan(self, name: str, attempts: list[str]) -> DataFrame:
        folders = [child_path(self.path, name, attempt) for attempt in attempts]
        if not folders:
            return create_local_frame(self.spark, [], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*folders)


def new_attempt_id(step: int) -> str:
    return f"{step:012d}-{uuid.uuid4().hex}"


def commit_attempt(spark: SparkSession, path: str, attempt: str) -> None:
    write_text(spark, child_path(path, _COMMIT_MARKERS_FOLDER, attempt), "")


def list_committed_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the committed attempt ID for each step, ordered by step."""
    attempts = sorted(
        name
        for name in list_folder(spark, child_path(path, _COMMIT_MARKERS_FOLDER))
        if name[0].isdecimal()
    )
    return {int(attempt.partition("-")[0]): attempt for attempt in attempts}
