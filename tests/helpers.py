"""Test helpers for collecting results and comparing them regardless of row order."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import cache
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.tables import SCHEMAS

GENERATED_KEY_COLUMNS = ("gid", "parent_gid", "companies_gid")
JSON_COLUMNS = ("document", "entries", "payload_json", "array_value")


@cache
def load_tables(data_dir):
    """Load all tables as lists of rows with attribute access to columns."""
    return SimpleNamespace(
        **{
            name: [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            ]
            for name in SCHEMAS
        }
    )


def create_arrow_table(name, rows):
    """Create an Arrow table from dicts using the named source table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_table_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def records(frame):
    return frame.toArrow().to_pylist()


def collect_tuples(frame):
    return [tuple(row.values()) for row in records(frame)]


def normalize_rows(rows):
    """Convert result rows to tuples, dropping generated key columns and parsing JSON columns."""
    return [
        tuple(
            json.loads(value) if name in JSON_COLUMNS and value else value
            for name, value in row.items()
            if name not in GENERATED_KEY_COLUMNS
        )
        for row in rows
    ]


def assert_same_rows(actual, expected):
    actual, expected = sorted(map(tuple, actual), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    if len(actual) != len(expected) or not all(map(_is_close, actual, expected)):
        expected_keys = set(map(_sort_key, expected))
        actual_keys = set(map(_sort_key, actual))
        unexpected = [row for row in actual if _sort_key(row) not in expected_keys]
        missing = [row for row in expected if _sort_key(row) not in actual_keys]
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}\nunexpected: {unexpected[:4]}\nmissing: {missing[:4]}"
        )


def assert_valid_keys(rows, parent_columns):
    """Assert that ``gid`` is unique, ``parent_gid`` maps one-to-one to ``parent_columns``, and neither key is null."""
    assert len({row["gid"] for row in rows} - {None}) == len(rows)
    parents = {
        (row["parent_gid"], tuple(row[name] for name in parent_columns)) for row in rows
    }
    assert (
        len(parents)
        == len({gid for gid, _ in parents} - {None})
        == len({natural_key for _, natural_key in parents})
    )


def publish_single_table(destination, target, name, rows, revision=""):
    destination.commit(
        target, revision, {name: destination.prepare(target, name, rows)}, []
    )


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_stage_task_counts(spark):
    """Yield a list that is populated on exit with the task count of each stage run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    task_counts = []
    sc.addJobTag(tag)
    try:
        yield task_counts
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts += [stage.numTasks for stage in stages if stage]


def _sort_key(value):
    if isinstance(value, dict):
        return "{" + _sort_key(sorted(value.items())) + "}"
    if isinstance(value, tuple | list):
        return "[" + ",".join(map(_sort_key, value)) + "]"
    if isinstance(value, datetime):
        return repr(value.timestamp())
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _is_close(left, right):
    if isinstance(left, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | Decimal):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and isinstance(left, bool) == isinstance(right, bool)
