"""Tests for atomic, versioned commits of an endpoint's tables, and for batched writes and scans of same-schema tables."""

import json
from contextlib import suppress
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from tablewright import (
    AuditLog,
    CatalogWarehouse,
    CsvExtracts,
    Publisher,
    VersionedWarehouse,
)
from tablewright.operators.documents import parse_keyed_documents
from tablewright.queries.inputs import build_snapshot_target
from tablewright.sinks import destinations, table_sets
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    create_table_df,
    collect_tuples,
)

TABLE_NAMES = ("E", "E_KIDS")


@pytest.mark.parametrize("kind", [CatalogWarehouse, CsvExtracts])
def test_commit_interrupted_at_any_step_never_mixes_versions(
    spark, tmp_path, monkeypatch, kind
):
    destination = kind(spark, str(tmp_path))
    target = replace(build_snapshot_target(1, 0), tenant=tmp_path.name)

    def prepare_tables(run_id):
        return {
            name: destination.prepare(
                target, name, spark.range(run_id, run_id + 1, numPartitions=1)
            )
            for name in TABLE_NAMES
        }

    def collect_run_ids(dfs):
        return [run_id for df in dfs for (run_id,) in collect_tuples(df)]

    def read_published_tables():
        for name in TABLE_NAMES:
            with suppress(AnalysisException):
                if kind is CsvExtracts:
                    yield spark.read.csv(
                        f"{destination.location(target)}/{name}.csv",
                        "id bigint",
                        header=True,
                    )
                else:
                    yield spark.table(destination.table_name(target, name))

    def inject_failure(func, step_counter, fail_at_step):
        def wrapper(*args, **kwargs):
            if next(step_counter) >= fail_at_step:
                raise InterruptedError
            return func(*args, **kwargs)

        return wrapper

    destination.commit(target, "", prepare_tables(0), [])
    for run_id in range(1, 6 if kind is CsvExtracts else 4):
        tables, step_counter = prepare_tables(run_id), count(1)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            for owner, name in [
                (table_sets, "move"),
                (destinations, "move"),
                (spark.catalog, "createTable"),
            ]:
                patch.setattr(
                    owner,
                    name,
                    inject_failure(
                        getattr(owner, name), step_counter, fail_at_step=run_id
                    ),
                )
            destination.commit(replace(target, run_id=run_id), "", tables, [])
        assert (
            collect_run_ids(destination.snapshot(target).values())
            == [run_id if run_id > 1 else 0] * 2
        )
        assert len(set(collect_run_ids(read_published_tables()))) <= 1
        destination.commit(replace(target, run_id=run_id), "", tables, [])
        assert collect_run_ids(read_published_tables()) == [run_id, run_id]
    assert [
        version.run_id for version in destination.manifests(target).history()
    ] == list(range(run_id + 1))
    assert collect_run_ids(destination.snapshot(target, number=2).values()) == [1, 1]


@pytest.mark.parametrize("kind", [VersionedWarehouse, CsvExtracts])
def test_small_tables_with_same_schema_share_one_write_and_scan(
    spark, tmp_path, monkeypatch, kind
):
    write_calls, original_write = [], kind._write
    monkeypatch.setattr(
        kind, "_write", lambda *args: write_calls.append(args) or original_write(*args)
    )
    rows = [
        {
            "doc_id": n,
            "endpoint_id": n - 3,
            "endpoint_name": "e",
            "body": json.dumps({"source_id": n, "kids": [n] * n}),
        }
        for n in range(1, 13)
    ]
    destination = kind(spark, str(tmp_path / "a +%20é"))
    publisher = Publisher(
        {"warehouse": destination}, AuditLog(spark, str(tmp_path / "audit"))
    )
    targets = [build_snapshot_target(row["endpoint_id"], 1) for row in rows]
    tables = publisher.publish_documents(
        parse_keyed_documents(create_table_df(spark, "raw_documents", rows)), targets
    ).tables
    assert (len(tables), len(write_calls)) == (24, 2)

    counts_df = publisher.count_stored_rows(tables)
    assert get_physical_plan(counts_df).count("FileScan") == 1
    assert_same_rows(
        collect_tuples(counts_df),
        [
            (n - 3, *table_count)
            for n in range(1, 13)
            for table_count in zip(TABLE_NAMES, (1, n))
        ],
    )
    root_df, _ = publisher.read_alike(tables)
    assert_same_rows(
        collect_tuples(root_df.select("`load.table`.endpoint_id", "SOURCE_ID")),
        [(n - 3, n) for n in range(1, 13)],
    )


def test_scan_identifies_tables_without_per_row_path_decoding_or_regex(spark, tmp_path):
    warehouse = VersionedWarehouse(spark, str(tmp_path / "a b+c%20"))
    target = build_snapshot_target(1, 0)
    df = spark.range(3)
    tables = {
        table_index: warehouse.prepare(target, name, df)
        for table_index, name in enumerate(["E", "É +/%"])
    }
    load = warehouse.batched_load(target, "BATCHED", df.schema, "load")
    load.append(df.withColumn(destinations.BATCH_COLUMN, df.id % 2), [0, 1])
    scanned_df = warehouse.scan({**tables, 2: load.table}, df.schema)
    plan = get_physical_plan(scanned_df)
    assert "regexp_replace" not in plan and "UrlCodec" not in plan
    assert_same_rows(
        collect_tuples(scanned_df),
        [(value, table_index) for value in range(3) for table_index in range(3)],
    )
