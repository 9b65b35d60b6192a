"""Tests for key ranges and storage settings. No database or storage service is started, and all keys are fake."""

from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright import JdbcWarehouse
from tablewright.frames import union_all
from tablewright.queries.inputs import build_snapshot_target
from tablewright.sinks.table_sets import StoredTable
from tablewright.sources.key_ranges import quantile_bounds, range_conditions
from tablewright.storage import Folder
from tablewright.workspace import get_hadoop_setting

ROW_COUNT = 40_000


def get_range_sizes(keys_df, rows_per_range):
    bounds = quantile_bounds(
        lambda fraction: keys_df.sample(fraction, seed=1), ROW_COUNT, rows_per_range
    )
    match_exprs = [
        f"int(({condition}) IS TRUE)" for condition in range_conditions("k", bounds)
    ]
    exactly_once, *sizes = keys_df.selectExpr(
        f"every({' + '.join(match_exprs)} = 1)",
        *(f"sum({expr})" for expr in match_exprs),
    ).first()
    assert exactly_once
    return sizes


@pytest.mark.parametrize(
    "key",
    ["'worker-é' || id * id", "-id * id * id", "if(id % 50 = 0, r'C:\\', 'Z') || id"],
)
def test_ranges_cover_each_row_once_and_stay_near_target_size(spark, key):
    keys_df = spark.range(ROW_COUNT).select(F.expr(key).alias("k"))
    for rows_per_range in (2000, 10_000):
        sizes = get_range_sizes(keys_df, rows_per_range)
        assert (
            max(sizes) < 1.3 * rows_per_range
            and len(sizes) <= ROW_COUNT / rows_per_range + 1
        )


def test_isolates_nulls_and_hot_key_and_skips_sampling_small_tables(spark):
    keys_df = spark.range(ROW_COUNT).selectExpr(
        "CASE id % 4 WHEN 0 THEN -7 WHEN 1 THEN NULL ELSE id DIV 100 END AS k"
    )
    sizes = get_range_sizes(keys_df, 2000)
    assert sorted(sizes)[-2:] == [ROW_COUNT // 4] * 2 and sorted(sizes)[-3] < 2000
    assert quantile_bounds(sample=None, row_count=100, rows_per_range=100) == []


def test_jdbc_read_partitions_large_table_by_key_range(spark):
    class ViewBackedWarehouse(JdbcWarehouse):
        def _select(self, target, relation, conditions=None):
            queries = [
                f"SELECT *, {i} AS task FROM {relation} WHERE {condition}"
                for i, condition in enumerate(conditions or ())
            ]
            return union_all(
                [
                    spark.sql(query.replace('"', "`"))
                    for query in queries or [f"SELECT * FROM {relation}"]
                ]
            )

    spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id * id AS K"
    ).createOrReplaceGlobalTempView("KEYED")
    target = replace(build_snapshot_target(1, 1), schema="global_temp")
    result_df = ViewBackedWarehouse(spark, "jdbc:none:", rows_per_task=5000).read(
        target, "KEYED"
    )
    sizes = [size for _, size in result_df.groupBy("task").count().collect()]
    assert sum(sizes) == ROW_COUNT and len(sizes) == 8


def test_jdbc_commit_swaps_all_tables_in_one_transaction(spark):
    transactions = []

    class MockWarehouse(JdbcWarehouse):
        @contextmanager
        def _transaction(self, target):
            transactions.append(connection := MagicMock())
            connection.getMetaData().getTables = (
                lambda _, schema, name, table_types: MagicMock(getString=lambda _: name)
            )
            yield connection

    tables = {name: StoredTable(f"NEW_{name}", StructType()) for name in "AB"}
    MockWarehouse(spark, "jdbc:none:").commit(
        build_snapshot_target(1, 1), "", tables, []
    )
    [connection] = transactions
    statements = [
        call.args[0].replace('"', "")
        for call in connection.createStatement().execute.call_args_list
    ]
    assert statements == [
        sql
        for name in "AB"
        for sql in (
            f"DROP TABLE ENDPOINT_1.{name}",
            f"ALTER TABLE ENDPOINT_1.NEW_{name} RENAME TO {name}",
        )
    ]


def test_folder_uses_session_s3a_settings(spark):
    session = spark.newSession()
    settings = {
        "access.key": "made-up",
        "secret.key": "made-up-secret",
        "endpoint.region": "eu-west-1",
    }
    for name, value in {
        **settings,
        "endpoint": "common.example",
        "bucket.lake.endpoint": "own.example",
    }.items():
        session.conf.set(f"fs.s3a.{name}", value)
    folder = Folder.from_uri(
        "s3a://lake/raw%20files", lambda name: get_hadoop_setting(session, name)
    )
    [options] = folder.file_system.__reduce__()[1]
    assert folder.path == "lake/raw files"
    actual = [
        options[name]
        for name in ("access_key", "secret_key", "region", "endpoint_override")
    ]
    assert actual == [*settings.values(), "own.example"]


def test_viewfs_folder_resolves_to_mounted_storage(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./raw", tmp_path.as_uri()
    )
    with Folder.new(spark, "viewfs://lake/raw/new files").create("page") as stream:
        stream.write(b"[]")
    assert (tmp_path / "new files" / "page").read_bytes() == b"[]"
