"""Tests for files and documents processed across many tasks. All test data, including corrupt data, is synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tablewright import Policy, normalize
from tablewright.cli import main
from tablewright.frames import create_local_frame
from tablewright.functions.keys import document_key, row_key
from tablewright.operators import normalize as staging
from tests.brute_force.json_rules import parse
from tests.helpers import assert_same_rows, collect_tuples

ITEMS = [
    {"id": 1, "s": 'a"],[{\\', "kids": [{"k": "é🙂"}]},
    "\\" * 21,
    [[1, 2], {"x": []}],
    None,
    2.5,
    {"id": "b"},
]
ENVELOPE = {
    "meta": {"n": [1, 2], "m": "[,"},
    "data": ITEMS * 3,
    "none": [],
    'q"]': [{"a": 1}, 5, [6]],
    "end": True,
}


def test_cli_imports_each_export_as_endpoint(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    for name, text in {
        "things.json": '[{"id":"a"},7,{"id":5}]',
        "notes.txt": "no export",
    }.items():
        (tmp_path / "in" / name).write_text(text)
    options = [
        "--exports",
        str(tmp_path / "in"),
        "--tenant",
        "bulk",
        "--run-id",
        "1",
        "--out",
        str(tmp_path / "out"),
    ]
    assert main(["import", *options]) == 0
    assert capsys.readouterr().out == "2 record(s) written to exports_raw_THINGS\n"
    stored_df = spark.table("bulk__exports__raw.things").select("ITEM_POS", "ITEM_ID")
    assert_same_rows(collect_tuples(stored_df), [(0, "a"), (2, "5")])


@pytest.mark.parametrize("policy", [Policy.DEFAULT, Policy.LOSSLESS])
def test_splitting_document_across_tasks_preserves_rows_and_keys(
    spark, monkeypatch, policy
):
    bodies = [
        {
            "n": 3.0,
            "a": [{"lost": 1}] * 2100 + [None, 7],
            "b": [1] * 2100 + [{"c": [{"d": 1}]}],
        },
        {"a": [8]},
    ]
    documents_df = create_local_frame(
        spark, enumerate(map(json.dumps, bodies)), "n int, body string"
    )
    expected_tables = normalize(documents_df, "e", ["n"], policy=policy)
    monkeypatch.setattr(staging, "MAX_ITEMS_PER_TASK", 1000)
    chunked_tables = normalize(documents_df, "e", ["n"], policy=policy)
    assert [df.schema for df in chunked_tables.values()] == [
        df.schema for df in expected_tables.values()
    ]
    for name, df in expected_tables.items():
        assert_same_rows(collect_tuples(chunked_tables[name]), collect_tuples(df))


def test_large_array_is_processed_by_many_tasks(spark):
    items = F.expr(
        "array_join(transform(sequence(0, 499999 + id), n -> concat('{\"n\":', n, '}')), ',')"
    )
    page_df = spark.range(1, numPartitions=1).withColumn(
        "body", F.concat(F.lit('{"items":['), items, F.lit("]}"))
    )
    items_df = normalize(page_df, "e", ["id"])["E_ITEMS"]
    assert len(items_df.inputFiles()) > 20
    expected_key = row_key(document_key("id"), F.concat(F.lit("/items/"), "N"))
    totals_df = items_df.withColumn("id", F.lit(0)).agg(
        F.count_if(F.col("E_ITEMS_GID") == expected_key), F.sum("N")
    )
    assert collect_tuples(totals_df) == [(500_000, sum(range(500_000)))]
