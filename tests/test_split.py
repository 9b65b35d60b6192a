"""Tests for extracting array elements as child rows."""

import json

from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.operators import split
from tablewright.operators.walk import walk_on
from tests.helpers import assert_same_rows, collect_tuples


def test_lossless_split_copies_only_child_row_values(spark, monkeypatch):
    copied_pointers = []

    def walk_on_spy(nodes_df, **options):
        copied_pointers.extend(collect_tuples(nodes_df.select("pointer")))
        return walk_on(nodes_df, **options)

    monkeypatch.setattr(split, "walk_on", walk_on_spy)
    body = json.dumps({"a": 1, "b": {"c": "x", "d": [None, [2], {"e": 3}, {}]}})
    documents_df = create_local_frame(spark, [(body,)], "body string").selectExpr(
        "'g' AS root_gid", "parse_json(body) AS doc"
    )
    child_df = split.extract_child_rows(documents_df, split.Policy.LOSSLESS).select(
        "pointer", F.to_json("element")
    )
    expected = {
        "/b/d/0": "null",
        "/b/d/1": "[2]",
        "/b/d/1/0": "2",
        "/b/d/2": '{"e":3}',
        "/b/d/3": "{}",
    }
    assert_same_rows(collect_tuples(child_df), expected.items())
    assert_same_rows(copied_pointers, [(pointer,) for pointer in expected])
