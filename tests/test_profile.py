"""Tests for document profiling, which determines the table schemas for each load."""

import json

from pyspark.sql import functions as F

from tablewright import Policy
from tablewright.frames import create_local_frame
from tablewright.functions.variants import ends_in_object
from tablewright.operators import layout
from tablewright.operators.walk import COMPILED_LEVELS
from tablewright.workspace import cut_lineage
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples


def create_sources_df(spark, documents):
    bodies_df = create_local_frame(
        spark, enumerate(map(json.dumps, documents)), "source_id bigint, body string"
    ).repartition(1)
    return bodies_df.selectExpr(
        "source_id", "'e' AS source_name", "parse_json(body) AS doc"
    )


def test_profiles_shallow_documents_in_single_compiled_walk(spark, monkeypatch):
    plans = []

    def cut_lineage_spy(counts_df):
        plans.append(get_physical_plan(counts_df))
        return cut_lineage(counts_df)

    monkeypatch.setattr(layout, "cut_lineage", cut_lineage_spy)
    profile_df = layout.profile_documents(
        create_sources_df(spark, [{"kids": [{"n": 1}, {"n": 2}]}]), Policy.DEFAULT
    )
    assert collect_tuples(
        profile_df.filter("is_cell").select("table_name", "pointer", "count")
    ) == [("E_KIDS", "/n", 2)]
    assert ["lambdafunction" in plan for plan in plans] == [False]


def test_counts_values_once_within_and_beyond_compiled_depth(spark):
    def make_nested_document(depth):
        return (
            {"n": depth}
            if depth == 1
            else {"a": make_nested_document(depth - 1), "n": depth}
        )

    depths = [
        1,
        COMPILED_LEVELS,
        COMPILED_LEVELS + 1,
        COMPILED_LEVELS + 2,
        3 * COMPILED_LEVELS,
    ]
    profile_df = layout.profile_documents(
        create_sources_df(spark, map(make_nested_document, depths)), Policy.LOSSLESS
    )
    expected = [
        (source_id, "/a" * level + "/n", 1)
        for source_id, depth in enumerate(depths)
        for level in range(depth)
    ]
    assert_same_rows(
        collect_tuples(
            profile_df.filter("is_cell").select("source_id", "route", "count")
        ),
        expected,
    )


def test_ends_in_object_checks_last_non_array_element(spark):
    true_cases = [[{}], [1, {}], [{}, [], [1]]]
    false_cases = [[], [[]], [{}, None], [{}, 1, []], [[{}]], {}, 1]
    result_df = create_sources_df(spark, true_cases + false_cases).select(
        "source_id", ends_in_object(F.col("doc"))
    )
    assert_same_rows(
        collect_tuples(result_df),
        enumerate([True] * len(true_cases) + [False] * len(false_cases)),
    )
