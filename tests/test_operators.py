"""Unit tests for the core operators, using small datasets with hot keys, ties and cycles."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata, create_local_frame
from tablewright.functions.names import unique_names
from tablewright.operators import forecast
from tablewright.operators.chains import follow_chains, with_is_last
from tablewright.operators.documents import parse_documents
from tablewright.operators.gaps import missing_pages
from tablewright.operators.naming import resolve_names
from tablewright.operators.ordering import with_exclusive_running_total
from tablewright.operators.renames import match_renames
from tablewright.operators.timestamps import (
    convert_timestamp_columns,
    convert_root_timestamps,
    detect_timestamp_columns,
)
from tablewright.operators.typed import booleans_to_text, flatten_structs
from tablewright.operators.union import union_batches
from tablewright.operators.walk import walk
from tests.awkward_rows import DOCUMENT_SHAPES, START, TIMES
from tests.brute_force import json_rules
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    create_table_df,
    collect_tuples,
)


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_walk_finds_all_values_at_any_compiled_depth(spark, levels):
    documents_df = parse_documents(
        create_local_frame(
            spark, enumerate(map(json.dumps, DOCUMENT_SHAPES)), "n int, body string"
        )
    ).drop("body")
    nodes_df = walk(documents_df, levels=levels)
    expected = [
        (
            n,
            json_rules.format_json_pointer(steps),
            json_rules.format_json_path(steps),
            json_rules.kind(value),
            *json_rules.split_by_type(value),
        )
        for n, document in enumerate(DOCUMENT_SHAPES)
        for steps, value in json_rules.walk_json(document)
    ]
    assert_same_rows(
        collect_tuples(
            nodes_df.select(
                "n",
                "pointer",
                "path",
                "kind",
                "text_value",
                "number_value",
                "bool_value",
            )
        ),
        expected,
    )
    assert "Exchange" not in get_physical_plan(nodes_df)


def test_running_total_spans_range_partitions_of_hot_key(spark):
    amounts = {"hot": [number % 7 for number in range(3000)], "cold": [5, 0, 2]}
    rows = [
        (key, pos, amount)
        for key, values in amounts.items()
        for pos, amount in enumerate(values)
    ]
    df = create_local_frame(spark, rows, "key string, at int, amount int").repartition(
        5
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = collect_tuples(
            with_exclusive_running_total(
                df, ["key"], ["at"], F.col("amount"), "before"
            ).drop("amount")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        totals,
        [
            (key, pos, total)
            for key, values in amounts.items()
            for pos, total in enumerate(accumulate([0, *values[:-1]]))
        ],
    )


def test_follow_chains_stops_at_last_node_or_before_cycle_repeats(spark):
    rng = random.Random(5)
    links = {node: node + 1 for node in range(300)} | {
        node: rng.randrange(1000, 1060) for node in range(1000, 1055)
    }
    start_nodes = [0, 285, 297, 300, 999, *range(1000, 1060)]
    expected = []
    for start in start_nodes:
        chain = [start]
        while links.get(chain[-1]) not in (None, *chain):
            chain.append(links[chain[-1]])
        expected += [
            ("k", start, step, node, node == chain[-1])
            for step, node in enumerate(chain)
        ]

    edges_df = create_local_frame(
        spark,
        [("other", 300, 0), *[("k", *link) for link in links.items()]],
        "key string, node int, next int",
    )
    visits_df = follow_chains(
        create_local_frame(
            spark, [("k", start) for start in start_nodes], "key string, start int"
        ),
        edges_df,
        ["key"],
    )
    assert_same_rows(collect_tuples(with_is_last(visits_df, ["key"])), expected)


def test_distributed_name_resolution_matches_sequential(spark):
    rng = random.Random(11)
    candidates = ["A", "A", "A", "A_2", "A_3", "A_5", "A_2_2", "B"]
    tables = {table: rng.choices(candidates, k=12) for table in range(30)}
    rows = [
        (table, f"/{pos:02}", base)
        for table, base_names in tables.items()
        for pos, base in enumerate(base_names)
    ]
    fields_df = create_local_frame(
        spark, rows, "t int, pointer string, base_name string"
    )
    reserved_df = create_local_frame(
        spark, [(table, "A_3") for table in tables], "t int, base_name string"
    )
    names = [
        name
        for base_names in tables.values()
        for name in unique_names(base_names, ["A_3"])
    ]
    assert_same_rows(
        collect_tuples(resolve_names(fields_df, reserved_df, ["t"])),
        [(*row, name) for row, name in zip(rows, names, strict=True)],
    )


def test_finds_page_gaps_within_and_between_blocks(spark):
    pages_df = create_local_frame(
        spark,
        [("s", page) for page in (-3, 1, 1, 3, 4, 7, 8, 21)] + [("whole", 0)],
        "scan string, page_no int",
    )
    expected = [("s", 0, 0, 1), ("s", 2, 2, 1), ("s", 5, 6, 2), ("s", 9, 20, 12)]
    assert_same_rows(
        collect_tuples(missing_pages(pages_df, ["scan"], pages_per_block=4)), expected
    )


def test_unions_batches_by_name_and_widens_types(spark):
    batches = [
        spark.sql(
            "SELECT 1 AS n, 7 AS ref, 2 AS amount, array(1) AS list, named_struct('a', 1) AS `odd.name`"
        ),
        spark.sql(
            "SELECT 'x' AS `odd.name`, 2.5D AS amount, '007' AS ref, 2L AS n, array(0.5D) AS list, true AS new"
        ),
    ]
    expected = [
        (1, "7", 2.0, [1.0], '{"a":1}', None),
        (2, "007", 2.5, [0.5], "x", True),
    ]
    assert_same_rows(
        collect_tuples(union_batches([*batches, batches[0]])), [*expected, expected[0]]
    )
    assert sorted(union_batches(batches).dtypes) == sorted(
        union_batches(batches[::-1]).dtypes
    )


def test_flattens_structs_and_casts_only_booleans_to_string(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b', true, 'c', named_struct('d', array(1))) AS a, 0 AS `a.b`, CAST(NULL AS boolean) AS e"
    )
    flat_df = booleans_to_text(flatten_structs(nested_df))
    assert (flat_df.columns, collect_tuples(flat_df)) == (
        ["A_B_2", "A_C_D", "A_B", "E"],
        [("true", [1], 0, None)],
    )
    assert flatten_structs(nested_df, max_depth=2).columns[1] == "A_C"


def test_timestamp_detection_with_sampling_and_strict_conversion(spark):
    rows = [
        (pos, text, TIMES[0] if pos == 9 else "junk", "2024")
        for pos, text in enumerate(TIMES)
    ]
    df = create_local_frame(
        spark, rows, "at int, early string, late string, year string"
    )
    assert detect_timestamp_columns(df) == ["early", "late"]
    assert detect_timestamp_columns(df, sample_rows=9, order=["at"]) == ["early"]
    assert_same_rows(
        collect_tuples(convert_timestamp_columns(df, ["early"]).select("early")),
        [(json_rules.parse_timestamp(text),) for text in TIMES],
    )
    with pytest.raises(
        PySparkException, match="late holds a value that is no zoned time"
    ):
        convert_timestamp_columns(df, ["late"], strict=True).collect()


def test_strict_root_timestamp_conversion_raises_on_invalid_value(spark):
    rows = [
        {
            "doc_id": doc_id,
            "endpoint_id": 1,
            "run_id": 1,
            "body": json.dumps({"seen": value}),
        }
        for doc_id, value in enumerate([TIMES[0], None, 5])
    ]
    documents_df = parse_documents(create_table_df(spark, "raw_documents", rows))
    specs_df = create_table_df(spark, "endpoint_specs", [])
    assert (
        len(
            convert_root_timestamps(
                documents_df.filter("doc_id < 2"), specs_df, strict=True
            ).collect()
        )
        == 1
    )
    with pytest.raises(
        PySparkException, match="seen holds a value that is no zoned time"
    ):
        convert_root_timestamps(documents_df, specs_df, strict=True).collect()


def test_matches_renames_by_value_or_name_without_false_positives(spark):
    def make_old_document(number):
        return {
            "id": number,
            "tel": f"+{number}",
            "zip": number * 3,
            "lastSeen": f"old {number}",
            "gone": f"g{number}",
        }

    def make_new_document(number):
        return {
            "id": number,
            "contact": {"phone": f"+{number}"},
            "postcode": str(number * 3),
            "last_seen": "new",
            "gone2": "n",
        }

    runs = [
        {
            "run_id": run_id,
            "endpoint_id": 1,
            "started_at": START + timedelta(run_id),
            "status": "completed",
        }
        for run_id in (1, 2)
    ]
    raw_rows = [
        {
            "doc_id": run_id * 100 + number,
            "endpoint_id": 1,
            "run_id": run_id,
            "account_id": 1,
            "body": json.dumps(make_document(number)),
        }
        for run_id, make_document in ((1, make_old_document), (2, make_new_document))
        for number in range(30)
    ]
    matches_df = match_renames(
        create_table_df(spark, "sync_runs", runs),
        create_table_df(spark, "raw_documents", raw_rows),
    )
    expected = [
        (2, "tel", "contact.phone"),
        (2, "zip", "postcode"),
        (2, "lastSeen", "last_seen"),
    ]
    assert_same_rows(
        collect_tuples(matches_df.select("run_id", "old_path", "new_path")), expected
    )


def test_row_count_model_ignores_outliers_and_loads_after_cutoff(spark):
    row_counts = {
        day: 10 if day in (3, 18) else 1000 + 50 * day for day in range(20)
    } | {25: 2250, 26: 7}
    rows = [
        (1, "T", count, START + timedelta(day)) for day, count in row_counts.items()
    ] + [(1, "FLAT", 8, START)] * 5
    loads_df = create_local_frame(
        spark,
        rows,
        "endpoint_id bigint, table_name string, records bigint, logged_at timestamp",
    )
    model = forecast.fit_row_count_model(loads_df, datetime(2024, 3, 21, tzinfo=UTC))
    scored_df = forecast.with_forecast(
        loads_df.filter("records IN (7, 8, 2250)").distinct(), model
    )
    assert_same_rows(
        collect_tuples(scored_df.select("records", "expected_records", "unusual")),
        [(2250, 2250.0, False), (7, 2300.0, True), (8, 8.0, False)],
    )


def test_collect_metadata_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_metadata(spark.range(4), "things", limit=3)
