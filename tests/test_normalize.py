"""Tests for normalizing documents into tables: names, columns, types, values and keys."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import Policy, normalize, normalize_typed
from tablewright.frames import create_local_frame, run_concurrently, union_all
from tablewright.functions.keys import document_key
from tablewright.operators.documents import parse_documents
from tablewright.operators.typed_cells import extract_document_cells, unpivot_table
from tests.awkward_rows import DOCUMENT_SHAPES
from tests.brute_force import json_rules
from tests.helpers import assert_same_rows, get_physical_plan, records, collect_tuples

ACCOUNT = {
    "id": 1,
    "created": "2024-02-29T10:00:00Z",
    "active": True,
    "addr": {
        "city": "Oslo",
        "geo": {"lat": 59.9, "src": {"k": 1}},
        "codes": ["a", "b"],
        "owners": [{"n": "x"}],
    },
    "tags": ["t1", None],
    "grid": [[1, 2]],
    "orders": [
        {
            "no": 10,
            "notes": ["n"],
            "lines": [
                {
                    "sku": "s",
                    "price": {"amt": 2.5, "fx": {"ccy": "EUR"}, "hist": [1, 2]},
                    "taxes": [{"pct": 25, "rule": {"code": "V"}, "refs": [7]}],
                }
            ],
            "body": {
                "status": "ok",
                "paging": {"count": 1},
                "statements": [
                    {
                        "net": {"amt": 9},
                        "earnings": [{"kind": "base"}, {"kind": "bonus"}],
                    }
                ],
            },
        },
        {"no": 11, "lines": []},
    ],
}
# Table name -> (primary key prefix if it differs from the table name, parent table, expected values by column).
ACCOUNT_TABLES = {
    "ACCT_TAGS": ("TAGS", "ACCT", {"TAGS": ["t1", None]}),
    "ACCT_ORDERS": (None, "ACCT", {"BODY_STATUS": ["ok", None], "NO": [10, 11]}),
    "ACCT_ORDERS_LINES": (
        None,
        "ACCT_ORDERS",
        {
            "PRICE_AMT": [2.5],
            "PRICE_FX_CCY": ["EUR"],
            "PRICE_HIST": [[1, 2]],
            "SKU": ["s"],
        },
    ),
    "ACCT_ORDERS_LINES_TAXES": (
        None,
        "ACCT_ORDERS_LINES",
        {"PCT": [25], "REFS": [[7]], "RULE_CODE": ["V"]},
    ),
    "ACCT_ORDERS_BODY_STATEMENTS": (None, "ACCT_ORDERS", {"NET_AMT": [9]}),
    "ACCT_ORDERS_BODY_STATEMENTS_EARNINGS": (
        None,
        "ACCT_ORDERS_BODY_STATEMENTS",
        {"KIND": ["base", "bonus"]},
    ),
}

JSON_VALUES = st.recursive(
    st.none() | st.integers(0, 99),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from("ab"), inner, min_size=1),
    max_leaves=20,
)


def create_bodies_df(spark, documents):
    return create_local_frame(
        spark, enumerate(map(json.dumps, documents)), "n bigint, body string"
    )


def split(spark, documents, name="e", **options):
    return normalize(create_bodies_df(spark, documents), name, ["n"], **options)


def to_source_df(bodies_df):
    source_columns = {
        "source_id": F.lit(0),
        "source_name": F.lit("e"),
        "root_gid": document_key("n"),
    }
    return parse_documents(bodies_df).withColumns(source_columns)


def collect_tables(spark, tables):
    return dict(
        zip(tables, run_concurrently(spark, records, tables.values()), strict=True)
    )


def drop_metadata_columns(row):
    return {
        name: value
        for name, value in row.items()
        if "_GID" not in name and name not in ("TABLEPREFIX", "JSON_POINTER")
    }


@pytest.mark.parametrize("typed", [False, True])
def test_normalizes_all_array_shapes(spark, typed):
    if typed:
        typed_df = create_bodies_df(spark, [ACCOUNT]).select(
            F.inline(
                F.array(F.from_json("body", F.schema_of_json(json.dumps(ACCOUNT))))
            )
        )
        tables, created = normalize_typed(typed_df, "acct", ["id"]), ACCOUNT["created"]
    else:
        tables, created = split(spark, [ACCOUNT], "acct"), datetime(
            2024, 2, 29, 10, tzinfo=UTC
        )
    rows = collect_tables(spark, tables)

    assert set(tables) == {"ACCT", *ACCOUNT_TABLES}
    root = {
        "TABLEPREFIX": "acct",
        "ACTIVE": True,
        "ADDR_CITY": "Oslo",
        "CREATED": created,
        "GEO_LAT": 59.9,
        "ID": 1,
    }
    assert [list(row.items())[1:] for row in rows["ACCT"]] == [list(root.items())]
    for name, (key_prefix, parent, data) in ACCOUNT_TABLES.items():
        assert tables[name].columns == [
            f"{key_prefix or name}_GID",
            f"{parent}_GID",
            *data,
        ]
        assert_same_rows(
            [drop_metadata_columns(row).values() for row in rows[name]],
            zip(*data.values(), strict=True),
        )
        assert {row[f"{parent}_GID"] for row in rows[name]} <= {
            row[f"{parent}_GID"] for row in rows[parent]
        }
        assert not any(
            node in get_physical_plan(tables[name])
            for node in ("Exchange", "Python", "Arrow")
        )


def test_lossless_policy_preserves_data_dropped_by_default_policy(spark):
    rows = collect_tables(
        spark, split(spark, [ACCOUNT], "acct", policy=Policy.LOSSLESS)
    )
    extra_tables = {
        "ACCT_ADDR_CODES",
        "ACCT_ADDR_OWNERS",
        "ACCT_GRID",
        "ACCT_GRID_ITEM",
        "ACCT_ORDERS_NOTES",
    }
    assert set(rows) == {
        "ACCT",
        *ACCOUNT_TABLES,
        *extra_tables,
        "ACCT_ORDERS_LINES_PRICE_HIST",
        "ACCT_ORDERS_LINES_TAXES_REFS",
    }
    assert (
        rows["ACCT"][0].items()
        >= {
            "ADDR_GEO_LAT": 59.9,
            "ADDR_GEO_SRC_K": 1,
            "CREATED": ACCOUNT["created"],
        }.items()
    )
    assert sorted(
        (row["JSON_POINTER"], row["GRID"]) for row in rows["ACCT_GRID_ITEM"]
    ) == [
        ("/grid/0/0", 1),
        ("/grid/0/1", 2),
    ]


def test_lossless_policy_preserves_numeric_precision(spark):
    bodies = [
        '{"a":9007199254740993,"b":0.12345678901234567891,"c":0.30000000000000004}',
        '{"a":0.5,"b":1,"c":1e300}',
    ]
    df = normalize(
        create_local_frame(spark, enumerate(bodies), "n int, body string"),
        "e",
        ["n"],
        policy=Policy.LOSSLESS,
    )["E"]
    expected = [
        ("9007199254740993", "0.12345678901234567891", 0.30000000000000004),
        ("0.5", "1", 1e300),
    ]
    assert_same_rows(collect_tuples(df.select("A", "B", "C")), expected)


def test_names_are_sanitized_without_collisions(spark):
    document = {
        "a.b": 1,
        "e.f/g": 2,
        "ID": 3,
        "id": 4,
        "home": {"geo": {"lat": 5}},
        "work": {"geo": {"lat": 6}},
    }
    [(name, df)] = split(
        spark, [document | {"v1_pay_runs_GID": 7, "TablePrefix": 8}], "v1/pay.runs"
    ).items()
    [row] = records(df)
    assert name == "V1_PAY_RUNS" and len(row.pop("V1_PAY_RUNS_GID")) == 32
    expected_columns = [
        "A_B",
        "E_F_G",
        "ID",
        "ID_2",
        "GEO_LAT",
        "GEO_LAT_2",
        "V1_PAY_RUNS_GID_2",
        "TABLEPREFIX_2",
    ]
    assert row == {
        "TABLEPREFIX": "v1_pay.runs",
        **{name: value for value, name in enumerate(expected_columns, 1)},
    }


def test_mixed_type_field_produces_columns_and_child_table(spark):
    documents = [
        {"v": "s"},
        {"v": {"a": 2}},
        {"v": [3]},
        {"v": [4, {"a": 5}]},
        {"v": [{"a": 6}, 7]},
        {"v": []},
    ]
    tables = split(spark, documents)
    assert_same_rows(
        collect_tuples(tables["E"].select("V", "V_A")),
        [("s", None), (None, 2), *[(None, None)] * 4],
    )
    child_df = tables["E_V"].select(
        "V", "A", F.col("V_GID").isNotNull(), F.col("E_V_GID").isNotNull()
    )
    assert_same_rows(
        collect_tuples(child_df),
        [(3, None, True, False), (7, None, True, False), (None, 5, False, True)],
    )


def test_widens_types_and_preserves_unparseable_timestamps(spark):
    document = {
        "n": 1,
        "f": 3.0,
        "t": 1,
        "flag": True,
        "at": "2024-01-01T02:00:00+02:00",
        "never": None,
        "list": None,
    }
    df = split(
        spark, [document, {"n": None, "f": 2, "t": "007", "at": "soon", "list": []}]
    )["E"].drop("E_GID", "TABLEPREFIX")
    expected_types = {
        "AT": "timestamp",
        "AT_UNPARSED": "string",
        "F": "double",
        "FLAG": "boolean",
        "N": "bigint",
        "NEVER": "string",
        "T": "string",
    }
    assert df.dtypes == list(expected_types.items())
    expected = [
        (datetime(2024, 1, 1, tzinfo=UTC), None, 3.0, True, 1, None, "1"),
        (None, "soon", 2.0, None, None, None, "007"),
    ]
    assert_same_rows(collect_tuples(df), expected)


def test_keys_are_unique_for_identical_documents_and_stable_across_partitioning(spark):
    bodies_df = create_bodies_df(spark, [{"a": [{}, {}]}] * 45)
    keys = [
        sorted(collect_tuples(normalize(df, "e", ["n"])["E_A"]))
        for df in (bodies_df, bodies_df.repartition(7))
    ]
    assert keys[0] == keys[1]
    assert (
        len({gid for gid, _ in keys[0]}),
        len({parent_gid for _, parent_gid in keys[0]}),
    ) == (90, 45)


@pytest.mark.parametrize("policy", [Policy.DEFAULT, Policy.LOSSLESS])
def test_wide_table_has_typed_column_per_field(spark, policy):
    documents = [
        {"ids": {f"k{number}": number for number in range(row, 2000, 10)}}
        for row in range(10)
    ]
    expected = [(f"IDS_K{number}", "bigint", number) for number in range(2000)]
    cells_df = unpivot_table(split(spark, documents, policy=policy)["E"])
    assert_same_rows(
        collect_tuples(cells_df.select("column_name", "data_type", "integer_value")),
        expected,
    )
    if policy is Policy.DEFAULT:
        cells_df = extract_document_cells(
            to_source_df(create_bodies_df(spark, documents))
        )
        assert_same_rows(
            collect_tuples(
                cells_df.select("column_name", "data_type", "integer_value")
            ),
            expected,
        )


def test_extracted_cells_match_unpivoted_tables(spark):
    documents = [
        ACCOUNT,
        {"id": 2.0, "ID": "x", "e_GID": 1, "active": 3.0, "tags": [{"tags": 1}]},
    ]
    unpivoted_df = union_all(
        [unpivot_table(df) for df in split(spark, documents).values()]
    )
    extracted_df = extract_document_cells(
        to_source_df(create_bodies_df(spark, documents))
    )
    assert_same_rows(
        collect_tuples(extracted_df.select(unpivoted_df.columns)),
        collect_tuples(unpivoted_df),
    )


def test_type_widening_preserves_values(spark):
    documents = [
        {"id": 2**53 + 1, "fits": 2**60, "text": 3.0},
        {"id": 0.5, "fits": 0.5, "text": "x"},
    ]
    expected = [("9007199254740993", 2.0**60, "3.0"), ("0.5", 0.5, "x")]
    assert_same_rows(
        collect_tuples(split(spark, documents)["E"].select("ID", "FITS", "TEXT")),
        expected,
    )


def test_tables_read_disjoint_input_files(spark):
    tables = split(
        spark,
        [
            {"items": [{"by_id": {f"k{number}": [{"n": number}]}}]}
            for number in range(40)
        ],
    )
    files = [file for df in tables.values() for file in df.inputFiles()]
    assert len(tables) == 42 and len(files) == len(set(files))


@pytest.mark.parametrize(
    "value",
    [
        "[" * 1200 + "]" * 1200,
        '"' + "x" * 20_000_001 + '"',
        "9" * 1200,
        '{"' + "n" * 60_000 + '":1}',
    ],
    ids=["deep", "string", "number", "name"],
)
def test_valid_json_exceeding_spark_limits_raises(spark, value):
    def normalize_body(body):
        return normalize(
            create_local_frame(spark, [(1, "{}"), (2, body)], "n int, body string"),
            "e",
            ["n"],
        )

    with pytest.raises(Exception, match="too large or too deeply nested"):
        normalize_body(f'{{"a":{value}}}')
    assert normalize_body(f'{{"a":{value}')["E"].count() == 1


def test_normalizes_long_mixed_arrays_and_all_null_arrays(spark):
    tables = split(
        spark, [{"long": [{"lost": 1}, *range(50_000), []], "nulls": [None, None]}]
    )
    assert collect_tuples(
        tables["E_LONG"].agg(F.count_distinct("LONG_GID"), F.max("LONG"))
    ) == [(50_000, 49_999)]
    assert collect_tuples(tables["E_NULLS"].select("NULLS")) == [(None,), (None,)]


def test_accepts_variant_and_empty_input(spark):
    variants_df = create_bodies_df(spark, [{"a": 1}, [1]]).withColumn(
        "body", F.parse_json("body")
    )
    assert collect_tuples(normalize(variants_df, "e", ["n"])["E"].select("A")) == [(1,)]
    assert split(spark, []) == {}


def assert_cells_match_reference(spark, documents):
    """Compare each row's values with the recursive reference implementation. Mixed-type columns hold JSON text."""

    def to_sorted_strings(cells):
        texts = [
            (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"), sort_keys=True)
            )
            for value in cells
        ]
        return sorted(text for text in texts if text != "null")

    tables = collect_tables(spark, split(spark, documents))
    reference_rows = [
        row for document in documents for row in json_rules.iter_table_rows(document)
    ]
    assert_same_rows(
        [
            (name, to_sorted_strings(drop_metadata_columns(row).values()))
            for name, rows in tables.items()
            for row in rows
        ],
        [
            (
                json_rules.normalize_name("e", *row.steps),
                to_sorted_strings(value for _, value in json_rules.iter_cells(row)),
            )
            for row in reference_rows
        ],
    )


def test_preserves_values_for_edge_case_shapes_and_names(spark):
    assert_cells_match_reference(spark, DOCUMENT_SHAPES[:3] + DOCUMENT_SHAPES[4:13])


@settings(
    max_examples=2,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(
    st.lists(
        st.dictionaries(st.sampled_from("ab"), JSON_VALUES, min_size=1),
        min_size=25,
        max_size=25,
    )
)
def test_preserves_values_for_random_documents(spark, documents):
    assert_cells_match_reference(spark, documents)

    tables = collect_tables(spark, split(spark, documents, policy=Policy.LOSSLESS))
    actual = [
        value
        for rows in tables.values()
        for row in rows
        for value in drop_metadata_columns(row).values()
        if value is not None
    ]
    assert sorted(actual) == sorted(
        value for _, value in json_rules.walk_json(documents) if isinstance(value, int)
    )
