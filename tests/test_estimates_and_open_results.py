"""Tests for the error bounds and invariants of queries with approximate or non-unique results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil
from statistics import mean

import pytest

from tablewright.queries import (
    business,
    fetching,
    flattening,
    loading,
    normalizing,
    operations,
    schemas,
)
from tests.brute_force import apis, documents
from tests.brute_force.json_rules import group_by_key
from tests.helpers import assert_same_rows, load_tables, records, collect_tuples


def assert_quantiles(values, estimates, quantiles):
    values = sorted(values)
    rank_tolerance = 0.005 * len(values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        first_rank = bisect_left(values, estimate) + 1
        last_rank = bisect_right(values, estimate)
        assert first_rank <= last_rank
        assert (
            first_rank - rank_tolerance
            <= quantile * len(values)
            <= last_rank + rank_tolerance
        )


def collect_values_by_path(data_dir, value_type):
    by_path = documents.group_values_by_path(
        documents.documents(load_tables(data_dir)), documents.endpoint_name_key
    )
    return {
        key: matches
        for key, values in by_path.items()
        if (matches := [v for v in values if isinstance(v, value_type)])
    }


def test_approx_field_cardinality_is_within_five_percent(spark, data_dir):
    strings_by_path = collect_values_by_path(data_dir, str)
    rows = collect_tuples(schemas.approx_field_cardinality(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in strings_by_path.items()],
    )
    for name, path, _, estimate in rows:
        distinct_count = len(set(strings_by_path[name, path]))
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_array_size_quantiles(spark, data_dir):
    sizes = {
        key: list(map(len, arrays))
        for key, arrays in collect_values_by_path(data_dir, list).items()
    }
    rows = collect_tuples(schemas.approx_array_size_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in rows],
        [
            (*key, len(values), sum(values), max(values))
            for key, values in sizes.items()
        ],
    )
    for row in rows:
        assert_quantiles(sizes[row[:2]], row[5:], (0.5, 0.9, 0.99))


def test_response_time_quantiles(spark, data_dir):
    responses = [
        row
        for row in load_tables(data_dir).api_responses
        if None not in (row.status, row.elapsed_ms)
    ]
    latencies = group_by_key(
        ((row.endpoint_id, row.fetched_at.date()), row.elapsed_ms) for row in responses
    )
    rows = collect_tuples(operations.approx_response_time_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(values), max(values)) for key, values in latencies.items()],
    )
    for row in rows:
        assert_quantiles(latencies[row[:2]], row[4:], (0.5, 0.95, 0.99))


def test_forecast_beats_mean_baseline_on_held_out_loads(spark, samples):
    data_dir = str(samples / "sf0.01")
    loads = {
        row.log_id: row
        for row in load_tables(data_dir).endpoint_logs
        if row.kind == "written"
    }.values()
    loads = [row for row in loads if None not in (row.table_name, row.records)]
    history = group_by_key(
        ((row.endpoint_id, row.table_name), row.records)
        for row in loads
        if row.logged_at < operations.FORECAST_START
    )
    held_out = [
        row
        for row in loads
        if row.logged_at >= operations.FORECAST_START
        and len(history[row.endpoint_id, row.table_name]) >= 5
    ]

    rows = collect_tuples(operations.forecast_table_rows(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (row.log_id, row.endpoint_id, row.table_name, row.records)
            for row in held_out
        ],
    )
    assert all(
        forecast >= 0 and is_anomaly != (forecast / 2 <= actual <= forecast * 2)
        for *_, actual, forecast, is_anomaly in rows
    )
    baseline_error = sum(
        abs(row.records - mean(history[row.endpoint_id, row.table_name]))
        for row in held_out
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast, _ in rows)
        < baseline_error / 2
    )


def test_request_batching_preserves_keys_and_counts(spark, data_dir):
    lookups = [
        (spec, key, count)
        for spec, key, count, _ in apis.keyed_lookups(load_tables(data_dir))
    ]
    expected = [
        (spec.endpoint_id, key, apis.merge_pairs(spec.payload)["PayloadKey"], count)
        for spec, key, count in lookups
    ]
    key_counts = group_by_key((endpoint, count) for endpoint, _, _, count in expected)
    rows = collect_tuples(fetching.batch_key_requests(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        1 <= max_size <= 100 and num_batches == ceil(sum(key_counts[endpoint]) / 100)
        for endpoint, *_, max_size, num_batches in rows
    )


def test_chunked_files_contain_each_document_exactly_once(spark, data_dir):
    tables = load_tables(data_dir)
    doc_counts = Counter(row.endpoint_id for row, _ in documents.documents(tables))
    chunked_specs = [
        spec
        for spec in tables.endpoint_specs
        if (spec.record_limit or 0) > 0 and doc_counts[spec.endpoint_id]
    ]
    rows = collect_tuples(loading.write_chunked_files(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (spec.endpoint_id, spec.record_limit, *[doc_counts[spec.endpoint_id]] * 2)
            for spec in chunked_specs
        ],
    )
    assert all(
        max_size <= limit and num_files * max_size >= num_docs
        for _, limit, num_docs, _, num_files, max_size in rows
    )


def test_row_keys_are_unique_and_reference_parent_rows(spark, data_dir):
    rows = records(flattening.assign_row_keys(spark, data_dir))
    keys = {(row["doc_id"], row["pointer"]): row["gid"] for row in rows}
    assert len(set(keys.values()) - {None}) == len(rows)
    assert all(
        row["parent_gid"] == keys.get((row["doc_id"], row["parent_pointer"]))
        for row in rows
    )
    for invoice in records(flattening.unnest_invoices(spark, data_dir)):
        assert (
            keys.get(
                (invoice["doc_id"], f"/invoices/{invoice['invoice_pos']}"),
                invoice["gid"],
            )
            == invoice["gid"]
        )


def test_typed_cells_account_for_every_value(spark, data_dir):
    expected = Counter()
    for table, _, value_count in documents.normalize_documents(load_tables(data_dir)):
        expected[table] += value_count
    cells = records(normalizing.normalize_to_typed_tables(spark, data_dir))
    assert Counter(cell["table_name"] for cell in cells) == expected
    assert len({(cell["gid"], cell["column_name"]) for cell in cells}) == len(cells)
    assert all(
        sum(
            value is not None for name, value in cell.items() if name.endswith("_value")
        )
        == 1
        for cell in cells
    )


def test_schema_driven_flattening_matches_explicit_pay_statement_unnesting(
    spark, data_dir
):
    flattened_df = flattening.flatten_pay_statements(spark, data_dir).drop(
        "GID", "PARENT_GID"
    )
    assert flattened_df.columns == [
        "STATEMENT_NO",
        "PAID",
        "METHOD",
        "NET_CENTS",
        "NET_CURRENCY",
        "NET_BANK_CODE",
        "NET_SHARES",
    ]
    assert_same_rows(
        collect_tuples(flattened_df),
        [row[4:] for row in documents.unnest_pay_statements(load_tables(data_dir))],
    )


@pytest.mark.parametrize(
    "query",
    [
        flattening.unnest_pay_statements,
        flattening.unnest_pay_earnings,
        flattening.flatten_pay_statements,
        business.payroll_by_department,
    ],
)
def test_pay_queries_prune_unused_nested_fields(spark, data_dir, capsys, query):
    query(spark, data_dir).explain("formatted")
    [read_schema] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "ReadSchema" in line and "statements" in line
    ]
    assert "deductions" not in read_schema and "paging" not in read_schema


def test_detects_renamed_field_without_false_positives(spark, samples):
    matches_df = schemas.match_renamed_fields(spark, str(samples / "sf0.01"))
    assert set(collect_tuples(matches_df.select("old_path", "new_path"))) == {
        ("mail", "email")
    }
