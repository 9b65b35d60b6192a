"""Check that queries over plain and typed columns return the same rows as their reference SQL in DuckDB."""

import duckdb
import pytest

from tablewright.queries import (
    business,
    fetching,
    files,
    flattening,
    loading,
    normalizing,
    operations,
    records,
    streams,
)
from tablewright.queries.sql import read_sql
from tablewright.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, collect_tuples

QUERIES_WITH_SQL_REFERENCE = {
    "scan_verdicts": fetching.validate_scan_requests,
    "final_tries": fetching.fetch_with_retry,
    "bundle_inventory": files.bundle_inventory,
    "landed_folders": loading.land_raw_documents,
    "missing_pages": records.find_missing_pages,
    "job_outcomes": operations.summarize_job_outcomes,
    "silent_failures": operations.find_silent_load_failures,
    "failure_streaks": operations.find_failure_streaks,
    "table_freshness": operations.table_freshness,
    "response_cost": operations.fit_response_time,
    "department_payroll": business.payroll_by_department,
    "pay_earnings": flattening.unnest_pay_earnings,
    "pay_column_counts": normalizing.normalize_typed_batches,
    "pay_batch_totals": streams.stream_split_pay_batches,
    "response_health": streams.stream_response_health,
    "load_volume": streams.stream_load_volume,
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


def run_query(spark, data_dir, name):
    result_df = QUERIES_WITH_SQL_REFERENCE[name](spark, data_dir)
    return result_df.columns, collect_tuples(result_df)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_REFERENCE)
def test_query_matches_sql(results, database, name):
    columns, rows = results[name].result()
    expected = database.execute(read_sql(name))
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
