"""Tests for lossless, value-based type widening when unioning batches."""

from datetime import UTC, datetime
from decimal import Decimal

from tablewright.operators.union import ColumnStats, observe_stats, union_batches
from tests.helpers import assert_same_rows, collect_tuples

SAMPLE_TIMESTAMP = datetime(2024, 2, 29, 8, tzinfo=UTC)
INT_BEYOND_DOUBLE_PRECISION = 2**53 + 1
COLUMNS = {
    "fits": ((f"{2**60}L", "0.5D", "3"), [2.0**60, 0.5, 3.0]),
    "precise": (
        (f"{INT_BEYOND_DOUBLE_PRECISION}L", "12345678.5D", "1e22D"),
        [str(INT_BEYOND_DOUBLE_PRECISION), "12345678.5", "1.0E22"],
    ),
    "money": (
        (f"{INT_BEYOND_DOUBLE_PRECISION}L", "0.25", "NULL"),
        [Decimal(INT_BEYOND_DOUBLE_PRECISION), Decimal("0.25"), None],
    ),
    "silent": (("7L", "string(NULL)", "CAST(NULL AS array<int>)"), [7, None, None]),
    "lists": (
        (f"array({INT_BEYOND_DOUBLE_PRECISION}L)", "array(0.5D)", "NULL"),
        [f"[{INT_BEYOND_DOUBLE_PRECISION}]", "[0.5]", None],
    ),
    "at": (
        ("timestamp'2024-02-29T08:00:00Z'", "'2024-02-29T10:00:00+02:00'", "5"),
        [SAMPLE_TIMESTAMP, SAMPLE_TIMESTAMP, None],
    ),
}


def test_union_preserves_numeric_precision_and_time_zones_in_any_batch_order(spark):
    select_lists = [
        ", ".join(
            f"{exprs[batch_index]} AS {name}" for name, (exprs, _) in COLUMNS.items()
        )
        for batch_index in range(3)
    ]
    batches = [spark.sql(f"SELECT {columns}") for columns in select_lists]
    expected = list(zip(*(values for _, values in COLUMNS.values()), [None, None, "5"]))
    for ordered_batches in (batches, batches[::-1], [*batches[1:], batches[0]]):
        assert_same_rows(
            collect_tuples(
                union_batches(ordered_batches).select(*COLUMNS, "at_UNPARSED")
            ),
            expected,
        )


def test_column_stats_are_collected_during_batch_write(spark):
    columns = (
        f"nullif(id, 0) + {2**53} AS n",
        "if(id = 0, '2024-02-29T08:00:00Z', 'x') AS `a.b`",
    )
    df = spark.range(3).selectExpr(*columns)
    observed_df, get_stats = observe_stats(df)
    observed_df.write.format("noop").mode("overwrite").save()
    assert get_stats() == {
        "n": ColumnStats(values=2, inexact=1, times=0),
        "a.b": ColumnStats(values=3, inexact=0, times=1),
    }
