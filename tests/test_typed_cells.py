"""Tests for unpivoting stored tables into typed cells."""

from tablewright.operators.typed_cells import unpivot_table
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples


def test_unpivot_avoids_higher_order_functions_and_preserves_types(spark):
    columns = (
        "id AS N",
        "nullif(id, 0) AS M",
        "if(id = 0, '', NULL) AS `IT'S`",
        "id = 1 AS FLAG",
    )
    cells_df = unpivot_table(spark.range(2).selectExpr(*columns))
    assert "lambdafunction" not in get_physical_plan(cells_df)
    expected = [
        ("N", "bigint", 0, None, None),
        ("N", "bigint", 1, None, None),
        ("M", "bigint", 1, None, None),
        ("IT'S", "string", None, "", None),
        ("FLAG", "boolean", None, None, False),
        ("FLAG", "boolean", None, None, True),
    ]
    actual_df = cells_df.select(
        "column_name", "data_type", "integer_value", "text_value", "bool_value"
    )
    assert_same_rows(collect_tuples(actual_df), expected)
    assert collect_tuples(unpivot_table(spark.range(2).select())) == []
