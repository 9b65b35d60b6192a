"""Unpivot tables with different schemas into one long-format table, to search or compare them together.

Each cell has its row's ``gid`` and ``parent_gid``, its ``column_name`` and ``data_type``, and its value in the
column that ``VALUE_COLUMNS`` maps that type to. Arrays are stored as JSON strings.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import LINEAGE_COLUMN, key_name, sql_string
from tablewright.functions.times import is_zoned_time, zoned_time
from tablewright.functions.variants import as_text_sql
from tablewright.operators.layout import (
    UNPARSED_SUFFIX,
    profile_documents,
    infer_table_fields,
)
from tablewright.operators.naming import resolve_names
from tablewright.operators.projection import ColumnRole
from tablewright.operators.split import (
    SECOND_LEVEL,
    Policy,
    row_key_columns,
    walk_with_policy,
)
from tablewright.operators.union import NESTED_TYPES
from tablewright.workspace import new_folder_path, materialize_parquet

VALUE_COLUMNS = {
    "timestamp": "time_value",
    "boolean": "bool_value",
    "bigint": "integer_value",
    "double": "number_value",
    "array": "array_value",
    "string": "text_value",
}

_TABLE_KEYS = ["source_id", "table_name"]
# Only arrays inside the objects of a second-level row can be cells, so shallower arrays are not serialized.
_TEXT_VALUE_SQL = f"""CASE WHEN {{kind}} = 'float' THEN {as_text_sql("{value}")}
    WHEN {{kind}} != 'object' AND ({{kind}} != 'array' OR length(shape) > {len(SECOND_LEVEL[0]) + 1})
    THEN try_cast({{value}} AS string) END"""


def extract_document_cells(documents: DataFrame) -> DataFrame:
    """Return the non-null cells produced by the default policy, with ``source_name`` and ``table_name``.

    No wide table is built: each value is joined to its field's name and type, so table width adds no cost. Values
    in a timestamp column that fail to parse are returned as strings under that column's ``_UNPARSED`` name.
    """
    profile = profile_documents(documents, Policy.DEFAULT)
    join_key = F.struct(
        "source_id", "source_name", "route", "kind", "objects_win"
    ).alias("place")
    columns = profile.filter("is_cell").join(
        _resolve_columns(profile), [*_TABLE_KEYS, "pointer"]
    )
    columns = columns.select(
        join_key, "table_name", "column_name", "data_type"
    ).distinct()
    columns = materialize_parquet(
        columns, new_folder_path(documents.sparkSession, "cells"), "columns"
    )

    keyed_documents = documents.select("source_id", "source_name", "root_gid", "doc")
    nodes = walk_with_policy(keyed_documents, Policy.DEFAULT, {"text": _TEXT_VALUE_SQL})
    text = F.col("text")
    data_type = F.col("data_type")
    column_name = F.col("column_name")
    cells = (
        nodes.filter(text.isNotNull())
        .select(join_key, "source_name", *row_key_columns(), "text")
        .join(columns, "place")
    )
    is_unparsed = (data_type == "timestamp") & ~is_zoned_time(text)
    cells = cells.withColumns(
        {
            "column_name": F.when(
                is_unparsed, F.concat(column_name, F.lit(UNPARSED_SUFFIX))
            ).otherwise(column_name),
            "data_type": F.when(is_unparsed, "string").otherwise(data_type),
        }
    )
    typed_values = {
        dtype: text.cast(_storage_type(dtype)) for dtype in VALUE_COLUMNS
    } | {"timestamp": zoned_time(text)}
    value_columns = [
        F.when(data_type == dtype, typed_values[dtype]).alias(column)
        for dtype, column in VALUE_COLUMNS.items()
    ]
    return cells.select(
        "source_name",
        "table_name",
        "gid",
        "parent_gid",
        "column_name",
        "data_type",
        *value_columns,
    )


def unpivot_table(table: DataFrame, label_column: str | None = None) -> DataFrame:
    """Return the non-null data cells of a published table, using the names, types and roles in its schema.

    The fields of the struct column named by ``label_column`` come first in each output row.
    """
    columns_by_role, exprs_by_type = defaultdict(list), defaultdict(dict)
    positional_names = [f"c{position}" for position in range(len(table.columns))]
    for column, field in zip(positional_names, table.schema, strict=True):
        role = "label" if field.name == label_column else field.metadata.get("role")
        columns_by_role[role].append(column)
        if role == ColumnRole.ARRAYS:
            exprs_by_type["array"][field.name] = (
                f"to_json({column})"
                if isinstance(field.dataType, NESTED_TYPES)
                else column
            )
        elif role is None:
            exprs_by_type[field.dataType.simpleString()][field.name] = column

    # Pack each row's values into one array per type and index into it per cell. Unlike a lambda, this supports codegen.
    exprs_by_type = exprs_by_type or {"string": {"": "string(NULL)"}}
    cell_specs = [
        (sql_string(name), f"'{dtype}'", str(i))
        for dtype, exprs in exprs_by_type.items()
        for i, name in enumerate(exprs)
    ]
    names, types, indices = (
        f"array({', '.join(parts)})" for parts in zip(*cell_specs, strict=True)
    )
    packed_df = table.toDF(*positional_names).selectExpr(
        *columns_by_role["label"],
        f"coalesce({', '.join([*columns_by_role[ColumnRole.KEY], 'string(NULL)'])}) AS gid",
        f"coalesce({', '.join([*columns_by_role[ColumnRole.PARENT_KEY], 'string(NULL)'])}) AS parent_gid",
        *[
            f"array({', '.join(exprs.values())}) AS _list{i}"
            for i, exprs in enumerate(exprs_by_type.values())
        ],
    )
    cells = packed_df.selectExpr(
        "*",
        f"inline(arrays_zip({names}, {types}, {indices})) AS (column_name, data_type, _at)",
    )
    value_exprs = {
        dtype: f"if(data_type = '{dtype}', get(_list{i}, _at), NULL)"
        for i, dtype in enumerate(exprs_by_type)
    }
    return cells.filter(
        " OR ".join(f"{expr} IS NOT NULL" for expr in value_exprs.values())
    ).selectExpr(
        *[f"{column}.*" for column in columns_by_role["label"]],
        "gid",
        "parent_gid",
        "column_name",
        "data_type",
        *[
            f"CAST({value_exprs.get(dtype, 'NULL')} AS {_storage_type(dtype)}) AS {name}"
            for dtype, name in VALUE_COLUMNS.items()
        ],
    )


def _resolve_columns(profile: DataFrame) -> DataFrame:
    """Resolve the ``column_name`` and ``data_type`` that each populated field would have in its table."""
    fields = infer_table_fields(profile, Policy.DEFAULT)
    key_names = F.array(
        "own_key", F.coalesce(key_name(F.col("parent_table")), F.lit(LINEAGE_COLUMN))
    )
    reserved_names = profile.filter("is_row").select(
        *_TABLE_KEYS, F.explode(key_names).alias("base_name")
    )
    populated_fields = fields.filter(F.col("value_count") > 0).select(
        *_TABLE_KEYS,
        "pointer",
        F.coalesce(F.nullif("base_name", F.lit("")), F.lit("_")).alias("base_name"),
        F.when(F.col("kinds") == F.lit(["array"]), "array")
        .otherwise(F.col("data_type"))
        .alias("data_type"),
    )
    return resolve_names(populated_fields, reserved_names, _TABLE_KEYS)


def _storage_type(data_type: str) -> str:
    return "string" if data_type == "array" else data_type
