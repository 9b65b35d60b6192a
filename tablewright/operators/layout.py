"""Infer every table's columns and their types from all the documents."""

from __future__ import annotations

import dataclasses
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata, is_in_ids
from tablewright.functions.names import (
    KEY_SUFFIX,
    LINEAGE_COLUMN,
    clean_name,
    from_pointer,
    full_column_name,
    root_column_name,
    sql_name,
    unique_names,
)
from tablewright.functions.times import is_zoned_time
from tablewright.functions.variants import CONTAINER_KINDS, NUMBER_KINDS
from tablewright.operators.fragments import FRAGMENT
from tablewright.operators.projection import ColumnLayout, RowSource, TableLayout
from tablewright.operators.split import (
    Policy,
    array_name,
    classify,
    walk_deep,
    walk_shallow,
)
from tablewright.operators.walk import COMPILED_LEVELS, ELEMENT_STEP
from tablewright.workspace import cut_lineage

POINTER_COLUMN = "JSON_POINTER"
UNPARSED_SUFFIX = "_UNPARSED"
ITEM_POSITION_SQL = "bigint(substring_index(pointer, '/', -1))"

_TYPED_ARRAYS = ("ARRAY<BIGINT>", "ARRAY<STRING>", "ARRAY<BOOLEAN>")
# Type details profiled alongside each value's kind. The default policy keeps some arrays as columns, so it needs
# their type. Casting to double must not lose precision for integers, or for any number under the lossless policy.
_ARRAY_TYPE_SQL = """WHEN {kind} = 'array' AND try_variant_get({value}, '$[0]', 'struct<>') IS NULL
    THEN schema_of_variant({value})"""
# A double preserves any number of up to 15 digits. Serializing a number to JSON is cheaper than any variant cast.
_PRECISE_INTEGER_SQL = f"""WHEN {{kind}} = 'integer' AND length(to_json({{value}})) > 15
    AND (try_cast({{value}} AS bigint) = {2**63 - 1}
    OR try_cast({{value}} AS decimal(19, 0)) != try_cast(try_cast({{value}} AS double) AS bigint)) THEN 'too precise'"""
_PRECISE_FLOAT_SQL = """WHEN {kind} = 'float' AND length(CAST({value} AS string)) > 15
    AND schema_of_variant({value}) != 'DOUBLE'
    AND NOT coalesce(try_cast({value} AS decimal(38, 18)) = try_cast(CAST({value} AS double) AS decimal(38, 18)), false)
    THEN 'too precise'"""


@dataclasses.dataclass(frozen=True)
class Lineage:
    """Lineage columns added alongside the keys. They take precedence over fields with the same name."""

    of_documents: Sequence[str] = ()
    """Document columns to copy to the root table, with upper-cased names."""
    of_items: Mapping[str, str] = dataclasses.field(default_factory=dict)
    """Maps column names to SQL over the variant ``element`` and its ``pointer``, for rows of the outermost arrays."""


def profile_documents(documents: DataFrame, policy: Policy) -> DataFrame:
    """Count the values of each source by route and kind, and ``classify`` those counts.

    Classification runs on the materialized counts, not on the values. A lossless profile also has ``text_length``
    and ``number_sum``: control totals for reconciling the published tables. Only sources nested deeper
    than ``COMPILED_LEVELS`` are scanned a second time, to profile the deeper values.
    """
    if policy is Policy.LOSSLESS:
        detail_sql = _PRECISE_FLOAT_SQL
        aggregates = [
            F.lit(0).alias("time_count"),
            F.coalesce(F.sum(F.length("text_value")), F.lit(0)).alias("text_length"),
            F.coalesce(F.sum(F.abs("number_value")), F.lit(0.0)).alias("number_sum"),
        ]
    else:
        detail_sql, aggregates = _ARRAY_TYPE_SQL, [
            F.count_if(is_zoned_time(F.col("text_value"))).alias("time_count")
        ]
    node_exprs = {"detail": f"CASE {_PRECISE_INTEGER_SQL} {detail_sql} END"}
    input_cols = [
        name
        for name in documents.columns
        if name in ("source_id", "source_name", "doc", FRAGMENT)
    ]

    def aggregate_nodes(nodes: DataFrame) -> DataFrame:
        grouped = nodes.groupBy(
            "source_id", "source_name", "route", "kind", "objects_win", "detail"
        )
        return cut_lineage(grouped.agg(F.count("*").alias("count"), *aggregates))

    counts = aggregate_nodes(
        walk_shallow(documents.select(input_cols), policy, node_exprs)
    )
    needs_deep_walk = F.col("kind").isin(*CONTAINER_KINDS) & (
        F.regexp_count("route", F.lit("/")) == COMPILED_LEVELS
    )
    if deep_sources := collect_metadata(
        counts.filter(needs_deep_walk).select("source_id").distinct(), "sources"
    ):
        deep_documents = documents.filter(
            is_in_ids("source_id", (source_id for (source_id,) in deep_sources))
        )
        counts = counts.unionByName(
            aggregate_nodes(
                walk_deep(deep_documents.select(input_cols), policy, node_exprs)
            )
        )
    return classify(counts, policy)


def infer_columns(profile: DataFrame, policy: Policy) -> DataFrame:
    """Infer a ``base_name`` and the narrowest compatible ``data_type`` for each field of each table.

    Integers widen to doubles unless that loses precision; other type conflicts fall back to string. One timezone-aware
    value is enough to infer a timestamp column. The field with the empty pointer represents the whole row.
    """
    kind = F.col("kind")
    detail = F.col("detail")
    pointer = F.col("pointer")
    is_cell = F.col("is_cell")
    # "only bigint" is an integer that a double cannot represent exactly; mixed with floats, it forces a string column.
    cell_type = (
        F.when(kind == "boolean", "boolean")
        .when(
            kind == "integer",
            F.when(detail.isNull(), "bigint").otherwise("only bigint"),
        )
        .when(kind.isin(*NUMBER_KINDS) & detail.isNull(), "double")
        .when(detail.isin("ARRAY<VOID>", *_TYPED_ARRAYS), F.lower(detail))
        .otherwise("string")
    )
    origin = F.struct(
        "source_name",
        "row_route",
        "is_scalar_row",
        "own_key",
        "parent_table",
        "outvoted",
    )
    fields = profile.groupBy("source_id", "table_name", "pointer").agg(
        F.sum(F.when(F.col("is_row"), F.col("count")).otherwise(0)).alias("row_count"),
        F.sum(F.when(is_cell, F.col("count")).otherwise(0)).alias("value_count"),
        F.sum(F.when(is_cell, F.col("time_count")).otherwise(0)).alias("time_count"),
        F.collect_set(F.when(is_cell, kind)).alias("kinds"),
        F.bool_or(~is_cell & kind.isin(*CONTAINER_KINDS)).alias("meets_containers"),
        F.collect_set(F.when(is_cell, cell_type)).alias("cell_types"),
        F.sort_array(F.collect_set(origin)).alias("origins"),
    )

    def has_only_types(*types: str) -> Column:
        return F.size(F.array_except("cell_types", F.lit(list(types)))) == 0

    data_type = F.coalesce(
        F.when(F.col("time_count") > 0, "timestamp")
        .when(has_only_types("string"), "string")
        .when(has_only_types("boolean"), "boolean"),
        F.when(has_only_types("bigint", "only bigint"), "bigint").when(
            has_only_types("bigint", "double"), "double"
        ),
        *[
            F.when(
                has_only_types("array<void>", array_type.lower()), array_type.lower()
            )
            for array_type in _TYPED_ARRAYS
        ],
        F.lit("string"),
    )
    row_route = F.col("origins")[0].row_route
    base_name = (
        F.when(pointer == "", clean_name(array_name(row_route)))
        .when(
            (row_route == "") & (policy is not Policy.LOSSLESS),
            root_column_name(pointer),
        )
        .otherwise(full_column_name(pointer))
    )
    return fields.withColumns({"data_type": data_type, "base_name": base_name}).drop(
        "cell_types"
    )


def infer_table_fields(profile: DataFrame, policy: Policy) -> DataFrame:
    """Return the fields from ``infer_columns`` that become columns, plus each table's whole-row field."""
    is_whole_row = F.col("pointer") == ""
    fields = infer_columns(profile.filter(is_whole_row | ~F.col("outvoted")), policy)
    return fields.filter(
        is_whole_row | (F.col("value_count") > 0) | ~F.col("meets_containers")
    )


def plan_layouts(
    profile: DataFrame, policy: Policy, lineage: Lineage = Lineage()
) -> list[TableLayout]:
    """Map each table's fields to columns. Only schema metadata, never row data, is collected to the driver."""
    fields_by_table = defaultdict(list)
    for field in sorted(
        collect_metadata(infer_table_fields(profile, policy), "columns"),
        key=lambda field: field.pointer,
    ):
        fields_by_table[field.source_id, field.table_name].append(field)
    return [
        _build_table_layout(fields, policy, lineage)
        for _, fields in sorted(fields_by_table.items())
        if fields[0].row_count
    ]


def _build_table_layout(
    fields: list[Row], policy: Policy, lineage: Lineage
) -> TableLayout:
    """Build one table's layout from ``fields``, which must start with the whole-row field."""
    row_field, *member_fields = fields
    fixed_by_origin = {
        origin: _fixed_columns(origin, policy, lineage)
        for origin in row_field.origins
        if not origin.outvoted
    }
    fixed_names = list(
        dict.fromkeys(name for columns in fixed_by_origin.values() for name in columns)
    )

    has_scalar_rows = row_field.value_count > 0 or any(
        origin.is_scalar_row for origin in fixed_by_origin
    )
    output_fields = ([row_field] if has_scalar_rows else []) + member_fields
    output_fields.sort(key=lambda field: (field.value_count == 0, field.pointer))
    names = unique_names(
        [field.base_name or "_" for field in output_fields], reserved=fixed_names
    )
    unparsed_names = unique_names(
        [name + UNPARSED_SUFFIX for name in names], reserved=fixed_names + names
    )
    columns = [
        ColumnLayout(
            name,
            from_pointer(field.pointer),
            field.data_type,
            routes=frozenset(origin.row_route for origin in field.origins),
            kinds=frozenset(field.kinds),
            meets_containers=field.meets_containers,
            unparsed_name=(
                unparsed_name if 0 < field.time_count < field.value_count else None
            ),
        )
        for field, name, unparsed_name in zip(
            output_fields, names, unparsed_names, strict=True
        )
    ]
    origins = [
        RowSource(
            origin.source_name,
            origin.row_route,
            elements=(
                "all"
                if policy is Policy.LOSSLESS
                else "scalars" if origin.is_scalar_row else "objects"
            ),
            fixed_columns=fixed_columns,
        )
        for origin, fixed_columns in fixed_by_origin.items()
    ]
    return TableLayout(
        source_id=row_field.source_id,
        name=row_field.table_name,
        row_count=row_field.row_count,
        origins=tuple(origins),
        fixed_names=tuple(fixed_names),
        columns=tuple(sorted(columns, key=lambda column: column.name)),
    )


def _fixed_columns(origin: Row, policy: Policy, lineage: Lineage) -> dict[str, str]:
    """Return SQL expressions, by column name, for the key, pointer and lineage columns."""
    if origin.parent_table is None:
        document_lineage = {
            name.upper(): sql_name(name) for name in lineage.of_documents
        }
        return {
            origin.own_key: "root_gid",
            LINEAGE_COLUMN: "source_name",
            **document_lineage,
        }
    parent_key = origin.parent_table + KEY_SUFFIX
    [primary_key] = unique_names([origin.own_key], reserved=[parent_key])
    pointer = {POINTER_COLUMN: "pointer"} if policy is Policy.LOSSLESS else {}
    item_lineage = lineage.of_items if origin.row_route.count(ELEMENT_STEP) == 1 else {}
    return {primary_key: "gid", parent_key: "parent_gid", **pointer, **item_lineage}
