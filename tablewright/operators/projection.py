"""Project variant rows into a flat, typed table with a known layout.

Each row is cast to a struct containing only the required fields, which are then selected. This takes
one scan and no shuffle. The cast turns values of a mismatched kind into null, as the split rules
require.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tablewright.frames import union_all
from tablewright.functions.names import sql_name
from tablewright.functions.times import is_zoned_time, zoned_time
from tablewright.functions.variants import (
    as_text_sql,
    is_array_sql,
    is_object_sql,
    member_sql,
)
from tablewright.operators.walk import ELEMENT_STEP

_SCALAR_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}
_TYPES = _SCALAR_TYPES | {
    f"array<{name}>": ArrayType(scalar) for name, scalar in _SCALAR_TYPES.items()
}


class ColumnRole(StrEnum):
    """The purpose of a column, where its type does not imply it. Persisted in the column metadata."""

    KEY = "key"
    PARENT_KEY = "parent_key"
    LINEAGE = "lineage"
    UNPARSED = "unparsed"
    ARRAYS = "arrays"


_FIXED_ROLES = {
    "root_gid": ColumnRole.KEY,
    "gid": ColumnRole.KEY,
    "parent_gid": ColumnRole.PARENT_KEY,
}


@dataclass(frozen=True)
class ColumnLayout:
    name: str
    members: tuple[str, ...]
    data_type: str
    routes: frozenset[str]
    """The routes of the rows that contain this field."""
    kinds: frozenset[str]
    """The JSON kinds of the field's values."""
    meets_containers: bool
    """Whether some rows have an object or array at this path that belongs to other columns or tables."""
    unparsed_name: str | None
    """The name of the column that stores values that failed timestamp parsing, if any."""

    @property
    def read_as(self) -> str:
        return "string" if self.data_type == "timestamp" else self.data_type

    @property
    def spells_floats(self) -> bool:
        return self.read_as == "string" and "float" in self.kinds


@dataclass(frozen=True)
class RowSource:
    """A location in the documents that supplies rows to a table."""

    source_name: str
    route: str
    elements: Literal["objects", "scalars", "all"]
    fixed_columns: Mapping[str, str]

    @property
    def shape(self) -> str:
        return "".join(
            "e" if step == ELEMENT_STEP[1:] else "m"
            for step in self.route.split("/")[1:]
        )


@dataclass(frozen=True)
class TableLayout:
    """A table's layout. Arrays of different kinds or paths that share its name each populate their own key columns."""

    source_id: int
    name: str
    row_count: int
    origins: tuple[RowSource, ...]
    fixed_names: tuple[str, ...]
    columns: tuple[ColumnLayout, ...]

    @property
    def recipe(self) -> Hashable:
        """A grouping key: tables from different sources with equal keys share a schema and can share a query plan."""
        origins = tuple(
            (src.source_name, src.route, src.elements, *src.fixed_columns.items())
            for src in self.origins
        )
        return origins, self.fixed_names, self.columns

    def with_fixed(self, name: str, sql: str) -> TableLayout:
        """Add a column defined by a SQL expression over the staged rows. Its name must never collide with a field."""
        origins = tuple(
            replace(src, fixed_columns={**src.fixed_columns, name: sql})
            for src in self.origins
        )
        return replace(self, origins=origins, fixed_names=(*self.fixed_names, name))


def get_key_column(df: DataFrame, role: ColumnRole) -> Column:
    """Return a published table's primary or parent key by coalescing the columns with the given role."""
    names = [
        sql_name(field.name)
        for field in df.schema
        if field.metadata.get("role") == role
    ]
    return F.expr(f"coalesce({', '.join([*names, 'string(NULL)'])})")


def project_table(
    get_rows: Callable[[RowSource], DataFrame], layout: TableLayout
) -> DataFrame:
    """Build the table from its row sources, whose rows must include their keys and the variant column ``element``."""
    flat_df = union_all(
        [
            _project_row_source(get_rows(source), layout, source)
            for source in layout.origins
        ]
    )
    roles = {
        name: _FIXED_ROLES.get(sql, ColumnRole.LINEAGE)
        for source in layout.origins
        for name, sql in source.fixed_columns.items()
    }
    overrides = {}
    for column in layout.columns:
        if column.kinds == {"array"}:
            roles[column.name] = ColumnRole.ARRAYS
        if column.data_type == "timestamp":
            text = F.col(sql_name(column.name))
            overrides[column.name] = zoned_time(text).alias(column.name)
            if column.unparsed_name:
                overrides[column.unparsed_name] = F.when(~is_zoned_time(text), text)
                roles[column.unparsed_name] = ColumnRole.UNPARSED
    for name, role in roles.items():
        overrides[name] = overrides.get(name, F.col(sql_name(name))).alias(
            name, metadata={"role": role}
        )
    return flat_df.select(
        *[overrides.get(name, sql_name(name)) for name in flat_df.columns]
    )


def _project_row_source(
    rows: DataFrame, layout: TableLayout, source: RowSource
) -> DataFrame:
    columns = [column for column in layout.columns if source.route in column.routes]
    if source.elements != "all":
        columns = [
            column
            for column in columns
            if bool(column.members) == (source.elements == "objects")
        ]
    if len(layout.origins) > 1 and source.elements != "all":
        rows = rows.filter(
            f"({is_object_sql('element')}) = {source.elements == 'objects'}"
        )
    cells_type, exprs = _plan_struct_projection(columns, "_cells", 0)

    projection = {
        name: source.fixed_columns.get(name, "CAST(NULL AS string)")
        for name in layout.fixed_names
    }
    for column in layout.columns:
        expr = exprs.get(column.name, f"CAST(NULL AS {column.read_as})")
        projection |= {
            name: expr
            for name in (column.name, column.unparsed_name)
            if name is not None
        }
    return (
        rows.withColumn("_cells", _cast_variant("element", cells_type))
        .selectExpr(*projection.values())
        .toDF(*projection)
    )


def _plan_struct_projection(
    columns: Sequence[ColumnLayout], value_sql: str, depth: int
) -> tuple[DataType, dict[str, str]]:
    """Return the target type for a value and a SQL expression for each column extracted from it.

    A value stays a variant if it is a scalar in some rows and a container in others, or a float stored as a string.
    """
    if any(len(column.members) == depth for column in columns):
        if len(columns) > 1 or columns[0].meets_containers or columns[0].spells_floats:
            return VariantType(), _plan_variant_projection(columns, value_sql, depth)
        return _TYPES[columns[0].read_as], {columns[0].name: value_sql}

    columns_by_member = defaultdict(list)
    for column in columns:
        columns_by_member[column.members[depth]].append(column)
    struct, exprs = StructType(), {}
    for position, (name, member_columns) in enumerate(columns_by_member.items()):
        member_type, member_exprs = _plan_struct_projection(
            member_columns, f"{value_sql}.f{position}", depth + 1
        )
        struct.add(StructField(name, member_type))
        exprs |= member_exprs
    return struct, exprs


def _plan_variant_projection(
    columns: Sequence[ColumnLayout], value_sql: str, depth: int
) -> dict[str, str]:
    exprs = {}
    for column in columns:
        variant_sql = member_sql(value_sql, column.members[depth:])
        is_excluded = is_object_sql(variant_sql) + (
            "" if "array" in column.kinds else f" OR {is_array_sql(variant_sql)}"
        )
        typed_sql = member_sql(value_sql, column.members[depth:], column.read_as)
        typed_sql = as_text_sql(variant_sql) if column.spells_floats else typed_sql
        exprs[column.name] = (
            f"CASE WHEN NOT ({is_excluded}) THEN {typed_sql} END"
            if column.meets_containers
            else typed_sql
        )
    return exprs


def _cast_variant(column_name: str, data_type: DataType) -> Column:
    return (
        F.col(column_name)
        .try_cast(data_type)
        .cast(_rename_fields_by_position(data_type))
    )


def _rename_fields_by_position(data_type: DataType) -> DataType:
    """Rename all fields to ``f0``, ``f1``, etc., as Spark cannot select fields whose names differ only in case."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f"f{i}", _rename_fields_by_position(field.dataType))
                for i, field in enumerate(data_type)
            ]
        )
    return (
        ArrayType(_rename_fields_by_position(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )
