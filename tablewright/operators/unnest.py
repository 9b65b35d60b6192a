"""Unnest arrays by name, in variant documents or in typed columns.

Rows get the same keys as in the schema-free split, so tables produced either way can be joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tablewright.frames import with_column_evaluated_once, explode_children
from tablewright.functions.keys import row_key
from tablewright.functions.names import escape_pointer, to_pointer
from tablewright.functions.variants import (
    ends_in_object,
    is_array,
    is_object,
    get_member,
)


def with_root_row_columns(documents: DataFrame, element: Column) -> DataFrame:
    """Add the root row's ``element``, ``pointer`` and ``gid`` columns to keyed documents."""
    return documents.withColumns(
        {"element": element, "pointer": F.lit(""), "gid": F.col("root_gid")}
    )


def unnest(
    rows: DataFrame, *field_path: str, position: str = "pos", keep_all: bool = False
) -> DataFrame:
    """Explode the array at ``field_path`` in each row's ``element`` into one row per object.

    Child rows have their own ``element``, ``pointer`` and ``gid``, and the parent's key as
    ``parent_gid``. ``position`` is the index among all elements; ``keep_all`` also keeps non-objects.
    """
    element = F.col("element")
    if isinstance(rows.schema["element"].dataType, VariantType):
        children = explode_children(rows, get_member("element", *field_path)).filter(
            F.col("_name").isNull()
        )
        child_filter = is_object(F.col("_child"))
    else:
        for name in field_path:
            element = element.getField(name)
        children = rows.select("*", F.posexplode(element).alias("_pos", "_child"))
        child_filter = F.col("_child").isNotNull()
    return _to_child_rows(
        children if keep_all else children.filter(child_filter),
        F.lit(to_pointer(field_path)),
        position,
    )


def unnest_root_array(rows: DataFrame, name: str, position: str = "pos") -> DataFrame:
    """Explode each root row's array ``name`` according to the default policy.

    Keeps the array's objects, or its scalars and nulls if it ends in a scalar or null. Nested arrays are ignored.
    """
    flagged_rows = rows.withColumn(
        "_objects_win", ends_in_object(get_member("element", name))
    )
    children = unnest(flagged_rows, name, position=position, keep_all=True)
    element = F.col("element")
    return children.filter(
        ~is_array(element) & (is_object(element) == F.col("_objects_win"))
    ).drop("_objects_win")


def explode_root_scalar_arrays(rows: DataFrame) -> DataFrame:
    """Return a row, with ``array_name``, for each scalar or null in a root array that does not end in an object."""
    arrays = _explode_members(rows, "array_name").filter(is_array(F.col("element")))
    return _explode_scalar_elements(arrays.filter(~ends_in_object(F.col("element"))))


def explode_object_scalar_arrays(rows: DataFrame) -> DataFrame:
    """Return a row, with ``object_name`` and ``array_name``, for each scalar or null in a root object's arrays."""
    objects = _explode_members(rows, "object_name").filter(is_object(F.col("element")))
    return _explode_scalar_elements(_explode_members(objects, "array_name"))


def split_by_kind(rows: DataFrame, name: str) -> DataFrame:
    """Label each value of a mixed-type root member with the target that the default policy routes it to.

    ``target`` is ``column`` for a scalar, ``prefixed`` for an object, and ``object_row`` or
    ``scalar_row`` for array elements that become rows. ``pos`` is -1 outside arrays.
    """
    value = F.col("element")
    child = F.col("_child")
    target = F.col("_plan")
    member_rows = _explode_members(rows, "_member").filter(
        (F.col("_member") == name) & ~F.is_variant_null(value)
    )
    target_expr = (
        F.when(is_object(value), "prefixed")
        .when(~is_array(value), "column")
        .when(ends_in_object(value), "object_row")
        .otherwise("scalar_row")
    )
    should_explode = target.isin("object_row", "scalar_row")
    children = explode_children(
        with_column_evaluated_once(member_rows, "_plan", target_expr),
        F.when(should_explode, value),
        outer=True,
    )
    matches_target = (
        child.isNotNull()
        & ~is_array(child)
        & (is_object(child) == (target == "object_row"))
    )
    output_columns = {
        "target": target,
        "pos": F.coalesce("_pos", F.lit(-1)),
        "element": F.coalesce(child, value),
    }
    return (
        children.filter(~should_explode | matches_target)
        .withColumns(output_columns)
        .drop("_member", "_plan", "_pos", "_name", "_child")
    )


def _explode_members(rows: DataFrame, name_column: str) -> DataFrame:
    pointer = F.concat("pointer", F.lit("/"), escape_pointer(F.col("_name")))
    member_columns = {
        name_column: F.col("_name"),
        "pointer": pointer,
        "element": F.col("_child"),
    }
    return (
        explode_children(rows, F.col("element"))
        .withColumns(member_columns)
        .drop("_pos", "_name", "_child")
    )


def _explode_scalar_elements(arrays: DataFrame) -> DataFrame:
    child = F.col("_child")
    children = explode_children(arrays, F.col("element"))
    return _to_child_rows(
        children.filter(F.col("_name").isNull() & ~is_object(child) & ~is_array(child)),
        F.lit(""),
        "pos",
    )


def _to_child_rows(
    children: DataFrame, relative_pointer: Column, position: str
) -> DataFrame:
    pointer = F.concat(
        "pointer", relative_pointer, F.lit("/"), F.col("_pos").cast("string")
    )
    return children.withColumns(
        {
            position: F.col("_pos"),
            "element": F.col("_child"),
            "pointer": pointer,
            "gid": row_key(F.col("root_gid"), pointer),
            "parent_gid": F.col("gid"),
        }
    ).drop("_pos", "_name", "_child")
