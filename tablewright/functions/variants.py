"""Strict accessors for JSON stored as VARIANT: a type mismatch returns null instead of coercing the value."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import sql_list, sql_string
from tablewright.functions.times import zoned_time

NUMBER_KINDS = ("integer", "float")
SCALAR_KINDS = ("boolean", *NUMBER_KINDS, "string")
CONTAINER_KINDS = ("object", "array")
KINDS = ("null", *SCALAR_KINDS, *CONTAINER_KINDS)

# Casting an array to these types leaves a placeholder for each object or nested array, respectively, and nulls the rest.
_OBJECT_MARKS = "array<struct<>>"
_ARRAY_MARKS = "array<array<struct<>>>"
_PATH_SAFE_NAME = re.compile(r'[^"?]+')


def member_sql(value: str, names: Sequence[str], data_type: str = "variant") -> str:
    """Return SQL that extracts a nested member of ``value``. Member names may contain any characters.

    Spark's path syntax does not support escaping, so names it cannot express fall back to map lookups.
    """
    if names and all(_PATH_SAFE_NAME.fullmatch(name) for name in names):
        path = "$" + "".join(f'["{name}"]' for name in names)
        return f"try_variant_get({value}, {sql_string(path)}, '{data_type}')"
    for name in names:
        value = f"try_element_at(try_cast({value} AS map<string, variant>), {sql_string(name)})"
    return f"try_cast({value} AS {data_type})"


def member_text_sql(value: str, name: str, *spark_types: str) -> str:
    """Return SQL that extracts a member as a string if its type is in ``spark_types``, e.g. ``STRING``, ``BIGINT``."""
    member_type = f"schema_of_variant({member_sql(value, [name])})"
    text = member_sql(value, [name], "string")
    return f"CASE WHEN {member_type} IN {sql_list(spark_types)} THEN {text} END"


def get_member(column: str, *names: str) -> Column:
    """Extract a nested member from a variant column by case-sensitive names; null if any is missing."""
    return F.expr(member_sql(column, names))


def get_member_by_path(value: Column, dotted_path: Column) -> Column:
    """Extract a nested member using a per-row dotted path, traversing objects only."""
    member = F.aggregate(
        F.split(dotted_path, r"\."),
        value,
        lambda node, name: F.try_element_at(members(node), name),
    )
    return F.when(dotted_path != "", member)


def members(value: Column) -> Column:
    """Return an object as a map of variants, or null for any other type."""
    return value.try_cast("map<string, variant>")


def elements(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def is_array(value: Column) -> Column:
    return value.try_cast(_OBJECT_MARKS).isNotNull()


def array_length(value: Column) -> Column:
    """Return an array's length, or null for any other type."""
    return F.array_size(value.try_cast(_OBJECT_MARKS))


def member_names(column: str) -> Column:
    """Return an object's member names, or null for any other type."""
    return F.expr(member_names_sql(column))


def member_names_sql(value: str) -> str:
    return f"map_keys(try_cast({value} AS map<string, struct<>>))"


def is_object_sql(value: str) -> str:
    return f"try_cast({value} AS struct<>) IS NOT NULL"


def is_array_sql(value: str) -> str:
    return f"try_cast({value} AS array<struct<>>) IS NOT NULL"


def kind_sql(value: str, may_have_children: str = "true") -> str:
    """Return SQL for a variant's JSON type, one of ``KINDS``.

    If the value may have children, objects and arrays are checked first, because ``schema_of_variant`` would
    infer their entire nested schema.
    """
    return f"""CASE
        WHEN {may_have_children} AND {is_object_sql(value)} THEN 'object'
        WHEN {may_have_children} AND {is_array_sql(value)} THEN 'array'
        ELSE try_element_at(
            map('STRING', 'string', 'BIGINT', 'integer', 'DECIMAL', 'float', 'BOOLEAN', 'boolean',
                'VOID', 'null', 'DOUBLE', 'float', 'ARRAY<VOID>', 'array', 'OBJECT<>', 'object'),
            substring_index(schema_of_variant({value}), '(', 1))
        END"""


def nesting_sql(text: str) -> str:
    """Return SQL for a JSON text's max depth (``deepest``) and unclosed bracket count (``open``), ignoring strings."""
    brackets = (
        rf"""regexp_replace({text}, r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{{}}]++', '')"""
    )
    return f"""aggregate(split({brackets}, ''), named_struct('open', 0, 'deepest', 0),
        (at, bracket) -> if(bracket IN ('[', '{{'),
            named_struct('open', at.open + 1, 'deepest', greatest(at.open + 1, at.deepest)),
            named_struct('open', at.open - 1, 'deepest', at.deepest)))"""


def as_text_sql(value: str) -> str:
    """Return SQL that renders strings unchanged and other values as JSON. A plain cast would render 3.0 as 3."""
    is_whole_float = f"schema_of_variant({value}) LIKE 'DECIMAL(%,0)' AND try_cast({value} AS bigint) IS NOT NULL"
    return f"concat(try_cast({value} AS string), if({is_whole_float}, '.0', ''))"


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_long(value: Column) -> Column:
    """Extract an integer that fits in 64 bits and has no fraction or exponent."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_double(value: Column) -> Column:
    """Extract any numeric value, including integers, as a double."""
    spark_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        spark_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_identifier(value: Column) -> Column:
    """Extract a string or integer as a string, since APIs use both types for ids."""
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.try_cast("string")
    )


def as_timestamp(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value) == "STRING", zoned_time(value.try_cast("string"))
    )


def as_long_array(value: Column) -> Column:
    return F.transform(elements(value), as_long)


def array_as_json(value: Column) -> Column:
    return F.when(is_array(value), F.to_json(value))


def object_as_json(value: Column) -> Column:
    return F.when(is_object(value), F.to_json(value))


def scalar_columns(value: Column) -> list[Column]:
    """Project a scalar into ``text_value``, ``number_value`` and ``bool_value`` columns according to its type."""
    return [
        as_string(value).alias("text_value"),
        as_double(value).alias("number_value"),
        as_boolean(value).alias("bool_value"),
    ]


def ends_in_object(array: Column) -> Column:
    """Check whether an array's last element, ignoring nested arrays, is an object.

    ``flatten`` returns null unless only arrays follow the last object. Unlike a lambda, this supports codegen.
    """
    pos_from_end = F.array_position(
        F.reverse(array.try_cast(_OBJECT_MARKS)), F.struct()
    ).cast("int")
    trailing = F.slice(array.try_cast(_ARRAY_MARKS), 1 - pos_from_end, pos_from_end - 1)
    return (
        F.when(pos_from_end == 1, True)
        .when(pos_from_end > 1, F.flatten(trailing).isNotNull())
        .otherwise(False)
    )
