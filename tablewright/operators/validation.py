"""Validate documents against a declared schema, without type coercion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import variants
from tablewright.operators.documents import with_json

_READERS = {
    "string": variants.as_string,
    "integer": variants.as_long,
    "number": variants.as_double,
    "boolean": variants.as_boolean,
    "time": variants.as_timestamp,
    "object": variants.object_as_json,
    "array": variants.array_as_json,
}


@dataclass(frozen=True)
class FieldSpec:
    """A declared top-level field. ``kind`` is string, integer, number, boolean, time, object or array."""

    name: str
    kind: str
    required: bool = False


def validate_documents(raw_df: DataFrame, schema: Sequence[FieldSpec]) -> DataFrame:
    """Add ``verdict``, ``bad_members``, ``extra_members`` and the ``record`` struct to each raw row.

    The verdict is ``malformed`` if the body is not a JSON object, ``invalid`` if a declared field
    fails validation, and ``ok`` otherwise. Undeclared fields are reported but do not affect the verdict.
    """
    value_columns = {}
    typed_columns = {}
    violations = []
    for i, field in enumerate(schema):
        value = F.col(f"_value_{i}")
        value_columns[f"_value_{i}"] = variants.get_member("doc", field.name)
        typed_columns[f"_typed_{i}"] = _READERS[field.kind](value)
        should_validate = (
            value.isNotNull() & ~F.is_variant_null(value)
        ) | field.required
        violations.append(
            F.when(should_validate & F.col(f"_typed_{i}").isNull(), field.name)
        )

    invalid_fields = F.when(
        variants.is_object(F.col("doc")), F.sort_array(F.array(*violations))
    )
    extra_fields = F.sort_array(
        F.array_except(
            variants.member_names("doc"), F.lit([field.name for field in schema])
        )
    )
    parsed_df = (
        with_json(raw_df, "body", "doc")
        .withColumns(value_columns)
        .withColumns(typed_columns)
    )
    results_df = parsed_df.select(
        *raw_df.columns,
        F.array_join(invalid_fields, ",").alias("bad_members"),
        F.array_join(extra_fields, ",").alias("extra_members"),
        F.struct(
            *[
                F.col(column).alias(field.name)
                for column, field in zip(typed_columns, schema, strict=True)
            ]
        ).alias("record"),
    )
    verdict = (
        F.when(F.col("bad_members").isNull(), "malformed")
        .when(F.col("bad_members") != "", "invalid")
        .otherwise("ok")
    )
    return results_df.withColumn("verdict", verdict)
