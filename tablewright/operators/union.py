"""Union batches with schema drift, without changing any value.

Types alone do not determine a safe widening: whether integers fit in doubles depends on their values. Each batch
therefore has column statistics, ideally collected on write, and a column's type is chosen across all batches at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tablewright.frames import union_all
from tablewright.functions.names import sql_name, unique_names
from tablewright.functions.times import is_zoned_time, is_zoned_time_sql, zoned_time
from tablewright.operators.layout import UNPARSED_SUFFIX
from tablewright.operators.projection import ColumnRole

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

_BINARY_FLOATS = (FloatType, DoubleType)
_LONG_AS_DECIMAL = DecimalType(19, 0)
_MAX_DIGITS = 38


class ColumnStats(NamedTuple):
    """Counts of a column's non-null values, values that lose precision as doubles, and zoned timestamp strings."""

    values: int
    inexact: int
    times: int


BatchStats = Mapping[str, ColumnStats]

# Conservative defaults for streaming DataFrames, whose statistics cannot be computed.
_UNKNOWN_STATS = ColumnStats(values=1, inexact=1, times=0)


def union_batches(
    batches: Sequence[DataFrame], stats: Sequence[BatchStats] | None = None
) -> DataFrame:
    """Union by column name, keeping duplicates. Missing columns are null. Batch order does not affect the types.

    - A batch in which a column is entirely null does not affect that column's type.
    - Numbers are widened to longs, decimals or doubles if that is lossless, and cast to strings otherwise.
    - Timestamps stay timestamps. Other values are converted if they are zoned times, or else go to ``NAME_UNPARSED``.
    - All other type conflicts resolve to strings, with nested values serialized as JSON.

    If ``stats`` is omitted, statistics for the columns with conflicting types are computed first, in one job.
    """
    if len(batches) == 1:
        return batches[0]
    fields_by_name = defaultdict(dict)
    for batch_index, batch in enumerate(batches):
        for field in batch.schema:
            fields_by_name[field.name][batch_index] = field
    conflicts = {
        name
        for name, fields in fields_by_name.items()
        if len({field.dataType for field in fields.values()}) > 1
    }
    if conflicts and stats is None:
        stats = _compute_batch_stats(batches, conflicts)

    schema, unparsed_to_source = StructType(), {}
    reserved_names = [
        name
        for name, fields in fields_by_name.items()
        if _common_metadata(fields.values()).get("role") != ColumnRole.UNPARSED
    ]
    for name, fields in fields_by_name.items():
        type_stats = [
            (field.dataType, stats[i][name] if name in conflicts else _UNKNOWN_STATS)
            for i, field in fields.items()
        ]
        candidates = [
            (dtype, counts) for dtype, counts in type_stats if counts.values
        ] or type_stats
        widened_type = _widen_types(
            {dtype for dtype, _ in candidates},
            any(counts.inexact for _, counts in candidates),
        )
        schema.add(name, widened_type, metadata=_common_metadata(fields.values()))
        if widened_type == TimestampType() and any(
            dtype != widened_type and counts.values > counts.times
            for dtype, counts in candidates
        ):
            unparsed_to_source[
                unique_names([name + UNPARSED_SUFFIX], reserved_names)[0]
            ] = name
    for name in sorted(unparsed_to_source.keys() - fields_by_name.keys()):
        schema.add(name, StringType(), metadata={"role": ColumnRole.UNPARSED})
    return union_all(
        [
            align_to_schema(_with_unparsed(batch, unparsed_to_source), schema)
            for batch in batches
        ]
    )


def align_to_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Project a batch onto exactly the columns of ``schema``, matching by name."""
    source_types = {field.name: field.dataType for field in batch.schema}
    return batch.select(
        [
            _convert_column(source_types.get(field.name), field).alias(
                field.name, metadata=field.metadata
            )
            for field in schema
        ]
    )


def observe_stats(batch: DataFrame) -> tuple[DataFrame, Callable[[], BatchStats]]:
    """Return the observed batch and a function that returns its statistics after the write, with no extra pass."""
    observation = Observation()
    metrics = {
        f"{metric}_{position}": sql
        for position, field in enumerate(batch.schema)
        for metric, sql in _column_stats_sql(f"c{position}", field.dataType).items()
    }

    def get_stats() -> BatchStats:
        results = observation.get
        return {
            name: ColumnStats(
                *(
                    results.get(f"{metric}_{position}", 0)
                    for metric in ColumnStats._fields
                )
            )
            for position, name in enumerate(batch.columns)
        }

    observed_df = _rename_columns_by_position(batch).observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    return observed_df.toDF(*batch.columns), get_stats


def _compute_batch_stats(
    batches: Sequence[DataFrame], column_names: Collection[str]
) -> list[BatchStats]:
    if any(batch.isStreaming for batch in batches):
        return [
            {
                field.name: _UNKNOWN_STATS._replace(
                    inexact="inexact" in _column_stats_sql("c", field.dataType)
                )
                for field in batch.schema
            }
            for batch in batches
        ]

    def map_entry_sql(position: int, data_type: DataType) -> str:
        metrics = _column_stats_sql(f"c{position}", data_type)
        return f"{position}, array({', '.join(metrics.get(name, '0L') for name in ColumnStats._fields)})"

    stats_dfs = []
    for batch_index, batch in enumerate(batches):
        if entries := [
            map_entry_sql(position, field.dataType)
            for position, field in enumerate(batch.schema)
            if field.name in column_names
        ]:
            stats_dfs.append(
                _rename_columns_by_position(batch).selectExpr(
                    f"{batch_index} AS batch", f"map({', '.join(entries)}) AS stats"
                )
            )
    stats_by_batch = dict(union_all(stats_dfs).collect())
    return [
        {
            batch.columns[position]: ColumnStats(*counts)
            for position, counts in stats_by_batch.get(batch_index, {}).items()
        }
        for batch_index, batch in enumerate(batches)
    ]


def _rename_columns_by_position(batch: DataFrame) -> DataFrame:
    """Rename the columns to ``c0``, ``c1`` and so on, because not every name can be referenced in a SQL string."""
    return batch.toDF(*(f"c{position}" for position in range(len(batch.columns))))


def _column_stats_sql(value_sql: str, data_type: DataType) -> dict[str, str]:
    """Return SQL aggregates for the column statistics that can be nonzero for this data type."""
    metrics = {"values": f"count({value_sql})"}
    if is_inexact := _is_inexact_sql(value_sql, data_type):
        metrics["inexact"] = f"count_if({is_inexact})"
    if isinstance(data_type, StringType):
        metrics["times"] = f"count_if({is_zoned_time_sql(value_sql)})"
    return metrics


def _is_inexact_sql(value_sql: str, data_type: DataType) -> str | None:
    if isinstance(data_type, ArrayType):
        element_predicate = _is_inexact_sql("element", data_type.elementType)
        return (
            element_predicate and f"exists({value_sql}, element -> {element_predicate})"
        )
    if not isinstance(data_type, LongType | DecimalType):
        return None
    # The round trip misses the maximum long: it rounds up as a double, then the cast clamps it back to itself.
    return f"({value_sql} = {2**63 - 1} OR NOT {value_sql} <=> try_cast(double({value_sql}) AS {data_type.simpleString()}))"


def _widen_types(types: set[DataType], inexact: bool) -> DataType:
    types = types - {NullType()} or types
    if len(types) == 1:
        return next(iter(types))
    if TimestampType() in types:
        return TimestampType()
    if all(isinstance(dtype, ArrayType) for dtype in types):
        element_types = {dtype.elementType for dtype in types}
        widened_type = _widen_types(element_types, inexact)
        is_lossless = element_types <= {widened_type, NullType()} or isinstance(
            widened_type, NumericType | ArrayType
        )
        return ArrayType(widened_type) if is_lossless else StringType()
    if not all(isinstance(dtype, NumericType) for dtype in types):
        return StringType()
    if all(isinstance(dtype, IntegralType) for dtype in types):
        return LongType()
    if any(isinstance(dtype, _BINARY_FLOATS) for dtype in types):
        return StringType() if inexact else DoubleType()
    decimal_types = [
        dtype if isinstance(dtype, DecimalType) else _LONG_AS_DECIMAL for dtype in types
    ]
    scale = max(dtype.scale for dtype in decimal_types)
    precision = scale + max(dtype.precision - dtype.scale for dtype in decimal_types)
    return DecimalType(precision, scale) if precision <= _MAX_DIGITS else StringType()


def _common_metadata(fields: Collection[StructField]) -> dict:
    first, *others = fields
    return (
        first.metadata
        if all(field.metadata == first.metadata for field in others)
        else {}
    )


def _with_unparsed(
    batch: DataFrame, unparsed_to_source: Mapping[str, str]
) -> DataFrame:
    """Copy values that cannot be parsed as timestamps from each source column to its unparsed column."""
    non_timestamp_types = {
        field.name: field.dataType
        for field in batch.schema
        if field.dataType != TimestampType()
    }
    text_columns = {
        target: _as_text(source, non_timestamp_types[source])
        for target, source in unparsed_to_source.items()
        if source in non_timestamp_types
    }
    return batch.withColumns(
        {
            target: F.when(~is_zoned_time(text), text)
            for target, text in text_columns.items()
        }
    )


def _convert_column(source_type: DataType | None, target_field: StructField) -> Column:
    name = target_field.name
    target_type = target_field.dataType
    if source_type == target_type:
        return F.col(sql_name(name))
    if source_type and target_type == StringType():
        return _as_text(name, source_type)
    if source_type and target_type == TimestampType():
        return zoned_time(_as_text(name, source_type))
    # A type that does not widen to the target was ignored during type resolution, so its column is entirely null.
    can_widen = (
        source_type
        and _widen_types({source_type, target_type}, inexact=False) == target_type
    )
    return (F.col(sql_name(name)) if can_widen else F.lit(None)).cast(target_type)


def _as_text(name: str, data_type: DataType) -> Column:
    """Format a value as JSON would. A plain cast uses scientific notation for doubles of ten million or more."""
    value = F.col(sql_name(name))
    if isinstance(data_type, NESTED_TYPES):
        return F.to_json(
            value,
            {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        )
    if not isinstance(data_type, DoubleType):
        return value.cast("string")
    decimal_text = value.try_cast("decimal(38, 22)").cast("string")
    trimmed_text = F.regexp_replace(decimal_text, r"(\.\d+?)0*\z", "$1")
    return F.when(F.abs(value).between(1e-4, 1e15), trimmed_text).otherwise(
        value.cast("string")
    )
