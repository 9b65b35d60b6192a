"""Detect string columns that contain ISO timestamps and convert them to timestamp columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.names import sql_name
from tablewright.functions.times import is_zoned_time, zoned_time
from tablewright.operators.ordering import with_position
from tablewright.operators.snapshots import RUN_KEYS
from tablewright.operators.walk import descend, with_node_attributes, start_walk
from tablewright.workspace import cut_lineage, new_folder_path, materialize_parquet


def detect_timestamp_columns(
    df: DataFrame, sample_rows: int | None = None, order: Sequence[str] = ()
) -> list[str]:
    """Return the names of a flat table's string columns that contain a timezone-aware timestamp.

    Checks the first ``sample_rows`` rows sorted by ``order``, or all rows if no sample size is given.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_columns:
        return []
    sample = df if sample_rows is None else df.orderBy(*order).limit(sample_rows)
    flags = sample.agg(
        *[F.bool_or(is_zoned_time(F.col(sql_name(name)))) for name in string_columns]
    ).first()
    return [
        name
        for name, has_timestamp in zip(string_columns, flags, strict=True)
        if has_timestamp
    ]


def convert_timestamp_columns(
    df: DataFrame, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Convert string columns to timestamps. Unparseable values become null, or fail the job in strict mode."""
    string_columns = {name: F.col(sql_name(name)) for name in columns}
    return df.withColumns(
        {
            name: _check_timestamp(zoned_time(text), text, F.lit(name), strict)
            for name, text in string_columns.items()
        }
    )


def convert_root_timestamps(
    documents: DataFrame, sample_limits: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Convert all values of the root members that contain a timezone-aware timestamp in a run's sample.

    ``sample_limits`` maps each ``endpoint_id`` to its ``format_limit``, the number of documents to sample in
    ``doc_id`` order. Without a limit, all documents are checked. Unparseable values are flagged as ``rejected``.
    """
    timestamp = zoned_time(F.col("text_value")).alias("instant")
    nodes = with_node_attributes(
        descend(
            start_walk(documents.select(*RUN_KEYS, "doc_id", "doc")), keep_parents=True
        )
    )
    members = nodes.filter(F.col("kind") != "null").select(
        *RUN_KEYS,
        "doc_id",
        (F.col("shape") == "").alias("is_document"),
        F.col("path").alias("member_name"),
        timestamp,
    )
    detection_nodes = cut_lineage(
        members.filter(F.col("is_document") | F.col("instant").isNotNull()).drop(
            "instant"
        )
    )
    positions = with_position(
        detection_nodes.filter("is_document").select(*RUN_KEYS, "doc_id"),
        RUN_KEYS,
        ["doc_id"],
    )
    timestamp_members = (
        detection_nodes.filter(~F.col("is_document"))
        .groupBy(*RUN_KEYS, "member_name")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(positions, [*RUN_KEYS, "doc_id"])
        .join(
            sample_limits.select("endpoint_id", "format_limit"), "endpoint_id", "left"
        )
        .filter(
            F.col("format_limit").isNull() | (F.col("position") < F.col("format_limit"))
        )
    )
    timestamp_members = materialize_parquet(
        timestamp_members.select(*RUN_KEYS, "member_name"),
        new_folder_path(documents.sparkSession, "timestamps"),
        "flagged",
    )
    values = members.filter(~F.col("is_document")).join(
        timestamp_members, [*RUN_KEYS, "member_name"], "semi"
    )
    converted = values.withColumn(
        "instant",
        _check_timestamp(
            F.col("instant"), F.col("doc_id"), F.col("member_name"), strict
        ),
    )
    return converted.select(
        "doc_id", "member_name", "instant", F.col("instant").isNull().alias("rejected")
    )


def _check_timestamp(
    timestamp: Column, source: Column, name: Column, strict: bool
) -> Column:
    if not strict:
        return timestamp
    error = F.raise_error(F.concat(name, F.lit(" holds a value that is no zoned time")))
    return F.when(source.isNotNull(), F.coalesce(timestamp, error))
