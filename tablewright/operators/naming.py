"""Assign unique column names to any number of fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import (
    LINEAGE_COLUMN,
    clean_name,
    key_name,
    root_column_name,
)
from tablewright.operators.ordering import with_position
from tablewright.operators.split import extract_root_cells
from tablewright.workspace import cut_lineage


def resolve_root_column_names(documents: DataFrame) -> DataFrame:
    """Map each source's root fields, by ``pointer``, to a ``base_name`` and a unique ``column_name``."""
    pointers = cut_lineage(
        extract_root_cells(documents.select("source_name", "doc"))
        .select("source_name", "pointer")
        .distinct()
    )
    fields = pointers.withColumns(
        {
            "table_name": clean_name(F.col("source_name")),
            "base_name": root_column_name(F.col("pointer")),
        }
    )
    reserved_names = F.array(F.lit(LINEAGE_COLUMN), key_name(F.col("table_name")))
    return resolve_names(
        fields,
        fields.select("source_name", F.explode(reserved_names).alias("base_name")),
        ["source_name"],
    )


def resolve_names(
    fields: DataFrame, reserved: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a unique ``column_name``, assigned in ``pointer`` order. This is the distributed version of ``unique_names``.

    Fields that share a ``base_name`` get numeric suffixes. At most two fields can then collide on a name, such as
    the second ``A`` and the first ``A_2``. The suffix is incremented for the later field and for subsequent fields
    with its ``base_name``, until no collisions remain. Usually there are none to begin with.
    """
    candidates = fields.unionByName(
        reserved.distinct().withColumn("_reserved", F.lit(-1)), allowMissingColumns=True
    )
    candidates = candidates.fillna({"_reserved": 0}).withColumn(
        "_turn", F.struct("_reserved", "pointer")
    )
    candidates = with_position(
        candidates, [*key_cols, "base_name"], ["_turn"], "_nth"
    ).withColumn("_skipped", F.lit(0))
    suffix = F.col("_nth") + F.col("_skipped") + 1
    candidate_name = F.when(suffix == 1, F.col("base_name")).otherwise(
        F.concat_ws("_", "base_name", suffix)
    )
    while True:
        candidates = cut_lineage(candidates.withColumn("column_name", candidate_name))
        collisions = (
            candidates.groupBy(*key_cols, "column_name")
            .agg(
                F.count("*").alias("claimants"),
                F.max(F.struct("_turn", "base_name", "_skipped")).alias("loser"),
            )
            .filter(F.col("claimants") > 1)
            .groupBy(*key_cols, F.col("loser.base_name").alias("base_name"))
            .agg(F.min("loser").alias("loser"))
        )
        if collisions.isEmpty():
            return candidates.filter(F.col("_reserved") == 0).select(
                *fields.columns, "column_name"
            )
        suffix_offset = F.when(
            F.col("_turn") >= F.col("loser._turn"), F.col("loser._skipped") + 1
        )
        candidates = candidates.join(collisions, [*key_cols, "base_name"], "left")
        candidates = candidates.withColumn(
            "_skipped", F.greatest("_skipped", suffix_offset)
        ).drop("loser")
