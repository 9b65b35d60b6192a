"""Normalize incoming pay batches into five related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame, persisted
from tablewright.functions.names import KEY_SUFFIX
from tablewright.operators.typed import normalize_typed
from tablewright.sinks.incremental import AppendTables
from tablewright.sources.tables import SCHEMAS
from tablewright.streaming.job import StreamingJob

BATCHES = "PAY_BATCHES"
RESPONSES = f"{BATCHES}_RESPONSES"
STATEMENTS = f"{RESPONSES}_BODY_STATEMENTS"
EARNINGS = f"{STATEMENTS}_EARNINGS"
DEDUCTIONS = f"{STATEMENTS}_DEDUCTIONS"


class PayTables(StreamingJob):
    """Commits each micro-batch to all five tables atomically, so readers never see orphaned rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        empty_tables = _split(create_local_frame(spark, [], SCHEMAS["pay_batches"]))
        self.tables = AppendTables(
            spark, self.path, {name: df.schema for name, df in empty_tables.items()}
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as pay_batches:
            self.tables.append(_split(pay_batches), batch_id)

    def result(self) -> DataFrame:
        """Roll the child tables up to one row per pay batch, joining each level on its surrogate key."""

        def read_amounts(table: str, count_col: str, cents_col: str) -> DataFrame:
            return self.tables.read(table).select(
                STATEMENTS + KEY_SUFFIX,
                F.lit(1).alias(count_col),
                F.col("CENTS").alias(cents_col),
            )

        earnings = read_amounts(EARNINGS, "earning_count", "earned_cents")
        children = earnings.unionByName(
            read_amounts(DEDUCTIONS, "deduction_count", "deducted_cents"),
            allowMissingColumns=True,
        )
        children = self._attach(
            children, STATEMENTS, RESPONSES + KEY_SUFFIX
        ).withColumn("statement_count", F.lit(1))
        children = self._attach(children, RESPONSES, BATCHES + KEY_SUFFIX).withColumn(
            "response_count", F.lit(1)
        )
        metric_cols = [
            "response_count",
            "statement_count",
            "earning_count",
            "deduction_count",
            "earned_cents",
            "deducted_cents",
        ]
        return (
            self._attach(children, BATCHES, "BATCH_ID")
            .select(F.col("BATCH_ID").alias("batch_id"), *metric_cols)
            .fillna(0)
        )

    def _attach(self, children: DataFrame, table: str, keep_col: str) -> DataFrame:
        """For each row of ``table``, return ``keep_col`` and the sums over its child rows."""
        join_key = table + KEY_SUFFIX
        sums = children.groupBy(join_key).agg(
            *[F.sum(name).alias(name) for name in children.columns if name != join_key]
        )
        return (
            self.tables.read(table)
            .select(join_key, keep_col)
            .join(sums, join_key, "left")
            .drop(join_key)
        )


def _split(pay_batches: DataFrame) -> dict[str, DataFrame]:
    tables = normalize_typed(pay_batches, "pay_batches", ["batch_id"])
    return {
        name: tables[name]
        for name in (BATCHES, RESPONSES, STATEMENTS, EARNINGS, DEDUCTIONS)
    }
