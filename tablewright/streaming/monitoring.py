"""Streaming aggregations over API responses and audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import get_latest_by_key, persisted
from tablewright.functions.times import utc_date
from tablewright.sinks.audit import COMPLETED, FAILED, NO_DATA, WRITTEN
from tablewright.sinks.incremental import AppendTables, UpsertTable
from tablewright.sources.gate import ACCEPTED, OK, TOO_MANY_REQUESTS
from tablewright.sources.tables import SCHEMAS
from tablewright.streaming.job import StreamingJob


class ResponseHealth(StreamingJob):
    """Aggregates errors, throttling, timeouts and bytes per endpoint and UTC hour.

    The state is one small row per endpoint and hour, regardless of traffic volume. There is no watermark,
    so a late response is still counted in its event-time window.
    """

    output_mode = "update"
    _SCHEMA = """endpoint_id bigint, hour_start timestamp, response_count bigint, accepted_count bigint,
        throttled_count bigint, timeout_count bigint, error_count bigint, body_bytes bigint, slowest_ms int"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, self.path, self._SCHEMA, self._newest)

    def prepare(self, stream: DataFrame) -> DataFrame:
        status = F.col("status")
        hourly_totals = stream.groupBy(
            "endpoint_id", F.window("fetched_at", "1 hour").alias("hour_start")
        ).agg(
            F.count("*").alias("response_count"),
            F.count_if(status.isin(OK, ACCEPTED)).alias("accepted_count"),
            F.count_if(status == TOO_MANY_REQUESTS).alias("throttled_count"),
            F.count_if(status.isNull()).alias("timeout_count"),
            F.count_if(~status.isin(OK, ACCEPTED, TOO_MANY_REQUESTS)).alias(
                "error_count"
            ),
            F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("body_bytes"),
            F.max("elapsed_ms").alias("slowest_ms"),
        )
        return hourly_totals.withColumn("hour_start", F.col("hour_start.start"))

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as totals:
            # Spark commits aggregation state as the batch is consumed, so force evaluation even for a replayed batch.
            totals.count()
            self.table.upsert(totals, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _newest(totals: DataFrame) -> DataFrame:
        return get_latest_by_key(
            totals, ["endpoint_id", "hour_start"], ["response_count"]
        )


class LoadVolume(StreamingJob):
    """Stores deduplicated audit events and aggregates them per tenant and UTC day.

    An event can be redelivered at any later time, so it is deduplicated against the stored table rather
    than against unbounded streaming state. Duplicates have the same ``logged_at``, which lets the
    lookup skip files outside the batch's time range.
    """

    def __init__(self, spark: SparkSession, folder: str, specs: DataFrame) -> None:
        super().__init__(spark, folder)
        self.tenants = specs.select("endpoint_id", "tenant")
        self.tables = AppendTables(
            spark, self.path, {"events": SCHEMAS["endpoint_logs"]}
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as events:
            min_micros, max_micros = events.agg(
                F.unix_micros(F.min("logged_at")), F.unix_micros(F.max("logged_at"))
            ).first()
            in_time_range = F.col("logged_at").between(
                F.timestamp_micros(F.lit(min_micros)),
                F.timestamp_micros(F.lit(max_micros)),
            )
            existing_events = self.tables.read("events").filter(in_time_range)
            self.tables.append(
                {"events": events.distinct().join(existing_events, "log_id", "anti")},
                batch_id,
            )

    def result(self) -> DataFrame:
        kind = F.col("kind")
        return (
            self.tables.read("events")
            .join(self.tenants, "endpoint_id", "left")
            .groupBy(
                F.coalesce("tenant", F.lit("unknown")).alias("tenant"),
                utc_date(F.col("logged_at")).alias("log_date"),
            )
            .agg(
                *[
                    F.count_if(kind == name).alias(f"{name}_count")
                    for name in (WRITTEN, NO_DATA, FAILED, COMPLETED)
                ],
                F.coalesce(
                    F.sum(F.when(kind == WRITTEN, F.col("records"))), F.lit(0)
                ).alias("total_records"),
            )
        )
