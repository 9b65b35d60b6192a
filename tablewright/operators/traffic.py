"""Analyze recorded HTTP traffic to inform retry, timeout and page size settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.times import utc_date
from tablewright.operators.profiling import QUANTILE_ACCURACY
from tablewright.sources.gate import ACCEPTED, FIRST_SERVER_ERROR, OK, TOO_MANY_REQUESTS


def replay_retries(responses: DataFrame, max_retries: int = 1) -> DataFrame:
    """Return each URL's final response within ``max_retries`` retries, treating its recorded responses as attempts.

    Spark also applies the limit on ``tries`` before the shuffle, so a hot URL sends few rows to its task.
    """
    status = F.col("status")
    is_retryable = (
        status.isNull() | (status == TOO_MANY_REQUESTS) | (status >= FIRST_SERVER_ERROR)
    )
    attempts = (
        responses.select(
            "url",
            "response_id",
            "status",
            F.octet_length("body").cast("bigint").alias("body_bytes"),
        )
        .withColumn(
            "tries",
            F.row_number().over(Window.partitionBy("url").orderBy("response_id")),
        )
        .filter(F.col("tries") <= max_retries + 1)
    )
    attempt = F.struct(
        "tries", "response_id", "status", "body_bytes", is_retryable.alias("gave_up")
    )
    final_attempt = F.coalesce(F.min(F.when(~is_retryable, attempt)), F.max(attempt))
    return (
        attempts.groupBy("url")
        .agg(final_attempt.alias("final"))
        .select("url", "final.*")
    )


def estimate_latency_percentiles(
    responses: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate each endpoint's response time percentiles per UTC day."""
    quantiles = F.percentile_approx(
        "elapsed_ms", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        responses.filter(F.col("status").isNotNull() & F.col("elapsed_ms").isNotNull())
        .groupBy("endpoint_id", utc_date(F.col("fetched_at")).alias("fetch_date"))
        .agg(
            F.count("*").alias("response_count"),
            F.max("elapsed_ms").alias("max_ms"),
            *[
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percentiles)
            ],
        )
    )


def response_cost(responses: DataFrame) -> DataFrame:
    """Fit a linear regression of latency on body size per endpoint: intercept ``base_ms``, slope ``ms_per_kb``."""
    return (
        responses.filter(
            F.col("status").isin(OK, ACCEPTED)
            & F.col("body").isNotNull()
            & F.col("elapsed_ms").isNotNull()
        )
        .withColumn("kb", F.octet_length("body") / 1000)
        .groupBy("endpoint_id")
        .agg(
            F.count("*").alias("response_count"),
            F.regr_intercept("elapsed_ms", "kb").alias("base_ms"),
            F.regr_slope("elapsed_ms", "kb").alias("ms_per_kb"),
            (F.min("kb") < F.max("kb")).alias("sizes_differ"),
        )
        .filter("sizes_differ")
        .drop("sizes_differ")
    )
