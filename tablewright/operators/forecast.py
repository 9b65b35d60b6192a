"""Forecast the row count of each table's loads to detect anomalies.

Most tables grow steadily, with an occasional broken load that is far too small. The model is a linear
regression per table, refitted without the outliers from the first fit. It needs only sums, so fitting
runs in parallel for any number of loads. The sums are exact decimals, which makes the model
deterministic regardless of row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.job_logs import filter_table_loads

SERIES_KEYS = ["endpoint_id", "table_name"]
MIN_LOADS = 5
# A load is anomalous if it is smaller or larger than expected by more than this factor.
ANOMALY_FACTOR = 2
# A slope gets full weight only if it is well beyond this many standard errors; otherwise it is shrunk as noise.
SLOPE_STD_ERRORS = 2


def get_load_row_counts(logs: DataFrame) -> DataFrame:
    loads = filter_table_loads(logs).filter(F.col("records").isNotNull())
    return loads.select("log_id", *SERIES_KEYS, "records", "logged_at").distinct()


def fit_row_count_model(loads: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit ``level`` (at ``cutoff``) and ``growth`` (per minute) for each table with enough loads before ``cutoff``."""
    history = loads.filter(F.col("logged_at") < F.lit(cutoff)).withColumn(
        "origin", F.lit(cutoff)
    )
    initial_fit = _fit_linear_trends(history).filter(F.col("load_count") >= MIN_LOADS)
    inliers = with_forecast(history.drop("origin"), initial_fit).filter(
        ~F.col("unusual")
    )
    refined_fit = _fit_linear_trends(inliers).select(
        *SERIES_KEYS, F.struct("level", "growth").alias("refined")
    )
    coefficients = F.coalesce("refined", F.struct("level", "growth"))
    return initial_fit.join(refined_fit, SERIES_KEYS, "left").select(
        *SERIES_KEYS,
        "origin",
        "load_count",
        coefficients.level.alias("level"),
        coefficients.growth.alias("growth"),
    )


def with_forecast(loads: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_records`` and ``unusual`` to each load, keeping only tables present in the model."""
    records = F.col("records")
    expected = F.col("expected_records")
    return (
        loads.join(model, SERIES_KEYS)
        .withColumn(
            "expected_records",
            F.greatest(
                F.col("level") + F.col("growth") * _minutes_since_origin(), F.lit(0.0)
            ),
        )
        .withColumn(
            "unusual",
            (records < expected / ANOMALY_FACTOR)
            | (records > expected * ANOMALY_FACTOR),
        )
    )


def _minutes_since_origin() -> Column:
    return F.expr("(unix_seconds(logged_at) - unix_seconds(origin)) DIV 60")


def _fit_linear_trends(loads: DataFrame) -> DataFrame:
    """Fit by least squares, then shrink each slope toward zero according to its noise-to-signal ratio."""
    x = _minutes_since_origin().cast("decimal(11, 0)")
    y = F.col("records").cast("decimal(19, 0)")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": F.try_multiply(y, y)}
    means = loads.groupBy(*SERIES_KEYS, "origin").agg(
        F.count("*").alias("load_count"),
        *[
            (F.try_sum(term).cast("double") / F.count("*")).alias(name)
            for name, term in terms.items()
        ],
    )
    x, y, xx, xy, yy = map(F.col, terms)
    covariance = xy - x * y
    slope = F.try_divide(covariance, xx - x * x)
    explained_variance = slope * covariance
    noise_ratio = F.try_divide(
        F.greatest(yy - y * y - explained_variance, F.lit(0.0)),
        explained_variance * (F.col("load_count") - 2),
    )
    growth = F.coalesce(
        slope / (1 + F.pow(SLOPE_STD_ERRORS**2 * noise_ratio, 2)), F.lit(0.0)
    )
    return means.select(
        *SERIES_KEYS,
        "origin",
        "load_count",
        (y - growth * x).alias("level"),
        growth.alias("growth"),
    )
