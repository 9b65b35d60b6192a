"""Validate endpoint settings and build requests from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.urls import build_url, merge_pairs_to_map, is_set

# The string settings required by each paging mode and each authentication mode.
REQUIRED_PAGING_SETTINGS = {
    "none": (),
    "offset": ("count_path", "limit_path", "offset_param"),
    "fixed_limit": ("offset_param", "limit_param"),
    "next_link": (),
    "keyed": (),
}
REQUIRED_AUTH_SETTINGS = {
    "none": (),
    "basic": ("username", "password"),
    "bearer": ("access_token",),
    "exchange": ("username", "password", "auth_url"),
}
PAGING_MODES = tuple(REQUIRED_PAGING_SETTINGS)
PAGING_SETTINGS = (
    "paging",
    "count_path",
    "limit_path",
    "next_path",
    "offset_param",
    "limit_param",
    "static_limit",
)
# The only destination type whose tables are written to CSV files instead of the warehouse.
CSV_DESTINATION_TYPE = "Tableau"


def source_name() -> Column:
    """Return the endpoint's logical name, which is used to name its tables."""
    name = F.when(is_set("custom_name"), F.col("custom_name")).otherwise(
        F.col("endpoint")
    )
    return F.replace(name, F.lit("/"), F.lit("_"))


def destination_kind() -> Column:
    return F.when(F.col("destination_type") == CSV_DESTINATION_TYPE, "csv").otherwise(
        "warehouse"
    )


def has_valid_paging() -> Column:
    has_page_size = (F.col("paging") != "fixed_limit") | (
        F.coalesce("static_limit", F.lit(0)) > 0
    )
    return _has_required_settings("paging", REQUIRED_PAGING_SETTINGS) & has_page_size


def settings_verdict() -> Column:
    """Return the first validation error in an endpoint's settings, or ``ok``."""
    return (
        F.when(~is_set("data_url"), "no_url")
        .when(~has_valid_paging(), "bad_paging")
        .when(~_has_required_settings("auth_mode", REQUIRED_AUTH_SETTINGS), "bad_auth")
        .when(F.coalesce("record_limit", F.lit(0)) < 1, "bad_limit")
        .otherwise("ok")
    )


def validate_scans(specs: DataFrame, scans: DataFrame) -> DataFrame:
    """Add the endpoint's ``verdict`` to each queued scan, or ``unknown_endpoint`` if it has no spec."""
    verdicts = specs.select("endpoint_id", settings_verdict().alias("verdict"))
    return scans.join(verdicts, "endpoint_id", "left").fillna(
        {"verdict": "unknown_endpoint"}
    )


def build_initial_requests(specs: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the first request for each scan of a known endpoint, with that endpoint's paging settings.

    Scan parameters come after endpoint parameters and override them. ``url`` is null if ``data_url`` is not set.
    """
    payload = merge_pairs_to_map(F.col("payload"))
    settings = specs.select(
        "endpoint_id",
        "http_method",
        "endpoint",
        F.nullif("data_url", F.lit("")).alias("data_url"),
        F.col("params").alias("endpoint_params"),
        F.when(F.size(payload) > 0, F.to_json(payload)).alias("payload_json"),
        *PAGING_SETTINGS,
    )
    url = build_url(F.col("data_url"), F.col("endpoint"), F.col("parameters"))
    return (
        scans.join(settings, "endpoint_id")
        .withColumn(
            "parameters", merge_pairs_to_map(F.col("endpoint_params"), F.col("params"))
        )
        .select(
            "request_id",
            "endpoint_id",
            "http_method",
            url.alias("url"),
            "payload_json",
            *PAGING_SETTINGS,
        )
    )


def _has_required_settings(
    mode_col: str, required: dict[str, tuple[str, ...]]
) -> Column:
    conditions = [
        " AND ".join(
            [
                f"{mode_col} = '{mode}'",
                *[f"{setting} != ''" for setting in required[mode]],
            ]
        )
        for mode in required
    ]
    return F.expr(f"coalesce({' OR '.join(conditions)}, false)")
