"""Spark session setup for the CLI and interactive use."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

FILTER_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    FILTER_PUSHDOWN_SETTING: "true",
    # Enlarge the codegen cache: a run compiles hundreds of small plans, many of them similar.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Checkpoints contain JSON, which compresses well, and can be deleted once their DataFrame is out of scope.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the default settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_pickle_by_value() -> None:
    """Pickle this package's code by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
