"""Strict parsers for the two timestamp formats in the data. Neither depends on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
# ISO 8601 timestamp with a required time zone. Calendar date validation is left to the cast.
_ZONED_TIME = rf"\A[1-9]\d{{3}}-\d\d-\d\dT{_CLOCK}(?:\.\d+)?(?:Z|[+-][01]\d:[0-5]\d)\z"
# Run directory name in the landing area: dd-MM-yyyy HH:mm:ss, in UTC.
_RUN_STAMP = rf"\A(\d\d)-(\d\d)-(?!0000)(\d{{4}}) ({_CLOCK})\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def is_zoned_time(text: Column) -> Column:
    """Check whether the entire string is ``YYYY-MM-DDTHH:MM:SS[.fraction]`` followed by ``Z`` or ``+/-HH:MM``."""
    return (
        text.contains(":")
        & text.rlike(_ZONED_TIME)
        & F.substring(text, 1, 10).try_cast("date").isNotNull()
    )


def is_zoned_time_sql(text: str) -> str:
    return f"({text} RLIKE r'{_ZONED_TIME}' AND try_cast(left({text}, 10) AS date) IS NOT NULL)"


def zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone, truncated to microseconds; return null for any other input.

    The offset is applied manually because Spark's parser rejects offsets beyond 18 hours.
    """
    local_time = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset_minutes = (
        F.substring(text, -6, 6).try_cast("interval hour to minute").cast("bigint")
    )
    utc_time = F.timestamp_micros(
        F.unix_micros(local_time) - offset_minutes * MICROS_PER_MINUTE
    )
    timestamp = F.when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(
        utc_time
    )
    return F.when(text.rlike(_ZONED_TIME), timestamp)


def run_stamp_time(text: Column) -> Column:
    """Parse a run directory name as a timestamp, or return null if it is invalid."""
    return F.when(
        text.rlike(_RUN_STAMP),
        F.regexp_replace(text, _RUN_STAMP, "$3-$2-$1T$4Z").try_cast("timestamp"),
    )


def utc_date(timestamp: Column) -> Column:
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def is_stale(timestamp: Column, as_of: datetime, max_age: timedelta) -> Column:
    """Check whether a timestamp is null or at least ``max_age`` before ``as_of``."""
    return timestamp.isNull() | (timestamp <= F.lit(as_of - max_age))
