"""Split a table into balanced key ranges, so that read parallelism scales with its size.

The bounds are sample quantiles, so they adapt to any distribution of integer or string keys. The sample only affects
how balanced the ranges are: every row always falls into exactly one range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sampling this many keys per range gives an error of about 6% in range size.
SAMPLES_PER_RANGE = 256
MAX_RANGES = 4096

Key = int | str


def quantile_bounds(
    sample: Callable[[float], DataFrame], row_count: int, rows_per_range: int
) -> list[Key]:
    """Return the lower bound of every range except the first, in ascending order.

    ``sample`` returns a given fraction of the table's keys as one column; it is not called if one range is enough.
    At most about a million keys are collected. A hot key with several ranges' worth of rows cannot be split, so its
    range contains no other sampled key.
    """
    num_ranges = min(math.ceil(row_count / rows_per_range), MAX_RANGES)
    if num_ranges <= 1:
        return []
    sampled_keys = (
        sample(min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count))
        .toDF("key")
        .filter(F.col("key").isNotNull())
    )
    counts = sampled_keys.groupBy("key").count().toArrow().sort_by("key").to_pydict()
    target_size = sum(counts["count"]) / num_ranges
    bounds = []
    current_size = 0
    for key, count in zip(counts["key"], counts["count"], strict=True):
        if (
            current_size
            and (current_size >= target_size or count >= target_size)
            and _is_portable(key)
        ):
            bounds.append(key)
            current_size = 0
        current_size += count
    return bounds


def range_conditions(key_col: str, bounds: Sequence[Key]) -> list[str]:
    """Return SQL predicates such that each row matches one. ``bounds`` must ascend in the query engine's sort order."""
    if not bounds:
        return ["1 = 1"]
    literals = list(map(sql_literal, bounds))
    inner_ranges = [
        f"{key_col} >= {low} AND {key_col} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{key_col} IS NULL",
        f"{key_col} < {literals[0]}",
        *inner_ranges,
        f"{key_col} >= {literals[-1]}",
    ]


def sql_literal(bound: Key) -> str:
    return (
        "'" + bound.replace("'", "''") + "'" if isinstance(bound, str) else f"{bound:d}"
    )


def _is_portable(key: Key) -> bool:
    """Reject keys with a backslash or NUL, which databases escape differently. The next key is an equally good bound."""
    return not isinstance(key, str) or not ("\\" in key or "\0" in key)
