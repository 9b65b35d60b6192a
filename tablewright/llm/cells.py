"""Block ordered sets into *cells* by prefix filtering: similar sets always share a cell, unrelated sets rarely do.

Set sizes are bucketed into *bands*, each four times as wide as the previous one. Two similar sets are matched in the
smaller set's band, on their first common n-gram. That n-gram is in both prefixes, and early in the smaller set's
prefix, since a match of equal or greater size requires more overlap. A set is a *host* (index side) for those early
n-grams in its own band. It is a guest (probe side) for the rest of its prefix and in the lower bands that may contain
matches. Guests never need to be compared with each other.

One cell per n-gram would replicate a set for every n-gram in its prefix. Instead, each n-gram in a band is assigned to
one host, and all n-grams assigned to that host form one cell. A passage therefore maps to one cell, which has no more
n-grams than a set in its band. A long document that quotes many shorter ones can neither pull them into one cell nor
be replicated to each of theirs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.relational import with_group_totals


def assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one record per ordered set (``row``) and ``cell``, flagging whether the set is a ``host`` of that cell.

    ``openings`` holds the positions, within the set's prefix, of the n-grams assigned to the cell.
    """
    postings = _build_prefix_postings(sets, threshold)
    postings = with_group_totals(
        postings,
        "key",
        "row",
        holders=(F.sum, F.lit(1)),
        winner=(F.max, F.col("claim")),
    )
    shared_postings = postings.filter(
        (F.col("holders") > 1) & F.col("winner").isNotNull()
    )
    return shared_postings.groupBy(
        "row", F.xxhash64("winner", "band").alias("cell")
    ).agg(
        F.bool_or(F.col("claim").isNotNull()).alias("host"),
        F.collect_list("place").alias("openings"),
    )


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a posting ``key`` per prefix n-gram and band of each set, with a ``claim`` priority for host postings.

    The host whose n-grams extend furthest in the global order has the highest priority, as it can cover the most.
    """
    min_match_size = _ceil_size_fraction(threshold)
    host_prefix_length = (
        F.size("prefix")
        + min_match_size
        - _ceil_size_fraction(2 * threshold / (1 + threshold))
    ).cast("int")
    priority = F.get("prefix", host_prefix_length - 1).bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64("row"), 32)
    )
    own_band = _size_band(F.col("n_shingles"))
    bands = F.explode(F.sequence(_size_band(min_match_size), own_band))
    banded = sets.withColumns(
        {"hosted": host_prefix_length, "claim": priority, "own_band": own_band}
    ).withColumn("band", bands)
    ngrams = banded.select(
        "row",
        "hosted",
        "claim",
        "own_band",
        "band",
        F.posexplode("prefix").alias("place", "gram"),
    )
    is_host = (F.col("band") == F.col("own_band")) & (F.col("place") < F.col("hosted"))
    key = F.xxhash64("gram", "band").alias("key")
    return ngrams.select(
        key, "row", "band", "place", F.when(is_host, F.col("claim")).alias("claim")
    )


def _ceil_size_fraction(fraction: Fraction) -> Column:
    """Return ``ceil(n_shingles * fraction)`` using exact integer arithmetic."""
    return F.expr(
        f"(n_shingles * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    )


def _size_band(size: Column) -> Column:
    return F.shiftright(F.length(F.bin(size)), 1)
