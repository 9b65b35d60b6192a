"""Detect gaps in the pages ingested by a scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGES_PER_BLOCK = 32_768


def missing_pages(
    ingested_pages: DataFrame,
    scan_keys: Sequence[str],
    pages_per_block: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """Return one row per range of missing ``page_no`` values between 0 and a scan's last page.

    Page numbers are grouped into blocks, and the window orders only the blocks. Regardless of scan length,
    a group holds at most ``pages_per_block`` numbers and a window 2^31 / ``pages_per_block`` rows.
    """
    blocks = (
        ingested_pages.filter(F.col("page_no") >= 0)
        .groupBy(*scan_keys, F.expr(f"page_no DIV {pages_per_block}").alias("block"))
        .agg(F.sort_array(F.collect_set("page_no")).alias("pages"))
    )
    block_bounds = blocks.select(
        *scan_keys,
        "block",
        F.array_min("pages").alias("page"),
        F.array_max("pages").alias("last"),
    )
    previous_block_end = F.lag("last", default=-1).over(
        Window.partitionBy(*scan_keys).orderBy("block")
    )
    cross_block_pairs = block_bounds.select(
        *scan_keys, previous_block_end.alias("before"), "page"
    )
    adjacent_pages = F.arrays_zip("pages", F.slice("pages", 2, pages_per_block))
    within_block_pairs = blocks.select(
        *scan_keys, F.inline(adjacent_pages).alias("before", "page")
    )

    gap_start = F.col("before") + 1
    gap_end = F.col("page") - 1
    gaps = cross_block_pairs.unionByName(within_block_pairs).filter(
        gap_end > F.col("before")
    )
    return gaps.select(
        *scan_keys,
        gap_start.alias("first_page"),
        gap_end.alias("last_page"),
        (gap_end - F.col("before")).alias("missing_pages"),
    )
