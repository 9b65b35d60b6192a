"""Audit how each source's term distribution diverges from other sources in its language and from the language overall.

For each (language, source) group and each language, each of the language's ``V`` retained terms has the smoothed
probability (``share``) ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``, where ``N`` is the total term
count of that group or language. Probabilities are fixed-point integers, so results do not depend on summation order.
Terms are keyed by digest throughout, and their strings are joined back only for the few candidates for the report.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import mark_run_starts
from tablewright.llm.relational import broadcast_if_small
from tablewright.llm.tasks import Columns, map_groups
from tablewright.llm.term_counts import TERM_KEY_COLUMNS, TermCounts, count_terms
from tablewright.workspace import new_folder_path, materialize_parquet


@dataclass(frozen=True)
class AuditSettings:
    """Terms in at least ``min_documents`` documents of a language are retained; each group reports ``top_terms``.

    Distances are computed in tiles of two blocks of ``tile_sources`` sources and about ``tile_terms`` terms. Those
    two settings and ``digest_bits`` do not affect the results.
    """

    min_documents: int = 30
    top_terms: int = 50
    smoothing: int = 5
    scale: int = 1_000_000_000
    tile_sources: int = 64
    tile_terms: int = 4096
    digest_bits: int = 64


def audit_sources(
    documents: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Return a divergence report per ``lang`` and ``source``, with ``part``, ``item``, ``value`` and ``rank``.

    In ``pair`` rows, the items are all other sources in the language, and the value is the L1 distance between the
    two sources' probabilities over all retained terms. In ``term`` rows, the items are the group's own terms whose
    probabilities most exceed the language's, and the value is that excess. Ranks start at 1 within each group and
    part, ordered by descending value and then by the item's UTF-8 bytes.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string, and no other column is read. Texts are
    never truncated and rows are not deduplicated. A group without terms is still compared, a language without
    retained terms has distances of 0, a single-source language produces no rows, and empty input gives empty output.
    """
    term_counts = count_terms(documents, settings.min_documents, settings.digest_bits)
    folder = new_folder_path(documents.sparkSession, "divergence")
    groups = materialize_parquet(
        _compute_group_totals(term_counts, settings), folder, "groups"
    )
    term_probs = term_counts.counts.join(
        broadcast_if_small(groups.drop("lang", "source", "lang_no")), "group"
    )
    term_probs = term_probs.withColumn(
        "share", _term_probability("count", "total", settings)
    )

    group_names = broadcast_if_small(groups.select("group", "lang", "source"))
    pairs = _compute_pairwise_distances(term_probs, groups, settings).join(
        group_names.toDF("other", "_lang", "item"), "other"
    )
    terms = materialize_parquet(
        _select_top_term_candidates(term_probs, settings, folder), folder, "leading"
    ).join(term_counts.terms, TERM_KEY_COLUMNS)
    terms = _rank_items(terms.withColumnRenamed("term", "item"), "term").filter(
        F.col("rank") <= settings.top_terms
    )
    report = _rank_items(pairs, "pair").unionByName(terms).join(group_names, "group")
    return report.select("lang", "source", "part", "item", "value", "rank")


def _compute_group_totals(
    term_counts: TermCounts, settings: AuditSettings
) -> DataFrame:
    """Add per-group ``total`` and ``block``, and per-language ``lang_total``, ``n_terms`` and ``last_block``."""
    totals = term_counts.counts.groupBy("group").agg(F.sum("count").alias("total"))
    vocab_sizes = term_counts.terms.groupBy("lang_no").agg(
        F.count("*").alias("n_terms")
    )
    groups = (
        term_counts.groups.join(totals, "group", "left")
        .join(vocab_sizes, "lang_no", "left")
        .fillna(0, ["total", "n_terms"])
    )
    lang_window = Window.partitionBy("lang_no")
    return groups.withColumns(
        {
            "lang_total": F.sum("total").over(lang_window),
            "block": F.floor(
                (F.row_number().over(lang_window.orderBy("group")) - 1)
                / settings.tile_sources
            ),
            "last_block": F.floor(
                (F.count("*").over(lang_window) - 1) / settings.tile_sources
            ),
        }
    )


def _term_probability(count: str, total: str, settings: AuditSettings) -> Column:
    """Return the smoothed fixed-point probability of a term, or 0 if there are no terms.

    The product is computed as a decimal because a count above nine billion would overflow a long.
    """
    numerator = (
        f"CAST({count} + {settings.smoothing:d} AS decimal(19, 0)) * {settings.scale:d}"
    )
    denominator = f"{total} + {settings.smoothing:d} * n_terms"
    return F.expr(f"if({denominator} = 0, 0, 1 + ({numerator}) DIV ({denominator}))")


def _select_top_term_candidates(
    term_probs: DataFrame, settings: AuditSettings, folder: str
) -> DataFrame:
    """Return each group's top terms by ``value``, including all ties at the cutoff."""
    with_lang_counts = term_probs.withColumn(
        "lang_count", F.sum("count").over(Window.partitionBy(*TERM_KEY_COLUMNS))
    )
    excess = F.col("share") - _term_probability("lang_count", "lang_total", settings)
    overrepresented = materialize_parquet(
        with_lang_counts.select(
            "group", *TERM_KEY_COLUMNS, excess.alias("value")
        ).filter("value > 0"),
        folder,
        "excess",
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value")))
    top_values = overrepresented.select("group", "value", rank.alias("place")).filter(
        F.col("place") <= settings.top_terms
    )
    cutoffs = materialize_parquet(
        top_values.groupBy("group").agg(F.min("value").alias("floor")), folder, "floors"
    )
    return (
        overrepresented.join(broadcast_if_small(cutoffs), "group")
        .filter("value >= floor")
        .drop("floor")
    )


def _compute_pairwise_distances(
    term_probs: DataFrame, groups: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Return the L1 distance (``value``) from each ``group`` to each ``other`` group in its language.

    Tiles are sparse: each receives the probabilities of its observed terms, plus one null-digest row per group with
    the default probability of all other terms. This avoids a row per missing term or per (term, pair) combination.
    """
    n_buckets = F.expr(f"n_terms DIV {settings.tile_terms:d} + 1")
    group_columns = ["lang_no", "group", "block", "last_block"]
    observed = term_probs.select(
        *group_columns,
        F.pmod("digest", n_buckets).alias("bucket"),
        "digest",
        "variant",
        "share",
    )
    bucket = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    default_prob = _term_probability("0", "total", settings)
    defaults = groups.select(
        *group_columns, bucket.alias("bucket"), default_prob.alias("share"), "n_terms"
    )
    tile_rows = observed.unionByName(defaults, allowMissingColumns=True)
    tile_rows = tile_rows.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), "last_block"))
    )
    tile_rows = tile_rows.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    tile_keys = ["lang_no", "bucket", "low", "high"]
    schema = "group bigint, other bigint, value bigint"
    distances = map_groups(
        tile_rows.drop("partner", "last_block"),
        tile_keys,
        _compute_tile_distances,
        schema,
    )
    distances = distances.groupBy("group", "other").agg(F.sum("value").alias("value"))
    return distances.selectExpr(
        "inline(array(struct(group, other), struct(other AS group, group AS other)))",
        "value",
    )


def _compute_tile_distances(tile: pa.Table) -> Columns:
    """Return the partial L1 distance for each pair of groups in a tile.

    The first bucket counts all of the language's terms as if they were missing from both groups. Each tile then
    corrects that baseline for the terms it contains.
    """
    defaults = tile.filter(tile["digest"].is_null()).sort_by("group")
    observed = tile.filter(tile["digest"].is_valid())
    groups, blocks, default_probs = (
        defaults[name].to_numpy() for name in ("group", "block", "share")
    )
    observed = observed.sort_by([("digest", "ascending"), ("variant", "ascending")])
    is_new_term = mark_run_starts(observed["digest"].to_numpy()) | mark_run_starts(
        observed["variant"].to_numpy()
    )
    probs = np.repeat(default_probs[:, None], is_new_term.sum(), axis=1)
    probs[
        np.searchsorted(groups, observed["group"].to_numpy()),
        np.cumsum(is_new_term) - 1,
    ] = observed["share"].to_numpy()

    [metadata] = defaults.slice(0, 1).to_pylist()
    baseline_weight = metadata["n_terms"] * (metadata["bucket"] == 0) - probs.shape[1]
    left, right = np.nonzero(
        np.triu((blocks == metadata["low"])[:, None] & (blocks == metadata["high"]), 1)
    )
    distances = baseline_weight * np.abs(default_probs[left] - default_probs[right])
    for index in np.unique(left):
        distances[left == index] += np.abs(
            probs[right[left == index]] - probs[index]
        ).sum(axis=1)
    return groups[left], groups[right], distances


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("value"), "item")
    )
    return items.select(
        "group", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
