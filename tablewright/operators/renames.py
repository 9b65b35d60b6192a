"""Detect likely field renames after an API schema change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import get_latest_by_key
from tablewright.functions.variants import SCALAR_KINDS
from tablewright.operators.documents import parse_documents, record_id
from tablewright.operators.profiling import schema_drift
from tablewright.operators.snapshots import RUN_KEYS, number_completed_runs
from tablewright.operators.walk import walk
from tablewright.workspace import cut_lineage

VALUE_WEIGHT, NAME_WEIGHT = 0.7, 0.3
MIN_SCORE = 0.3

_FIELD_PAIR_KEYS = [*RUN_KEYS, "old_path", "new_path"]


def match_renames(
    runs: DataFrame, raw: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Match the paths removed in a run to the paths added in it, keeping only mutual best matches.

    ``value_overlap`` is the fraction of the less frequent field's values that moved from the old path to
    the new path within the same record (or the same account, for documents without an ID).
    ``name_similarity`` is one minus the Levenshtein distance divided by the length of the longer name,
    ignoring case and punctuation. ``score`` is a weighted combination of the two.

    An aggregation finds the candidates, avoiding pairwise comparison of all fields. A value or name
    only counts as evidence if it identifies exactly one removed path and one added path.
    """
    changes = cut_lineage(
        schema_drift(runs, raw)
        .filter(F.col("change_kind") != "retyped")
        .select(*RUN_KEYS, "path", "change_kind")
    )
    value_hashes = cut_lineage(_hash_changed_values(changes, runs, raw))
    value_counts = value_hashes.groupBy(*RUN_KEYS, "change_kind", "path").agg(
        F.count("*").alias("values")
    )

    value_matches = _find_unique_matches(value_hashes, F.col("clue")).withColumn(
        "shared", F.lit(1)
    )
    name_matches = _find_unique_matches(
        value_counts, _normalize_name(F.col("path"))
    ).withColumn("shared", F.lit(0))
    candidates = (
        value_matches.unionByName(name_matches)
        .groupBy(*_FIELD_PAIR_KEYS)
        .agg(F.sum("shared").alias("shared_values"))
    )
    for side in ("old", "new"):
        side_counts = value_counts.select(
            *RUN_KEYS,
            F.col("path").alias(f"{side}_path"),
            F.col("values").alias(f"{side}_values"),
        )
        candidates = candidates.join(side_counts, [*RUN_KEYS, f"{side}_path"])

    old_name = _normalize_name(F.col("old_path"))
    new_name = _normalize_name(F.col("new_path"))
    overlap = F.col("shared_values") / F.least("old_values", "new_values")
    similarity = 1 - F.levenshtein(old_name, new_name) / F.greatest(
        F.length(old_name), F.length(new_name), F.lit(1)
    )
    scored = candidates.select(
        *_FIELD_PAIR_KEYS,
        "shared_values",
        overlap.alias("value_overlap"),
        similarity.alias("name_similarity"),
        (VALUE_WEIGHT * overlap * _confidence() + NAME_WEIGHT * similarity).alias(
            "score"
        ),
    ).filter(F.col("score") >= min_score)
    best_for_old = get_latest_by_key(
        scored, [*RUN_KEYS, "old_path"], ["score", "new_path"]
    )
    best_for_new = get_latest_by_key(
        scored, [*RUN_KEYS, "new_path"], ["score", "old_path"]
    )
    return best_for_old.join(best_for_new, _FIELD_PAIR_KEYS, "semi")


def _hash_changed_values(
    changes: DataFrame, runs: DataFrame, raw: DataFrame
) -> DataFrame:
    """Hash each (record, value) pair of a changed path into ``clue``, keyed by the run where the path changed."""
    numbered_runs = number_completed_runs(runs).select(*RUN_KEYS, "run_no")
    source_run_no = F.col("run_no") - (F.col("change_kind") == "removed").cast("int")
    changed_paths = changes.join(numbered_runs, RUN_KEYS).withColumn(
        "run_no", source_run_no
    )
    documents = parse_documents(
        raw.join(
            numbered_runs.join(changed_paths, ["endpoint_id", "run_no"], "semi"),
            RUN_KEYS,
        )
    )
    records = documents.select(
        "endpoint_id",
        "run_no",
        F.xxhash64("account_id", record_id()).alias("record"),
        "doc",
    )
    scalars = walk(
        records, kinds=SCALAR_KINDS, facts={"text": "CAST({value} AS string)"}
    )
    value_hashes = scalars.select(
        "endpoint_id", "run_no", "path", F.xxhash64("record", "text").alias("clue")
    )
    return (
        value_hashes.join(changed_paths, ["endpoint_id", "run_no", "path"])
        .select(*RUN_KEYS, "change_kind", "path", "clue")
        .distinct()
    )


def _find_unique_matches(paths: DataFrame, match_key: Column) -> DataFrame:
    """Return the removed and added path for each match key that maps to exactly one of each."""

    def get_unique_path(change_kind: str) -> Column:
        path = F.when(F.col("change_kind") == change_kind, F.col("path"))
        return F.when(F.min(path) == F.max(path), F.min(path))

    path_pairs = paths.groupBy(*RUN_KEYS, match_key.alias("clue")).agg(
        get_unique_path("removed").alias("old_path"),
        get_unique_path("added").alias("new_path"),
    )
    return path_pairs.select(*_FIELD_PAIR_KEYS).dropna()


def _confidence() -> Column:
    """Return a weight that discounts overlaps based on few values, which may be coincidental."""
    return F.col("shared_values") / (F.col("shared_values") + 1)


def _normalize_name(path: Column) -> Column:
    return F.regexp_replace(F.lower(path), r"[^\p{L}\p{N}]", "")
