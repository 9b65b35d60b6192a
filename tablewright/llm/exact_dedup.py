"""Skew-resistant exact deduplication, for corpora in which one text may account for many of the rows.

Duplicates are aggregated in three stages, so only a few copies of any text are shuffled to one task:

1. each task pre-aggregates its own rows to one representative per text;
2. those rows are aggregated by digest and salt, where the salt is derived from the partition id;
3. the partial results, at most ``salts`` per text, are aggregated by digest without the salt.

The digest is only used to partition and sort rows. Every stage also groups by the full content, so a hash
collision never merges different texts. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.relational import broadcast_if_small, quoted_col, salted_left_join
from tablewright.workspace import new_folder_path, materialize_parquet

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def remove_white_space(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITE_SPACE, text
    )


@dataclass(frozen=True)
class ExactDedupSettings:
    """Settings for exact deduplication. Texts are duplicates if they are equal after applying ``normalise``.

    With ``n`` input tasks, a task receives at most ``n / salts`` or ``salts`` copies of one text. Neither ``salts``
    nor ``digest`` affects the result.
    """

    normalise: Callable[[Column], Column] = remove_white_space
    digest: Callable[[Column], Column] = F.xxhash64
    salts: int = 1024


def find_exact_duplicates(
    documents: DataFrame, settings: ExactDedupSettings = ExactDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` per row.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id, nulls last.
    Null text is treated as empty, and texts are compared in full regardless of length. Identical rows each count
    towards the group size, and at most one of them is kept. Only ``doc_id`` and ``text`` are read. Empty input
    produces empty output.

    The input is scanned twice. The second scan only shuffles texts whose digest has a collision.
    """
    folder = new_folder_path(documents.sparkSession, "copies")
    hashed_df = _normalise_and_hash(documents, settings)
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = _aggregate_duplicates(hashed_df, settings.salts).withColumn(
        "collides", has_collision
    )
    groups = materialize_parquet(
        groups.select(_group_key(), "collides", "rank", "copies"), folder, "groups"
    )

    collisions = materialize_parquet(
        groups.filter("collides").select("key.digest", "collides").distinct(),
        folder,
        "collided",
    )
    rows = hashed_df.join(broadcast_if_small(collisions), "digest", "left").select(
        F.monotonically_increasing_id().alias("row"),
        _group_key(),
        "rank",
        F.sha2("content", 256).alias("text_sha256"),
    )
    rows = materialize_parquet(rows, folder, "rows")
    first_occurrences = rows.groupBy("key", "rank").agg(F.min("row").alias("keep_row"))
    representatives = groups.join(first_occurrences, ["key", "rank"]).select(
        "key",
        "keep_row",
        F.col("rank.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    is_kept = (F.col("row") == F.col("keep_row")).alias("kept")
    members = salted_left_join(rows, representatives, "key", "row")
    return members.select(
        "rank.doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, settings: ExactDedupSettings = ExactDedupSettings()
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving all columns regardless of their names.

    Full rows are carried through the aggregation, so the input is scanned only once.
    """
    row = F.struct(*map(quoted_col, documents.columns)).alias("row")
    return _aggregate_duplicates(
        _normalise_and_hash(documents, settings, row), settings.salts, "row"
    ).select("row.*")


def _normalise_and_hash(
    documents: DataFrame, settings: ExactDedupSettings, *passthrough_cols: Column
) -> DataFrame:
    """Compute ``content``, ``digest`` and ``rank`` for each row. The lowest rank in a group marks the row to keep."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rank = F.struct(
        (-F.length(text)).alias("shortness"),
        F.isnull("doc_id").alias("has_no_id"),
        "doc_id",
    )
    normalised_df = documents.select(
        settings.normalise(text).alias("content"), rank.alias("rank"), *passthrough_cols
    )
    # The generator stops Spark from re-evaluating the normalisation for each reference to the content column.
    inlined_df = normalised_df.select(F.inline(F.array(F.struct("*"))))
    return inlined_df.withColumn("digest", settings.digest(F.col("content")))


def _aggregate_duplicates(
    hashed_df: DataFrame, num_salts: int, *passthrough_cols: str
) -> DataFrame:
    """Return the lowest-ranked row and the number of ``copies`` for each content value, partitioned by digest.

    All rows in a task share one salt, so the map-side combine of the first aggregation deduplicates within the task.
    """
    agg_exprs = [F.min("rank").alias("rank"), F.sum("copies").alias("copies")]
    agg_exprs += [F.min_by(name, "rank").alias(name) for name in passthrough_cols]
    salted_df = hashed_df.withColumns(
        {"salt": F.spark_partition_id() % num_salts, "copies": F.lit(1)}
    )
    partial_aggs = salted_df.groupBy("digest", "salt", "content").agg(*agg_exprs)
    return (
        partial_aggs.repartition("digest").groupBy("digest", "content").agg(*agg_exprs)
    )


def _group_key() -> Column:
    """Build the group key from the digest, including the content only when the digest has a collision."""
    return F.struct(
        "digest",
        F.when(F.col("collides"), F.col("content")).otherwise("").alias("content"),
    ).alias("key")
