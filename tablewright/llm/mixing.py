"""Weighted source mixing, interleaved so that any contiguous range also approximates the target weights.

Each source's documents are reshuffled every epoch, concatenated, truncated to the source's target and split into
blocks of a fixed word count. The *schedule* assigns a source to each slot: slot ``i`` looks up the ``i``-th point of
the van der Corput sequence in the cumulative source weights. A source's ``n``-th slot then holds its ``n``-th block.
Weights are measured in whole blocks, and the first 2^m points cover each multiple of 2^-m once, so every source
gets exactly one slot per block. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.relational import (
    broadcast_if_small,
    quoted_col,
    unique_column_name,
)
from tablewright.operators.ordering import with_position, with_exclusive_running_total
from tablewright.workspace import new_folder_path, materialize_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
POINTS_PER_SPAN = 512


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. The word budget is ``share`` times the corpus size; ``max_epochs`` caps passes per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan for ``documents``. Planning scans the text column once and never shuffles it.

    ``pieces`` maps document segments to slots. Each segment is ``length`` words of the document identified by
    ``row`` and ``doc_id`` in a given ``epoch``. ``start`` is its word offset in the document, and ``place`` is its
    word offset in the ``slot``.
    """

    documents: DataFrame
    sizes: DataFrame
    pieces: DataFrame
    block_words: int

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Includes ``doc_id``, ``size``, ``taken`` (words sampled), and the ``source`` with its ``source_size`` and
        ``target``. ``first_slot`` is the first slot containing the document, or null if it was not sampled.
        """
        usage = self.pieces.groupBy("row").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        report = self.sizes.join(usage, "row", "left").fillna({"taken": 0})
        return report.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def scheduled_documents(
        self, position_col: str = "mix_position", epoch_col: str = "mix_epoch"
    ) -> DataFrame:
        """Return one row per scheduled document occurrence, unordered, with position and epoch columns added.

        Sort by ``position_col``, which is unique but not contiguous, to get schedule order. ``epoch_col`` is the row's
        zero-based occurrence number. Existing columns with the same names are overwritten. Text is never truncated:
        a document that crosses its source's target is included if at least half of it fits.
        """
        first_position = F.min(F.col("slot") * self.block_words + F.col("place")).alias(
            "first"
        )
        occurrences = (
            self.pieces.groupBy("row", "epoch")
            .agg(first_position, F.sum("length").alias("taken"))
            .join(self.sizes, "row")
        )
        join_key = unique_column_name(self.documents, "content")
        occurrences = occurrences.filter(2 * F.col("taken") >= F.col("size")).select(
            "content", "first", "epoch"
        )
        deduplicated = self.documents.withColumn(
            join_key, _content(self.documents)
        ).dropDuplicates([join_key])
        return (
            deduplicated.drop(position_col, epoch_col)
            .join(occurrences.toDF(join_key, position_col, epoch_col), join_key)
            .drop(join_key)
        )

    def whole_documents(self) -> DataFrame:
        """Return :meth:`scheduled_documents` in schedule order, with only the input columns.

        The order is not preserved on write.
        """
        position_col, epoch_col = (
            unique_column_name(self.documents, name) for name in ("position", "epoch")
        )
        return (
            self.scheduled_documents(position_col, epoch_col)
            .orderBy(position_col)
            .drop(position_col, epoch_col)
        )


def plan_mix(
    documents: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``documents``, which must have ``doc_id``, ``source`` and ``text`` columns. Sizes are word counts.

    ``weight`` may reference ``source``, ``source_size`` and ``source_rank`` (zero-based, in code point order, nulls
    last). The word budget is allocated in proportion to weight. If a source is capped by ``max_epochs``, its
    shortfall is redistributed to the others by weight. Each source contributes its target rounded to the nearest
    word. Sources with non-positive weights are not sampled.

    A null source is treated as a regular source. Null or blank text has size 0 and is never sampled. Duplicate rows
    and rows with null IDs count as separate documents, and empty input gives an empty mix. The result is
    deterministic for the same rows and seed, regardless of partitioning. Long texts span multiple blocks, and
    additional columns may have any name. Only the sources table (one row per source) is processed in a single task.
    """
    work_dir = new_folder_path(documents.sparkSession, "mix")
    sizes = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        _content(documents).alias("content"),
        F.struct("source").alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
    )
    sizes = materialize_parquet(sizes, work_dir, "sizes")
    sources = materialize_parquet(
        _add_quotas(
            _allocate_word_targets(sizes, weight, settings), settings.block_words
        ),
        work_dir,
        "sources",
    )
    sizes = sizes.join(broadcast_if_small(sources), "origin")
    segments = _split_into_blocks(sizes, settings).join(
        _schedule_slots(sources), ["source_rank", "block"]
    )
    segments = segments.select(
        "slot", "place", "row", "doc_id", "epoch", "start", "length"
    )
    return MixPlan(documents, sizes, segments, settings.block_words)


def _content(documents: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a row hash. Wrapping them in a struct makes the key null-safe."""
    string_cols = [quoted_col(name).cast("string") for name in documents.columns]
    return F.struct(
        "doc_id", F.xxhash64(*string_cols, *map(F.isnull, string_cols)).alias("hash")
    )


def _allocate_word_targets(
    sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget across sources using closed-form water-filling.

    Sources saturate in order of capacity per unit weight. Assuming a prefix of them is saturated gives a candidate
    rate: the remaining budget divided by the remaining weight. The actual rate is the maximum of these candidates.
    """
    sources = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.first("origin.source").alias("source")
    )
    sources = sources.withColumn(
        "source_rank",
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
    )
    sources = sources.withColumn(
        "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    )
    capacity = F.col("source_size") * settings.max_epochs
    global_window = Window.partitionBy()
    prefix_window = Window.orderBy(
        F.try_divide(capacity, F.col("weight")).asc_nulls_last(), "source_rank"
    )
    suffix_window = Window.orderBy(
        F.try_divide(capacity, F.col("weight")).desc_nulls_first(),
        F.desc("source_rank"),
    )
    remaining_budget = F.sum("source_size").over(global_window) * settings.share - (
        F.sum(capacity).over(prefix_window) - capacity
    )
    candidate_rates = sources.withColumn(
        "rate", F.try_divide(remaining_budget, F.sum("weight").over(suffix_window))
    )
    rate = F.coalesce(F.max("rate").over(global_window), F.lit(0.0))
    return candidate_rates.withColumn(
        "target", F.least(capacity, rate * F.col("weight"))
    ).drop("rate")


def _add_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and sequence point range, given by ``first_point`` and the count ``points``."""
    sources = sources.withColumn("quota", F.round("target").cast("bigint"))
    sources = sources.withColumn("points", F.ceil(F.col("quota") / block_words))
    return sources.withColumn(
        "first_point",
        F.sum("points").over(Window.orderBy("source_rank")) - F.col("points"),
    )


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Return each ``slot`` with its source and ``block`` index, which is its rank among that source's slots.

    Points beyond the last source's range are unassigned, so slot numbers increase but are not contiguous.
    """
    num_bits = ((sources.agg(F.sum("points")).first()[0] or 1) - 1).bit_length()
    reversed_bits = (
        F.shiftleft(F.shiftright("slot", bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    points = sources.sparkSession.range(1 << num_bits).toDF("slot")
    points = points.withColumn(
        "point", reduce(Column.bitwiseOR, reversed_bits, F.lit(0).cast("bigint"))
    )
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("points") - 1
    source_buckets = sources.filter(F.col("points") > 0).withColumn(
        "span", _explode_range_buckets(first_point, last_point, POINTS_PER_SPAN)
    )
    assignments = points.withColumn(
        "span", F.floor(F.col("point") / POINTS_PER_SPAN)
    ).join(source_buckets, "span")
    assignments = assignments.filter(
        F.col("point").between(first_point, last_point)
    ).select("slot", "source_rank")
    return with_position(assignments, ["source_rank"], ["slot"], "block")


def _split_into_blocks(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate at the quota and split documents at block boundaries."""
    epochs = _explode_range_buckets(F.lit(0), F.col("quota") - 1, F.col("source_size"))
    occurrences = sizes.filter((F.col("size") > 0) & (F.col("quota") > 0)).withColumn(
        "epoch", epochs
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "epoch", "content")
    occurrences = occurrences.select(
        "source_rank", "quota", "row", "doc_id", "size", "epoch", sort_key.alias("draw")
    )
    occurrences = with_exclusive_running_total(
        occurrences, ["source_rank"], ["epoch", "draw", "row"], F.col("size"), "begin"
    )

    doc_start = F.col("begin")
    doc_end = F.least(F.col("begin") + F.col("size"), "quota")
    segments = occurrences.filter(doc_start < doc_end).withColumn(
        "block", _explode_range_buckets(doc_start, doc_end - 1, settings.block_words)
    )
    block_start = F.col("block") * settings.block_words
    segment_start = F.greatest(doc_start, block_start)
    segment_end = F.least(doc_end, block_start + settings.block_words)
    return segments.withColumns(
        {
            "place": segment_start - block_start,
            "start": segment_start - doc_start,
            "length": segment_end - segment_start,
        }
    )


def _explode_range_buckets(first: Column, last: Column, width: Column | int) -> Column:
    """Emit one row per bucket of size ``width`` that overlaps the inclusive range from ``first`` to ``last``."""
    return F.explode(F.sequence(F.floor(first / width), F.floor(last / width)))
