"""Compute exact counts of frequent terms per language and source, shuffling digests instead of strings.

The texts are scanned three times, and each task pre-aggregates its results before the shuffle:

1. Compute each digest's document frequency. This is an upper bound on the document frequency of any term that
   hashes to it, so digests below the threshold can safely be pruned. Most digests are dropped here.
2. Find the minimum and maximum string for each remaining digest. If they are equal, the digest maps to one term.
3. Count the occurrences of those digests per source.

A digest whose minimum and maximum differ has a hash collision. Only then are the texts scanned again, and only the
colliding terms are counted by string and distinguished by a ``variant`` number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    mark_run_starts,
    splitmix64,
    pack_binary,
    unpack_binary,
)
from tablewright.llm.relational import broadcast_if_small
from tablewright.llm.tasks import Columns, map_partitions, slice_batches, sanitise_text
from tablewright.llm.words import EncodedWords, hash_strings
from tablewright.workspace import new_folder_path, materialize_parquet

DIGEST_KEY_COLUMNS = ["lang_no", "digest"]
TERM_KEY_COLUMNS = [*DIGEST_KEY_COLUMNS, "variant"]

# The bitmap filter grows with the digest count, up to 8 MiB. A later join removes its false positives.
_SIEVE_BITS_PER_DIGEST = 64
_MAX_SIEVE_WORDS = 1 << 20
_ROWS_PER_MERGE = 1 << 20
# Lowercases A-Z and replaces non-letter ASCII characters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(0x100)
).lower()


@dataclass(frozen=True)
class TermCounts:
    groups: DataFrame
    """Distinct ``lang`` and ``source`` pairs, with their group id (``group``) and language id (``lang_no``)."""
    terms: DataFrame
    """The ``TERM_KEY_COLUMNS`` and ``term`` string of each frequent term."""
    counts: DataFrame
    """The nonzero ``count`` for each ``TERM_KEY_COLUMNS`` and ``group`` combination. Has no string columns."""


def count_terms(
    documents: DataFrame, min_documents: int, digest_bits: int = 64
) -> TermCounts:
    """Count, by ``lang`` and ``source``, the terms found in at least ``min_documents`` documents of their language.

    A term is a run of ASCII letters and non-ASCII characters in ``text``, with A-Z lowercased. Nulls in all three
    columns are treated as empty strings, and no other column is read. Texts are not truncated, rows are not
    deduplicated, and empty input produces empty tables. ``digest_bits`` does not affect the results.
    """
    folder = new_folder_path(documents.sparkSession, "terms")
    texts = documents.select(
        *(sanitise_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    groups = materialize_parquet(_assign_group_ids(texts), folder, "groups")
    texts = texts.join(broadcast_if_small(groups), ["lang", "source"]).select(
        "lang_no", "group", "text"
    )

    def scan_terms(*columns: str, bitmap: Broadcast | None = None) -> DataFrame:
        schema = ", ".join(
            f"{name} {'string' if name == 'term' else 'bigint'}" for name in columns
        )
        return map_partitions(
            texts,
            lambda batches: _merge_partial_counts(
                _compute_partial_counts(batches, columns, digest_bits, bitmap)
            ),
            schema,
        )

    doc_frequencies = (
        scan_terms(*DIGEST_KEY_COLUMNS, "documents")
        .groupBy(*DIGEST_KEY_COLUMNS)
        .agg(F.sum("documents").alias("documents"))
    )
    frequent_digests = materialize_parquet(
        doc_frequencies.filter(F.col("documents") >= min_documents).select(
            *DIGEST_KEY_COLUMNS
        ),
        folder,
        "frequent",
    )
    bitmap = _broadcast_digest_bitmap(frequent_digests)
    term_bounds = (
        scan_terms(*DIGEST_KEY_COLUMNS, "term", bitmap=bitmap)
        .groupBy(*DIGEST_KEY_COLUMNS)
        .agg(F.min("term"), F.min("term") != F.max("term"))
    )
    digest_terms = materialize_parquet(
        term_bounds.toDF(*DIGEST_KEY_COLUMNS, "term", "collided").join(
            frequent_digests, DIGEST_KEY_COLUMNS, "semi"
        ),
        folder,
        "spelled",
    )

    terms = digest_terms.filter("NOT collided").select(
        *DIGEST_KEY_COLUMNS, F.lit(0).alias("variant"), "term"
    )
    counts = (
        scan_terms(*DIGEST_KEY_COLUMNS, "group", "count", bitmap=bitmap)
        .groupBy(*DIGEST_KEY_COLUMNS, "group")
        .agg(F.sum("count").alias("count"))
    )
    counts = counts.join(broadcast_if_small(terms.drop("term")), DIGEST_KEY_COLUMNS)
    if not (collisions := digest_terms.filter("collided")).isEmpty():
        resolved_counts = materialize_parquet(
            _resolve_digest_collisions(scan_terms, collisions, min_documents),
            folder,
            "split",
        )
        terms = terms.unionByName(resolved_counts.select(terms.columns).distinct())
        counts = counts.unionByName(resolved_counts.select(counts.columns))
    return TermCounts(groups, terms, materialize_parquet(counts, folder, "counts"))


def _assign_group_ids(texts: DataFrame) -> DataFrame:
    """Assign group and language ids. Sorting keeps the ids deterministic across task retries."""
    groups = (
        texts.select("lang", "source").distinct().sortWithinPartitions("lang", "source")
    )
    groups = groups.withColumn("group", F.monotonically_increasing_id())
    return groups.withColumn("lang_no", F.min("group").over(Window.partitionBy("lang")))


def _resolve_digest_collisions(
    scan_terms: Callable[..., DataFrame], collisions: DataFrame, min_documents: int
) -> DataFrame:
    """Count colliding terms by string, and assign each frequent term a ``variant`` number within its digest."""
    counts = scan_terms(
        *DIGEST_KEY_COLUMNS,
        "term",
        "group",
        "documents",
        "count",
        bitmap=_broadcast_digest_bitmap(collisions),
    )
    aggregations = [F.sum(name).alias(name) for name in ("documents", "count")]
    counts = (
        counts.groupBy(*DIGEST_KEY_COLUMNS, "term", "group")
        .agg(*aggregations)
        .join(collisions, DIGEST_KEY_COLUMNS, "semi")
    )
    doc_frequency = F.sum("documents").over(
        Window.partitionBy(*DIGEST_KEY_COLUMNS, "term")
    )
    frequent_terms = counts.withColumn("documents", doc_frequency).filter(
        F.col("documents") >= min_documents
    )
    return frequent_terms.withColumn(
        "variant",
        F.dense_rank().over(Window.partitionBy(*DIGEST_KEY_COLUMNS).orderBy("term")),
    )


def _broadcast_digest_bitmap(digests: DataFrame) -> Broadcast:
    """Broadcast a size-bounded bitmap filter with the bit for each digest set."""
    num_words = min(
        digests.count() * _SIEVE_BITS_PER_DIGEST // 64 + 1, _MAX_SIEVE_WORDS
    )
    word_index = F.expr(f"shiftrightunsigned(digest, 6) % {num_words} AS word")
    nonzero_words = (
        digests.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(digest & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return digests.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
    columns: tuple[str, ...],
    digest_bits: int,
    bitmap: Broadcast | None,
) -> Iterator[pa.Table]:
    """Aggregate each slice of texts by term and language, or by term and group if ``columns`` includes ``group``."""
    for batch in slice_batches(batches):
        batch = batch.sort_by([("lang_no", "ascending"), ("group", "ascending")])
        text_bytes, offsets = unpack_binary(batch["text"], np.uint8)
        normalized_bytes = np.frombuffer(
            text_bytes.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
        )
        words = EncodedWords.split(
            pack_binary(normalized_bytes, offsets).view(pa.string())
        )

        occurrences = np.sort(words.codes.astype(np.int64) << 32 | words.owners)
        codes, row_indices = occurrences >> 32, occurrences & 0xFFFFFFFF
        group_keys = batch["group" if "group" in columns else "lang_no"].to_numpy()
        run_starts = np.flatnonzero(
            mark_run_starts(codes) | mark_run_starts(group_keys[row_indices])
        )
        result = {
            name: batch[name].to_numpy()[row_indices[run_starts]]
            for name in ("lang_no", "group")
        }
        result["count"] = np.diff(run_starts, append=len(occurrences))
        result["documents"] = np.add.reduceat(
            mark_run_starts(occurrences), run_starts, dtype=np.int64
        )
        result["term"] = codes[run_starts]
        digests = splitmix64(
            hash_strings(words.distinct)[result["term"]]
            + splitmix64(result["lang_no"].astype(np.uint64))
        )
        digests >>= np.uint64(64 - digest_bits)
        result["digest"] = digests.view(np.int64)

        if bitmap is not None:
            in_bitmap = (
                bitmap.value[(digests >> 6) % len(bitmap.value)] >> (digests & 63) & 1
            ).astype(bool)
            result = {name: result[name][in_bitmap] for name in columns}
        yield pa.table(
            {
                name: (
                    words.distinct.take(result[name])
                    if name == "term"
                    else result[name]
                )
                for name in columns
            }
        )


def _merge_partial_counts(partial_counts: Iterator[pa.Table]) -> Iterator[Columns]:
    """Sum the partial counts of several slices in Arrow, which is much cheaper than aggregating them as Spark rows."""
    for first_table in partial_counts:
        tables = [first_table]
        while (
            sum(map(len, tables)) < _ROWS_PER_MERGE
            and (table := next(partial_counts, None)) is not None
        ):
            tables.append(table)
        sum_columns = [
            name for name in first_table.column_names if name in ("documents", "count")
        ]
        grouped = pa.concat_tables(tables).group_by(
            first_table.drop_columns(sum_columns).column_names, use_threads=False
        )
        merged = grouped.aggregate([(name, "sum") for name in sum_columns])
        yield [
            merged[f"{name}_sum" if name in sum_columns else name]
            for name in first_table.column_names
        ]
