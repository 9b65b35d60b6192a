"""Align two tokenizations of the same texts, for cross-tokenizer distillation or tokenizer transfer.

Both tokenizers encode the text with a leading space. Token end offsets (in bytes) shared by both tokenizations
split the tokens into *groups*, and two tokens with overlapping byte ranges form a *link*. Both are computed by a
single galloping intersection of the two lists of end offsets. Corpus-wide link counts show which token ids
correspond across the two vocabularies.

If both tokenizers end a token at every word boundary, each task aligns a word once and caches the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    sorted_distinct,
    unpack_binary,
)
from tablewright.llm.galloping import EndOffsetLists, intersect_intervals
from tablewright.llm.relational import quoted_col, with_struct_fields
from tablewright.llm.tasks import (
    Columns,
    map_partitions,
    slice_by_size,
    sanitise_text,
    with_computed_columns,
)
from tablewright.llm.vocabularies import Encoder, Vocabulary
from tablewright.llm.words import EncodedWords
from tablewright.workspace import new_folder_path, materialize_parquet

ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"
# At 17 bytes per pair, this caps the broadcast counts at 18 MB per task.
MAX_BROADCAST_PAIRS = 1 << 20

_WORDS_PER_CALL = 8192
# Size limit of the per-task alignment cache. New words are not cached if they would exceed it.
_MEMORY_BYTES = 48 << 20
# UTF-8 lead bytes of all non-ASCII whitespace and of the SentencePiece space marker.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def align_tokens(
    documents: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> DataFrame:
    """Align each row's ``text``, adding ``groups``, ``links``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``; :func:`parse_groups` parses it into arrays. ``links``
    holds the A id and B id of each link, in text order, as little-endian unsigned 32-bit integers.

    A text gets zero counts and empty values if it is null or empty, or if either tokenizer's tokens do not
    reproduce it exactly. Texts are never truncated, identical texts get identical results, and empty input gives
    empty output. The added columns overwrite input columns with the same names.
    """
    return with_computed_columns(
        documents, sanitise_text(), _Aligner(vocab_a, vocab_b), ALIGNMENT_SCHEMA
    )


def parse_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return F.split(F.substring_index(group, "|", side), ",").cast("array<int>")

    group_strings = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        group_strings,
        lambda group: F.struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each linked (``a_id``, ``b_id``) pair with its total ``count`` and an ``is_best`` flag.

    ``is_best`` marks the most frequent pair for each B id, including ties. Links are pre-aggregated within each
    task, so even a hot pair is shuffled only once per task.
    """
    counts = map_partitions(
        aligned.select("links"), _count_pairs, "pair bigint, count bigint"
    )
    counts = counts.groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.selectExpr(
        "int(pair & 4294967295) AS a_id", "int(shiftright(pair, 32)) AS b_id", "count"
    )
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ``links`` with ``n_best`` (links marked best in ``counts``) and ``count_sum`` (sum of link counts).

    Up to ``max_broadcast_pairs`` frequent pairs are broadcast for a map-side lookup. Any remaining pairs are
    joined; each is too rare to cause skew. Links missing from ``counts`` contribute nothing, and rows without
    links get zeros.
    """
    spark = aligned.sparkSession
    folder = new_folder_path(aligned.sparkSession, "links")
    counts = counts.selectExpr(
        "shiftleft(bigint(b_id), 32) | a_id AS pair", "count", "is_best"
    )
    counts = materialize_parquet(counts, folder, "counts")
    n_pairs, n_links = counts.agg(F.count("*"), F.sum("count")).first()
    max_rare_count = (
        n_links // max_broadcast_pairs if n_pairs > max_broadcast_pairs else 0
    )
    frequent_pairs = (
        counts.filter(F.col("count") > max_rare_count).toArrow().sort_by("pair")
    )
    broadcast_counts = spark.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_pairs.columns]
    )

    passthrough = F.struct(
        *(quoted_col(name) for name in aligned.columns if name != "links")
    )
    scored = with_computed_columns(
        aligned.select(passthrough.alias("others"), "links"),
        F.col("links"),
        lambda links: _look_up_link_counts(links, *broadcast_counts.value),
        "n_best bigint, count_sum bigint, rare array<bigint>",
    ).drop("links")
    if max_rare_count:
        scored = materialize_parquet(
            scored.withColumn("row", F.monotonically_increasing_id()), folder, "scored"
        )
        scored = _add_rare_link_scores(
            scored, counts.filter(F.col("count") <= max_rare_count)
        )
    result = scored.select("others.*", F.struct("n_best", "count_sum").alias("links"))
    return with_struct_fields(result, F.col("links")).drop("links")


@dataclass(frozen=True)
class _WordTokens:
    """Tokens per word: word ``i`` has ``ids[offsets[i]:offsets[i + 1]]``; ``widths`` holds token byte lengths."""

    ids: np.ndarray
    widths: np.ndarray
    offsets: np.ndarray

    def of_words(self, word_mask: np.ndarray) -> _WordTokens:
        """Keep the tokens of the words in ``word_mask``; all other words get empty token lists."""
        counts = np.diff(self.offsets)
        token_mask = np.repeat(word_mask, counts)
        return _WordTokens(
            self.ids[token_mask],
            self.widths[token_mask],
            lengths_to_offsets(counts * word_mask),
        )

    def ends(self) -> EndOffsetLists:
        return EndOffsetLists(np.cumsum(self.widths, dtype=np.int64), self.offsets)

    def spell_groups(self, last_token_indices: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(
                pa.array(self.ids).cast(pa.string()),
                np.append(0, last_token_indices + 1),
            ),
            ",",
        )


@dataclass
class _Aligner:
    """Aligns batches of texts. The tokenizers are loaded lazily inside the task."""

    a: Vocabulary
    b: Vocabulary
    known: pa.RecordBatch | None = None

    @cached_property
    def _encoders(self) -> list[tuple[Vocabulary, Encoder]]:
        return [
            (vocabulary, vocabulary.open_encoder()) for vocabulary in (self.a, self.b)
        ]

    def __call__(self, texts: pa.Array) -> Columns:
        words = _split_space_prefixed_words(
            texts, self.a.encodes_words_apart and self.b.encodes_words_apart
        )
        cached = self._align(words.distinct[:0]) if self.known is None else self.known
        cache_indices = (
            pc.index_in(words.distinct, cached["word"]).fill_null(-1).to_numpy()
        )
        aligned = pa.concat_batches(
            [cached, self._align(words.distinct.filter(cache_indices < 0))]
        )
        self.known = aligned if aligned.nbytes <= _MEMORY_BYTES else cached
        codes = np.where(
            cache_indices < 0,
            len(cached) + np.cumsum(cache_indices < 0) - 1,
            cache_indices,
        )[words.codes]

        sizes = [
            aligned[name].to_numpy() for name in ("n_a", "n_b", "n_groups", "n_links")
        ]
        is_fully_aligned = _segment_sums(sizes[0][codes] == 0, words.offsets) == 0
        codes, offsets = codes[
            np.repeat(is_fully_aligned, words.counts)
        ], lengths_to_offsets(words.counts * is_fully_aligned)
        groups, links = (
            to_list_array(aligned[name].take(codes), offsets)
            for name in ("groups", "links")
        )
        return (
            *(_segment_sums(size[codes], offsets) for size in sizes),
            pc.binary_join(groups, ";"),
            pc.binary_join(links, b""),
        )

    def _align(self, words: pa.Array) -> pa.RecordBatch:
        """Compute the alignment columns per ``word``. Words that either tokenizer encodes lossily get no tokens."""
        (tokens_a, is_lossless_a), (tokens_b, is_lossless_b) = (
            _encode(words, *encoder) for encoder in self._encoders
        )
        tokens_a, tokens_b = (
            tokens.of_words(is_lossless_a & is_lossless_b)
            for tokens in (tokens_a, tokens_b)
        )
        shared_ends, overlaps = intersect_intervals(tokens_a.ends(), tokens_b.ends())
        group_offsets, link_offsets = (
            np.searchsorted(matches[0], tokens_a.offsets)
            for matches in (shared_ends, overlaps)
        )
        groups = pc.binary_join_element_wise(
            tokens_a.spell_groups(shared_ends[0]),
            tokens_b.spell_groups(shared_ends[1]),
            "|",
        )
        groups = pc.binary_join(to_list_array(groups, group_offsets), ";")
        links = pack_binary(
            np.column_stack(
                [tokens_a.ids[overlaps[0]], tokens_b.ids[overlaps[1]]]
            ).ravel(),
            2 * link_offsets,
        )
        offsets_by_column = {
            "n_a": tokens_a.offsets,
            "n_b": tokens_b.offsets,
            "n_groups": group_offsets,
            "n_links": link_offsets,
        }
        sizes = {
            name: np.diff(offsets).astype(np.int32)
            for name, offsets in offsets_by_column.items()
        }
        return pa.record_batch(
            {"word": words, **sizes, "groups": groups, "links": links}
        )


def _split_space_prefixed_words(texts: pa.Array, split_words: bool) -> EncodedWords:
    """Prefix non-empty texts with a space and, if ``split_words``, split before each space that follows a word.

    A trailing space stays attached to its word: on its own, it would be an empty text to a tokenizer that adds a
    prefix space.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    content, offsets = unpack_binary(prefixed, np.uint8)
    spaces = (
        np.flatnonzero(content[1:] == ord(" ")) + 1
        if split_words
        else np.empty(0, np.int64)
    )
    prev_starts = spaces - 1
    for _ in range(3):
        prev_starts -= (content[prev_starts] & 0xC0) == 0x80
    is_text_end = np.zeros(len(content) + 1, bool)
    is_text_end[offsets] = True
    follows_word = (
        (content[prev_starts] > ord(" "))
        & ~np.isin(content[prev_starts], _WHITESPACE_LEAD_BYTES)
        & ~is_text_end[spaces + 1]
    )
    word_offsets = sorted_distinct(np.concatenate([offsets, spaces[follows_word]]))
    encoded = pack_binary(content, word_offsets).view(pa.string()).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def _encode(
    words: pa.Array, vocabulary: Vocabulary, encoder: Encoder
) -> tuple[_WordTokens, np.ndarray]:
    """Return the tokens of ``words`` and a mask of the words that their tokens reproduce exactly."""
    ids = [np.empty(0, "<u4")]
    counts = [np.empty(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        encoded = encoder(
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
        counts.append(np.fromiter(map(len, encoded), np.int64))
    ids = np.concatenate(ids)
    offsets = lengths_to_offsets(np.concatenate(counts))
    content, byte_offsets = unpack_binary(vocabulary.token_bytes.take(ids), np.uint8)
    is_lossless = pc.equal(
        pack_binary(content, byte_offsets[offsets]), words.view(pa.binary())
    )
    return _WordTokens(ids, np.diff(byte_offsets), offsets), is_lossless.to_numpy(
        zero_copy_only=False
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in slice_by_size(batch["links"]):
            yield pc.value_counts(
                unpack_binary(batch["links"][row_slice], "<i8")[0]
            ).flatten()


def _look_up_link_counts(
    links: pa.Array, pairs: np.ndarray, counts: np.ndarray, is_best: np.ndarray
) -> Columns:
    """Score each row's links against the sorted ``pairs`` lookup, and also return its unmatched links."""
    link_keys, offsets = unpack_binary(links, "<i8")
    encoded = pa.array(link_keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    pair_indices = np.searchsorted(pairs, distinct_keys)
    is_matched = pair_indices < np.searchsorted(pairs, distinct_keys, "right")
    scores = np.zeros((2, len(distinct_keys)), np.int64)
    scores[:, is_matched] = (
        is_best[pair_indices[is_matched]],
        counts[pair_indices[is_matched]],
    )
    unmatched = np.flatnonzero(~is_matched[codes])
    return *(_segment_sums(score[codes], offsets) for score in scores), to_list_array(
        link_keys[unmatched], np.searchsorted(unmatched, offsets)
    )


def _add_rare_link_scores(scored: DataFrame, counts: DataFrame) -> DataFrame:
    rare_links = scored.select("row", F.explode("rare").alias("pair")).join(
        counts, "pair"
    )
    rare_scores = rare_links.groupBy("row").agg(
        F.count_if("is_best").alias("more_best"), F.sum("count").alias("more_counts")
    )
    totals = {
        "n_best": F.expr("n_best + nvl(more_best, 0)"),
        "count_sum": F.expr("count_sum + nvl(more_counts, 0)"),
    }
    return scored.join(rare_scores, "row", "left").withColumns(totals)
