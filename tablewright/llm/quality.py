"""Quality filtering by the likelihood ratio of a text under a trusted corpus versus the raw corpus.

Both corpora are modelled as multinomials over hashed n-grams, as in "Data Selection for Language Models via
Importance Resampling" (Xie et al., 2023). A fixed threshold replaces resampling, so each document is judged
deterministically and independently of the others. Each word starts three n-grams: its unigram, its bigram
with the next word, and the bigram of their word shapes, such as ``Aa,`` or ``A!!``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    mark_run_starts,
    splitmix64,
    lengths_to_offsets,
    pack_binary,
    sorted_distinct,
    unpack_binary,
)
from tablewright.llm.relational import with_membership
from tablewright.llm.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    sanitise_text,
    with_computed_columns,
)
from tablewright.llm.words import EncodedWords, hash_strings

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
# Smoothing prior: a bucket needs about this many n-grams before its trusted probability departs from the raw one.
PRIOR_COUNT = 20

METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    log_ratio double"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count, percentage of repeated words and log ratio that a document must meet.

    A log ratio of 0 means equally likely under both corpora. The default allows a small margin below that.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1


def train_log_ratios(
    documents: DataFrame, trusted_ids: DataFrame, buckets: int = 1 << 16
) -> np.ndarray:
    """Return ln(trusted probability / raw probability) for each bucket, counted over all ``documents``.

    The raw corpus is all rows, and the trusted corpus is the rows whose ``doc_id`` is in ``trusted_ids``.
    If the trusted corpus has no words, all log ratios are 0, so only the base rules reject documents.
    """
    texts = documents.select("doc_id", sanitise_text().alias("text"))
    texts = with_membership(texts, trusted_ids, "doc_id", "trusted").drop("doc_id")
    counts = map_partitions(
        texts,
        partial(_count_buckets, buckets=buckets),
        "bucket int, raw bigint, trusted bigint",
    )
    totals = counts.groupBy("bucket").sum("raw", "trusted").toArrow()
    raw, trusted = np.zeros((2, buckets))
    bucket_ids, raw_counts, trusted_counts = (
        column.to_numpy() for column in totals.columns
    )
    raw[bucket_ids], trusted[bucket_ids] = raw_counts, trusted_counts

    raw_probs = (raw + 1 / buckets) / (raw.sum() + 1)
    trusted_probs = (
        raw_probs * (trusted + PRIOR_COUNT) / (raw_probs * trusted.sum() + PRIOR_COUNT)
    )
    return np.log(trusted_probs / trusted_probs.sum() / raw_probs)


def evaluate_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter flags for each row's ``text``. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.
    - ``base_failed``: whether the text is too short or too repetitive.
    - ``kept``: whether the text passes the base rules and its log ratio is at least the threshold.

    All metrics are 0 for null or blank text. Identical texts get identical results, and empty input gives empty
    output. Texts are never truncated, and the added columns replace input columns with the same names.
    """
    metrics_df = with_computed_columns(
        documents,
        sanitise_text(),
        partial(_compute_metrics, log_ratios=log_ratios),
        METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= rules.min_log_ratio),
        }
    )


def _count_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[Columns]:
    raw, trusted = np.zeros((2, buckets), np.int64)
    for batch in slice_batches(batches):
        words = EncodedWords.split(batch["text"])
        is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)[words.owners]
        for bucket_ids in _gram_buckets(words, hash_strings(words.distinct), buckets):
            raw += np.bincount(bucket_ids, minlength=buckets)
            trusted += np.bincount(bucket_ids[is_trusted], minlength=buckets)
    used_buckets = np.flatnonzero(raw)
    yield used_buckets, raw[used_buckets], trusted[used_buckets]


def _compute_metrics(texts: pa.Array, log_ratios: np.ndarray) -> Columns:
    words = EncodedWords.split(texts)
    hashes = hash_strings(words.distinct)
    word_bytes, offsets = unpack_binary(words.distinct, np.uint8)
    symbol_counts = np.diff(
        lengths_to_offsets(np.isin(word_bytes, list(SYMBOLS)))[offsets]
    )
    ratios = np.mean(
        [
            log_ratios[bucket_ids]
            for bucket_ids in _gram_buckets(words, hashes, len(log_ratios))
        ],
        axis=0,
    )
    return (
        words.counts,
        words.total(pc.utf8_length(words.distinct).to_numpy()[words.codes]),
        words.total(symbol_counts[words.codes]),
        _count_duplicate_lines(texts),
        words.total(_mark_repeated_words(words, hashes)),
        words.total(ratios) / np.maximum(words.counts, 1),
    )


def _gram_buckets(
    words: EncodedWords, hashes: np.ndarray, buckets: int
) -> list[np.ndarray]:
    """Return the hash buckets of the unigram, bigram and shape bigram that start at each word."""
    shapes = _word_shapes(words.distinct).dictionary_encode()
    shape_hashes = splitmix64(hash_strings(shapes.dictionary))[
        shapes.indices.to_numpy()
    ]
    features = [
        hashes[words.codes],
        words.window_hashes(hashes, 2),
        words.window_hashes(shape_hashes, 2),
    ]
    return [(gram_hashes % buckets).astype(np.int64) for gram_hashes in features]


def _word_shapes(words: pa.Array) -> pa.Array:
    """Collapse each run of digits to ``0``, of ASCII uppercase letters to ``A``, and of other letters to ``a``."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last, char_class in (b"090", b"AZA", b"aza", b"\x80\xffa"):
        char_classes[first : last + 1] = char_class
    word_bytes, offsets = unpack_binary(words, np.uint8)
    word_bytes = char_classes[word_bytes]
    keep_mask = mark_run_starts(word_bytes) | ~np.isin(word_bytes, list(b"0Aa"))
    keep_mask[offsets[:-1]] = True
    return pack_binary(word_bytes[keep_mask], lengths_to_offsets(keep_mask)[offsets])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = EncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    distinct_lines = sorted_distinct(
        lines.owners[has_word] << 32 | lines.codes[has_word]
    )
    return lines.total(has_word) - np.bincount(
        distinct_lines >> 32, minlength=len(texts)
    )


def _mark_repeated_words(words: EncodedWords, hashes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WIDTH)
    windows = (
        words.window_hashes(hashes, REPEAT_WIDTH) + words.owners.view(np.uint64)
    )[starts]
    _, inverse, occurrences = np.unique(
        windows, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[occurrences[inverse] > 1, None] + np.arange(REPEAT_WIDTH)] = True
    return is_repeated
