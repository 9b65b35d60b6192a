"""Language identification using one interpolated Kneser-Ney character model per language.

A model predicts the lowercased letters of each word and the word boundary. Digits and punctuation only act as
separators, so markup does not determine the language. A text is assigned the language with the lowest
cross-entropy in bits per character, and is rejected if that is far above the typical value for the language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata
from tablewright.llm.kneser_ney import (
    GRAMS_PER_SHARD,
    CharacterNgramModel,
    GramKeys,
    estimate_models,
    hash_rows,
)
from tablewright.llm.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    sanitise_text,
    with_computed_columns,
)
from tablewright.llm.words import EncodedWords
from tablewright.workspace import staging_folder, materialize_parquet

UNDETERMINED = "und"
# One in this many training texts is held out from the models used to calibrate the rejection thresholds.
CALIBRATION_FOLDS = 8
# Text length, in characters, at which cross-entropy varies as much from sampling noise as from topic.
RELIABLE_TEXT_LENGTH = 200
# Small calibration sets estimate the tail poorly, so the margin is widened by up to this many bits per character.
UNCERTAINTY_BITS = 1.0
WORD_BOUNDARY = ord(" ")

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, cross_entropy double, n_predicted bigint"


@dataclass(frozen=True)
class LanguageModel:
    """``usual_bits`` is the median cross-entropy of the language's texts, and ``margin_bits`` the allowed excess."""

    characters: CharacterNgramModel
    usual_bits: float = 0.0
    margin_bits: float = np.inf


def train_language_models(
    labelled_df: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    grams_per_shard: int = GRAMS_PER_SHARD,
) -> dict[str, LanguageModel]:
    """Train one model per ``lang`` on the ``text`` column. Rows with a null language or no letters are ignored.

    All texts are counted, including duplicates, and no n-grams are pruned. Models are stored in the shared folder,
    in files of about ``grams_per_shard`` n-grams; the returned objects only reference those files.

    Each language's margin is calibrated to reject at most ``false_rejection_rate`` of its held-out texts. A language
    with no held-out texts uses the most permissive threshold of the others; if none has any, nothing is rejected.
    """
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    examples = labelled_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"),
        sanitise_text().alias("text"),
        is_held_out.alias("held"),
    )
    full_models, calibration_models = _train_character_models(
        examples, order, grams_per_shard
    )
    uncalibrated = {
        language: LanguageModel(model) for language, model in calibration_models.items()
    }
    thresholds = _calibrate(
        identify_languages(examples.filter("held"), uncalibrated), false_rejection_rate
    )
    fallback = max(
        thresholds.values(), key=lambda threshold: sum(threshold.values()), default={}
    )
    return {
        language: LanguageModel(model, **thresholds.get(language, fallback))
        for language, model in full_models.items()
    }


def identify_languages(
    documents: DataFrame, models: dict[str, LanguageModel]
) -> DataFrame:
    """Predict the language of each row's ``text`` and add the following columns.

    - ``lang_pred``: the language with the lowest cross-entropy; ties go to the name that sorts first.
    - ``cross_entropy``: bits per character under that language, averaged over ``n_predicted`` characters.
    - ``rejected``: whether the text fits even the best language too poorly to trust the prediction.
    - ``score``: from 0 to 1, the confidence in that language relative to the others, times its goodness of fit.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected. If there are no models, every
    text is ``und`` with score 0, but texts with letters are not rejected, as there is no evidence against them.
    Texts are read in full regardless of length, and the added columns replace input columns with the same names.
    """
    return with_computed_columns(
        documents,
        sanitise_text(),
        partial(_predict, models=dict(sorted(models.items()))),
        PREDICTION_SCHEMA,
    )


def _train_character_models(
    examples: DataFrame, order: int, grams_per_shard: int
) -> list[dict[str, CharacterNgramModel]]:
    """Return per-language models trained with and without the held-out texts, counting n-grams only once."""
    schema = "lang string, gram string, count bigint, held bigint"
    counts = map_partitions(
        examples, partial(_count_grams, order=order), schema
    ).groupBy("lang", "gram")
    count_exprs = {"whole:": F.sum("count"), "trial:": F.sum("count") - F.sum("held")}
    with staging_folder(examples.sparkSession) as folder:
        counts = materialize_parquet(
            counts.agg(*(total.alias(prefix) for prefix, total in count_exprs.items())),
            folder,
            "counts",
        )
        counts = counts.unpivot(
            ["lang", "gram"], list(count_exprs), "use", "count"
        ).filter(F.col("count") > 0)
        models = estimate_models(
            counts.withColumn("model", F.concat("use", "lang")), grams_per_shard
        )
    return [
        {
            name.removeprefix(prefix): model
            for name, model in models.items()
            if name.startswith(prefix)
        }
        for prefix in count_exprs
    ]


def _count_grams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        groups = (
            pa.table(batch)
            .group_by(["lang", "held"], use_threads=False)
            .aggregate([("text", "list")])
        )
        for language, is_held_out, texts in zip(
            groups["lang"], groups["held"], groups["text_list"]
        ):
            words = EncodedWords.split(texts.values)
            char_ngrams = _CharacterNgrams.of(words.distinct, order)
            counts = np.bincount(
                char_ngrams.codes, np.bincount(words.codes)[char_ngrams.owners]
            ).astype(np.int64)
            grams = pa.array(char_ngrams.grams.view(f"<U{order}").ravel(), pa.string())
            yield pa.repeat(
                language, len(counts)
            ), grams, counts, counts * is_held_out.as_py()


def _calibrate(
    predictions: DataFrame, false_rejection_rate: float
) -> dict[str, dict[str, float]]:
    """Compute each language's rejection threshold from a histogram of all correctly classified held-out texts."""

    def round_up(value: Column, bins_per_unit: int) -> Column:
        return F.ceil(value * bins_per_unit) / bins_per_unit

    histogram = (
        predictions.filter(
            (F.col("lang") == F.col("lang_pred")) & F.col("cross_entropy").isNotNull()
        )
        .groupBy(
            "lang",
            round_up(F.col("cross_entropy"), 20),
            round_up(_length_discount(F.col("n_predicted")), 10),
        )
        .count()
    )
    bins: dict[str, list] = {}
    for language, *values in collect_metadata(histogram, "calibration bins"):
        bins.setdefault(language, []).append(values)
    thresholds = {}
    for language, rows in bins.items():
        bits, length_discounts, text_counts = np.array(rows).T
        quantile = partial(np.quantile, weights=text_counts, method="inverted_cdf")
        median_bits = quantile(bits, 0.5)
        margin = quantile(
            (bits - median_bits) * length_discounts, 1 - false_rejection_rate
        )
        uncertainty = UNCERTAINTY_BITS / (1 + text_counts.sum() * false_rejection_rate)
        thresholds[language] = {
            "usual_bits": float(median_bits),
            "margin_bits": float(margin + uncertainty),
        }
    return thresholds


def _predict(texts: pa.Array, models: dict[str, LanguageModel]) -> Columns:
    words = EncodedWords.split(texts)
    char_ngrams = _CharacterNgrams.of(
        words.distinct,
        max((model.characters.order for model in models.values()), default=1),
    )

    def sum_per_text(gram_values: np.ndarray) -> np.ndarray:
        return words.total(
            np.bincount(
                char_ngrams.owners, gram_values[char_ngrams.codes], len(words.distinct)
            )[words.codes]
        )

    length = sum_per_text(np.ones(len(char_ngrams.grams))).astype(np.int64)
    has_no_letters = (
        sum_per_text(np.char.isalpha(char_ngrams.grams[:, -1].copy().view("<U1"))) == 0
    )
    if not models:
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            has_no_letters,
            pa.nulls(len(texts)),
            length,
        )

    keys = GramKeys.of(char_ngrams.grams)
    bits = np.stack(
        [
            sum_per_text(-np.log2(model.characters.probabilities(keys)))
            for model in models.values()
        ]
    )
    bits = bits / np.maximum(length, 1)
    best_index = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    median_bits, margin = np.array(
        [(model.usual_bits, model.margin_bits) for model in models.values()]
    )[best_index].T
    remaining_margin = margin - (min_bits - median_bits) * _length_discount(length)
    # Characters are strongly correlated, so evidence is assumed to grow with the square root of the length.
    confidence = 1 / np.exp2((min_bits - bits) * np.sqrt(length)).sum(axis=0)
    score = confidence * (1 + np.tanh(3 * remaining_margin)) / 2
    languages = pa.array([*models, UNDETERMINED]).take(
        np.where(has_no_letters, len(models), best_index)
    )
    return (
        languages,
        score * ~has_no_letters,
        has_no_letters | (remaining_margin < 0),
        pa.array(min_bits, mask=has_no_letters),
        length,
    )


def _length_discount(length):
    """Return a factor that discounts the excess bits of short texts, which are noisy. Accepts arrays or Columns."""
    return (length / (length + RELIABLE_TEXT_LENGTH)) ** 0.5


@dataclass(frozen=True)
class _CharacterNgrams:
    """Dictionary-encoded n-grams (``grams[codes]``), one per predicted character, with word indices in ``owners``."""

    grams: np.ndarray
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, order: int) -> _CharacterNgrams:
        words, padding = pc.utf8_lower(words), " " * order
        code_points = _code_points(
            padding + padding.join(words.to_numpy(zero_copy_only=False)) + padding
        )
        distinct_points = np.flatnonzero(np.bincount(code_points))
        translation_table = np.full(distinct_points[-1] + 1, WORD_BOUNDARY, np.uint32)
        letter_points = [
            point
            for point in distinct_points.tolist()
            if unicodedata.category(chr(point))[0] in "LM"
        ]
        translation_table[letter_points] = letter_points
        code_points = translation_table[code_points]
        is_letter = code_points != WORD_BOUNDARY
        starts = np.flatnonzero(is_letter[1:] | is_letter[:-1]) + 2 - order
        windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
        encoded = pa.array(hash_rows(windows)[starts]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        start_by_code = np.zeros(len(encoded.dictionary), np.int64)
        start_by_code[codes] = starts
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32),
            pc.utf8_length(words).to_numpy() + order,
        )
        return cls(windows[start_by_code], codes, word_indices[starts - 1])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
