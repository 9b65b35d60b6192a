"""Toxicity classification by multiple-instance learning: documents are labelled, but sentences are scored.

A sentence's probability is a logistic function of the weights of its features (*cues*), which are lower-cased words
and their prefixes. A document is toxic if any sentence is, so sentence probabilities are combined with a noisy-OR,
through which the weights are fitted to the document labels. Weights are non-negative, and a sentence without
features has probability 0, so harmless text around an insult cannot mask it.

Clean text also matches some features, and in a very long document these would push the probability to 1. The
contribution of non-toxic sentences is therefore scaled down to a typical length, learned from the clean examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.llm.arrays import (
    to_list_array,
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    concat_ranges,
    sorted_distinct,
    unpack_binary,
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

STEM_LENGTHS = (4, 5, 6, 7)
# Feature selection thresholds: document frequency in toxic examples, and lift over the rate in clean examples.
MIN_TOXIC_DOCUMENTS = 2
MIN_LIFT = 3
# Text without sentence boundaries is split at the first whitespace after each multiple of this many bytes.
MAX_SENTENCE_LENGTH = 1024
# The typical document length is this quantile of the clean examples' sentence counts.
SENTENCE_COUNT_QUANTILE = 0.95

SENTENCE_BIAS = -6.0
TRAINING_STEPS = 200
# Per-step feature dropout rate in toxic documents, so a feature is learned even if it always co-occurs with others.
DROPOUT = 0.3

FEATURE_BAG_SCHEMA = "bag array<array<int>>, size bigint, sentences bigint"
PREDICTION_SCHEMA = "score double, predicted int, offending array<struct<start bigint, stop bigint, score double>>"


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the data collected for training, independent of corpus size.

    At most ``examples_per_label`` documents per label are sampled by the hash of their id. Whole documents are
    then dropped at random until each label has at most ``bytes_per_label`` of text and ``cues_per_label``
    feature occurrences. A weight is fitted for every informative feature in that sample.
    """

    examples_per_label: int = 15_000
    bytes_per_label: int = 128 << 20
    cues_per_label: int = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR model. ``leak`` is the score of a document with no features. Stems end in ``*``."""

    weights: dict[str, float]
    leak: float
    usual_sentences: float = 1.0


def train_toxicity(
    documents: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null labels are ignored, texts are deduplicated, and conflicting labels resolve to 1. Unless both classes
    are present, the model scores every text 0. A very long example is used in full if it fits within the
    limits after all the others, and never displaces one of them.
    """
    with staging_folder(documents.sparkSession) as folder:
        examples = _sample_examples(documents, labels, limits.examples_per_label)
        examples = examples.withColumns(
            {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
        )
        examples, n_toxic, n_clean = _limit_to_budget(
            materialize_parquet(examples, folder, "examples"), limits.bytes_per_label
        )
        if not (n_toxic and n_clean):
            return ToxicityModel({}, 0.0)
        cues, significance = _select_features(examples, n_toxic, n_clean)
        bags = with_computed_columns(
            examples,
            F.col("text"),
            partial(_build_feature_bags, cues=cues),
            FEATURE_BAG_SCHEMA,
        ).drop("text")
        bags = (
            _limit_to_budget(
                materialize_parquet(bags, folder, "bags"), limits.cues_per_label
            )[0]
            .toArrow()
            .sort_by("draw")
        )
    is_toxic = bags["toxic"].to_numpy()
    weights, leak = _fit_weights(
        bags["bag"].combine_chunks(), is_toxic, 1 / significance
    )
    usual_sentences = np.quantile(
        np.append(bags["sentences"].to_numpy()[~is_toxic], 1), SENTENCE_COUNT_QUANTILE
    )
    return ToxicityModel(
        {
            cue: weight
            for cue, weight in zip(cues.to_pylist(), weights.tolist())
            if weight
        },
        leak,
        float(usual_sentences),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's ``text``, adding ``score``, ``predicted`` (1 if the score is at least 0.5) and ``offending``.

    ``offending`` lists the sentences that score 0.5 or more, with ``start`` and ``stop`` as zero-based code point
    offsets. A document that is toxic only in aggregate lists its highest-scoring sentence, the first on ties. A
    sentence ends at a line break, or at whitespace after ``.``, ``!`` or ``?``.

    A null or blank text scores the model's leak, which is below 0.5. Texts are never truncated: one offending
    sentence flags a text, while the others contribute no more than in a text of typical length. Identical texts get
    identical scores, empty input gives empty output, and the added columns overwrite input columns of the same names.
    """
    cues = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))
    score_batch = partial(
        _score_texts,
        cues=cues,
        weights=weights,
        leak=model.leak,
        usual_sentences=model.usual_sentences,
    )
    return with_computed_columns(
        documents, sanitise_text(), score_batch, PREDICTION_SCHEMA
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    labels = labels.dropna(subset=["doc_id", "toxic"]).select(
        "doc_id", F.col("toxic").cast("boolean")
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    label_counts = dict(labels.groupBy("toxic").count().collect())
    # Sample keys are uniformly distributed, so only the low ones need sorting to find the lowest.
    sample_key = F.pmod(
        F.xxhash64("doc_id"),
        F.when(F.col("toxic"), label_counts.get(True, 1)).otherwise(
            label_counts.get(False, 1)
        ),
    )
    candidates = labels.filter(sample_key < 2 * max_per_label).orderBy(
        sample_key, "doc_id"
    )
    sampled = (
        candidates.filter("toxic")
        .limit(max_per_label)
        .union(candidates.filter("NOT toxic").limit(max_per_label))
    )
    texts = documents.select("doc_id", sanitise_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _limit_to_budget(examples: DataFrame, budget: int) -> tuple[DataFrame, int, int]:
    """Return examples whose total ``size`` per label is at most ``budget``, with the toxic and clean counts.

    Examples are selected greedily in ``draw`` order, skipping any that do not fit. Those larger than a tenth of
    the budget are considered last.
    """
    remaining = {True: budget, False: budget}
    selected = {True: [], False: []}
    candidates = examples.select("draw", "toxic", "size").toArrow().to_pylist()
    for example in sorted(
        candidates, key=lambda example: (10 * example["size"] > budget, example["draw"])
    ):
        if example["size"] <= remaining[example["toxic"]]:
            remaining[example["toxic"]] -= example["size"]
            selected[example["toxic"]].append(example["draw"])
    if len(selected_keys := selected[True] + selected[False]) < len(candidates):
        examples = examples.join(
            create_local_frame(
                examples.sparkSession, zip(selected_keys), "draw bigint"
            ),
            "draw",
            "semi",
        )
    return examples, len(selected[True]), len(selected[False])


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the features associated with toxic documents, and the log-likelihood ratio of each association."""
    counts = map_partitions(
        examples, _count_features, "cue string, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_term(observed: Column, documents: int) -> Column:
        expected = (toxic + clean) * documents / (n_toxic + n_clean)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    selected = counts.filter(
        (toxic >= MIN_TOXIC_DOCUMENTS) & (toxic * n_clean >= MIN_LIFT * clean * n_toxic)
    )
    scored = selected.select(
        "cue",
        (
            log_likelihood_term(toxic, n_toxic) + log_likelihood_term(clean, n_clean)
        ).alias("significance"),
    )
    features = scored.toArrow().sort_by("cue")
    return features["cue"].combine_chunks(), features["significance"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words = EncodedWords.split(batch["text"])
        word_features = _extract_features(words.distinct)
        cues = word_features.values.dictionary_encode()
        text_features = words.expand(
            to_list_array(cues.indices, word_features.offsets.to_numpy())
        )
        packed_pairs = sorted_distinct(
            offsets_to_segment_ids(text_features.offsets.to_numpy()) << 32
            | text_features.values.to_numpy()
        )
        text_ids, feature_ids = np.divmod(packed_pairs, 1 << 32)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        count = partial(np.bincount, minlength=len(cues.dictionary))
        yield cues.dictionary, count(feature_ids[is_toxic]), count(
            feature_ids[~is_toxic]
        )


def _build_feature_bags(texts: pa.Array, cues: pa.Array) -> Columns:
    """Return each text's bag (feature ids for each sentence that has any), feature count and sentence count."""
    sentences, text_ids = _split_sentences(texts)
    feature_ids = _lookup_feature_ids(sentences, cues)
    lengths = feature_ids.value_lengths().to_numpy()
    offsets = lengths_to_offsets(
        np.bincount(text_ids[lengths > 0], minlength=len(texts))
    )
    counts = (np.bincount(text_ids, weights, len(texts)) for weights in (lengths, None))
    return to_list_array(feature_ids.filter(lengths > 0), offsets), *counts


def _fit_weights(
    bags: pa.ListArray, is_toxic: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Maximise the label likelihood with a per-feature elastic-net penalty, using projected Adam.

    Return the weights and the leak probability.
    """
    rng = np.random.default_rng(0)
    n_features = len(penalties)
    sentences = bags.flatten()
    bag_ids = offsets_to_segment_ids(
        lengths_to_offsets(bags.value_lengths().to_numpy())
    )
    sentence_ids = offsets_to_segment_ids(
        lengths_to_offsets(sentences.value_lengths().to_numpy())
    )
    feature_ids = sentences.flatten().to_numpy().astype(np.int64)
    dropout_rates = DROPOUT * is_toxic[bag_ids[sentence_ids]]
    weights, leak = np.full(n_features, 0.5), 0.01
    first_moment, second_moment = np.zeros((2, n_features))
    for step in range(1, TRAINING_STEPS + 1):
        keep_mask = rng.random(len(feature_ids)) >= dropout_rates
        evidence = np.bincount(
            sentence_ids, weights[feature_ids] * keep_mask, len(sentences)
        )
        hazard = np.bincount(bag_ids, _hazard(evidence), len(bags)) - np.log1p(-leak)
        probability = -np.expm1(-hazard)
        sentence_gradient = (1 - is_toxic / probability)[bag_ids] / (
            1 + np.exp(-SENTENCE_BIAS - evidence)
        )
        gradient = np.bincount(
            feature_ids, sentence_gradient[sentence_ids] * keep_mask, n_features
        ) + penalties * (1 + weights)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += max(0.05, 1 / step) * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (TRAINING_STEPS + 1))
        weights = np.maximum(
            0, weights - learning_rate * first_moment / np.sqrt(second_moment + 1e-12)
        )
        # The leak is the fraction of documents whose label is not explained by any sentence.
        leak = float(
            np.clip(
                (is_toxic * leak / probability).sum() / max(1, len(bags)), 1e-3, 0.4
            )
        )
    return weights, leak


def _score_texts(
    texts: pa.Array,
    cues: pa.Array,
    weights: np.ndarray,
    leak: float,
    usual_sentences: float,
) -> Columns:
    sentences, text_ids = _split_sentences(texts)
    feature_ids = _lookup_feature_ids(sentences, cues)
    evidence = np.bincount(
        offsets_to_segment_ids(feature_ids.offsets.to_numpy()),
        weights[feature_ids.values.to_numpy()],
        len(sentences),
    )
    hazard = _hazard(evidence)
    sentence_scores = -np.expm1(-hazard)
    is_offending = sentence_scores >= 0.5
    length_scale = np.where(
        is_offending,
        1,
        np.minimum(1, usual_sentences / np.bincount(text_ids)[text_ids]),
    )
    scores = 1 - (1 - leak) * np.exp(
        -np.bincount(text_ids, hazard * length_scale, len(texts))
    )
    predicted = scores >= 0.5

    ranked = np.lexsort([-hazard, text_ids])
    top_sentence_ids = ranked[mark_run_starts(text_ids[ranked])]
    is_offending[top_sentence_ids] |= predicted[text_ids[top_sentence_ids]]
    lengths = pc.utf8_length(sentences).to_numpy()
    starts = (
        lengths_to_offsets(lengths)[:-1]
        - lengths_to_offsets(pc.utf8_length(texts).to_numpy())[text_ids]
    )
    spans = [
        values[is_offending] for values in (starts, starts + lengths, sentence_scores)
    ]
    offsets = lengths_to_offsets(
        np.bincount(text_ids[is_offending], minlength=len(texts))
    )
    offending = to_list_array(
        pa.StructArray.from_arrays(spans, ["start", "stop", "score"]), offsets
    )
    return scores, predicted.astype(np.int32), offending


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return -ln(1 - p) for each sentence, which is additive under a noisy-OR. Zero evidence gives 0."""
    return np.logaddexp(0, SENTENCE_BIAS + evidence) - np.logaddexp(0, SENTENCE_BIAS)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into sentences, and return them with the index of each one's source text."""
    content, offsets = unpack_binary(texts, np.uint8)
    spaces = np.flatnonzero(content[1:] <= ord(" ")) + 1
    ends = spaces[
        (content[spaces] == ord("\n")) | np.isin(content[spaces - 1], list(b".!?"))
    ]
    bounds = sorted_distinct(
        np.concatenate([offsets, ends[~np.isin(ends, offsets)] + 1])
    )
    too_long = np.flatnonzero(np.diff(bounds) > MAX_SENTENCE_LENGTH)
    lo = np.searchsorted(spaces, bounds[too_long], "right")
    hi = np.searchsorted(spaces, bounds[too_long + 1])
    inner_spaces = spaces[concat_ranges(lo, hi - lo)]
    starts = np.repeat(bounds[too_long], hi - lo)
    chunk_ids = starts + (inner_spaces - starts) // MAX_SENTENCE_LENGTH
    bounds = sorted_distinct(
        np.concatenate(
            [
                bounds,
                inner_spaces[mark_run_starts(chunk_ids) & (chunk_ids > starts)] + 1,
            ]
        )
    )
    return (
        pack_binary(content, bounds).view(pa.string()),
        np.searchsorted(offsets, bounds[:-1], "right") - 1,
    )


def _extract_features(words: pa.Array) -> pa.ListArray:
    """Return each word's features: its lower-cased alphanumeric tokens and their stems."""
    tokens = EncodedWords.of_lists(
        pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    )
    stems = (
        pc.utf8_slice_codeunits(tokens.distinct, 0, length) for length in STEM_LENGTHS
    )
    forms = pa.concat_arrays(
        [
            tokens.distinct,
            *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
        ]
    )
    has_form = pc.utf8_length(tokens.distinct).to_numpy()[:, None] >= [0, *STEM_LENGTHS]
    token_ids, form_ids = np.nonzero(has_form)
    return tokens.expand(
        to_list_array(
            forms.take(form_ids * len(tokens.distinct) + token_ids),
            lengths_to_offsets(has_form.sum(axis=1)),
        )
    )


def _lookup_feature_ids(sentences: pa.Array, cues: pa.Array) -> pa.ListArray:
    """Return the feature occurrences in each sentence as indices into ``cues``."""
    words = EncodedWords.split(sentences)
    word_features = _extract_features(words.distinct)
    feature_ids = pc.index_in(word_features.values, cues)
    offsets = lengths_to_offsets(feature_ids.is_valid().to_numpy(zero_copy_only=False))[
        word_features.offsets.to_numpy()
    ]
    return words.expand(to_list_array(feature_ids.drop_null(), offsets))
