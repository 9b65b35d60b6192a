"""Test the language, quality and toxicity filters. Made-up nonsense words stand in for toxic terms."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.llm import queries
from tablewright.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterNgramModel,
    GramKeys,
    estimate_models,
)
from tablewright.llm.language import identify_languages, train_language_models
from tablewright.llm.quality import QualityRules, evaluate_quality, train_log_ratios
from tablewright.llm.toxicity import (
    ToxicityModel,
    TrainingLimits,
    score_toxicity,
    train_toxicity,
)
from tablewright.storage import Folder
from tests.helpers import records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, create_documents_df, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_accuracy_on_held_out_documents(spark, corpus_dir, corpus):
    rows_by_id = by_id(queries.language_predictions(spark, corpus_dir))
    is_correct = []
    for document in corpus["documents"]:
        row = rows_by_id[document["doc_id"]]
        assert (
            row["held_out"] == (assign_fold(row["doc_id"], 3) == 1)
            and 0 <= row["score"] <= 1
        )
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, document["text"] or ""))
        )
        if row["held_out"] and document["lang"]:
            is_correct.append(
                row["lang_pred"] == document["lang"] and not row["rejected"]
            )
    assert np.mean(is_correct) > 0.99


def test_rejects_unknown_languages_and_breaks_ties_alphabetically(spark):
    rows = [
        (lang, generate_text(seed, 80, alphabet))
        for seed in range(60)
        for lang, alphabet in (("b", "abc"), ("z", "xyz"))
    ]
    rows += [("a", text) for lang, text in rows if lang == "b"] + [
        (None, "klm"),
        ("void", None),
        ("void", "12"),
    ]
    models = train_language_models(
        create_local_frame(spark, rows, "lang string, text string")
    )
    texts = [
        generate_text(99, 50, "abc"),
        generate_text(99, 50, "xyz").upper(),
        generate_text(99, 50, "klm"),
        "1 2",
        None,
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, texts), models
    ).orderBy("doc_id")
    assert sorted(models) == ["a", "b", "z"]
    assert [row["rejected"] for row in records(predictions_df)] == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert [
        row["lang_pred"] for row in records(predictions_df.filter("doc_id != 2"))
    ] == ["a", "z", "und", "und"]


def count_trigrams(text):
    return Counter(text[start : start + 3] for start in range(len(text) - 2))


def build_model(spark, counts, **settings):
    rows = [("a/model", ngram, count) for ngram, count in counts.items()] + [
        ("another", "zzz", 7)
    ]
    return estimate_models(
        create_local_frame(spark, rows, "model string, gram string, count bigint"),
        **settings,
    )["a/model"]


def reference_kneser_ney(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    count_of_counts = Counter(counts.values())
    discount = min(
        0.9,
        max(
            0.3,
            count_of_counts[1] / max(1, count_of_counts[1] + 2 * count_of_counts[2]),
        ),
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize("grams_per_shard", [2, 10_000])
def test_ngram_probabilities_match_reference_across_shard_sizes(spark, grams_per_shard):
    counts = count_trigrams(generate_text(1, 90, "abé𝔘"))
    model = build_model(spark, counts, grams_per_shard=grams_per_shard)
    query_ngrams = [*counts, *count_trigrams(generate_text(2, 30, "abz"))]
    probabilities = model.probabilities(
        GramKeys.of(np.array([list(map(ord, ngram)) for ngram in query_ngrams]))
    )
    assert (model.shards > 50) == (grams_per_shard == 2)
    assert probabilities == pytest.approx(
        [reference_kneser_ney(counts, ngram) for ngram in query_ngrams],
        rel=1e-12,
        abs=0,
    )


def test_predicts_language_with_lowest_reference_cross_entropy(spark):
    def count_padded_trigrams(text):
        return sum(
            (
                count_trigrams(f"  {word} ")
                for word in re.findall("[a-z]+", text.lower())
            ),
            Counter(),
        )

    training_texts = {
        "one": generate_text(1, 150, "abcd"),
        "two": generate_text(2, 150, "cdef"),
    }
    models = train_language_models(
        create_local_frame(spark, training_texts.items(), "lang string, text string"),
        order=3,
    )
    texts = [
        generate_text(3, 9, "abc"),
        generate_text(4, 9, "def").upper(),
        generate_text(5, 9, "cdz"),
    ]
    for row in records(identify_languages(create_documents_df(spark, texts), models)):
        query_ngrams = list(count_padded_trigrams(row["text"]).elements())
        cross_entropies = {
            lang: np.mean(
                [
                    -math.log2(reference_kneser_ney(counts, ngram))
                    for ngram in query_ngrams
                ]
            )
            for lang, counts in zip(
                training_texts, map(count_padded_trigrams, training_texts.values())
            )
        }
        assert (row["lang_pred"], row["cross_entropy"]) == (
            min(cross_entropies, key=cross_entropies.get),
            pytest.approx(min(cross_entropies.values())),
        )


def test_kneser_ney_sums_to_one_and_backs_off_to_continuation_counts(spark):
    model = build_model(spark, count_trigrams("qu" * 40 + "abacadaeafab"))

    def get_next_char_probs(context):
        contexts = np.tile(list(map(ord, context)), (ALPHABET_SIZE, 1))
        return model.probabilities(
            GramKeys.of(np.column_stack([contexts, np.arange(ALPHABET_SIZE)]))
        )

    assert [
        get_next_char_probs(context).sum() for context in ("qu", "za", "zz")
    ] == pytest.approx([1, 1, 1])
    assert get_next_char_probs("zz")[ord("a")] > get_next_char_probs("zz")[ord("u")]


def compute_base_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_and_verdicts_match_reference(spark, corpus_dir, corpus):
    rows_by_id = by_id(queries.quality_verdicts(spark, corpus_dir))
    for document in corpus["documents"]:
        row = rows_by_id[document["doc_id"]]
        assert tuple(row.values())[1:7] == compute_base_metrics(document["text"])
        assert not (row["base_failed"] and row["kept"])


def test_log_ratios_match_exact_ngram_multinomials(spark):
    def extract_ngrams(text):
        words = text.split()
        shapes = [
            re.sub("[0-9]+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word)))
            for word in words
        ]
        feature_specs = {"word": (words, 1), "pair": (words, 2), "shapes": (shapes, 2)}
        return [
            (kind, *tokens[start : start + width])
            for kind, (tokens, width) in feature_specs.items()
            for start in range(len(tokens))
        ]

    texts = (
        ["The cat sat on the mat."] * 30
        + ["BUY now!! 100 pills now!!"] * 40
        + ["the cat now!!"]
    )
    raw_counts, trusted_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts, texts[:30])
    )
    lifts = {
        ngram: (trusted_counts[ngram] + 20)
        / (count / raw_counts.total() * trusted_counts.total() + 20)
        for ngram, count in raw_counts.items()
    }
    normalizer = sum(
        lifts[ngram] * count / raw_counts.total() for ngram, count in raw_counts.items()
    )
    expected = [
        np.mean([math.log(lifts[ngram] / normalizer) for ngram in extract_ngrams(text)])
        for text in texts
    ]

    documents_df = create_documents_df(spark, texts)
    log_ratios = train_log_ratios(documents_df, documents_df.filter("doc_id < 30"))
    actual = records(
        evaluate_quality(documents_df, log_ratios, QualityRules(min_words=1)).orderBy(
            "doc_id"
        )
    )
    assert [row["log_ratio"] for row in actual] == pytest.approx(expected, abs=2e-3)
    assert (
        [row["kept"] for row in actual]
        == [ratio >= -0.1 for ratio in expected]
        != [True] * len(texts)
    )


def test_quality_pass_rates_on_held_out_labels(spark, corpus_dir):
    documents_df, labels_df = (
        queries.read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "labels")
    )
    log_ratios = train_log_ratios(
        documents_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    scored_df = (
        evaluate_quality(documents_df, log_ratios)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        collect_tuples(
            scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_toxicity_error_rates_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored_df = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        collect_tuples(scored_df.filter("held_out").select("toxic", "predicted"))
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_every_document_gets_a_toxicity_score(spark, corpus_dir, corpus):
    rows_by_id = by_id(queries.toxicity_scores(spark, corpus_dir))
    assert len(rows_by_id) == len(corpus["documents"])
    for doc_id, row in rows_by_id.items():
        assert (
            row["held_out"] == (assign_fold(doc_id, 5) == 0) and 0 <= row["score"] <= 1
        )
        assert row["predicted"] == (row["score"] >= 0.5) == bool(row["offending"])


@pytest.mark.parametrize("bounds", [TrainingLimits(), TrainingLimits(40, 10_000, 150)])
def test_learns_toxic_sentences_from_document_labels(spark, bounds):
    texts = [
        generate_text(seed, 40)
        + " you Grumbux, go." * (seed % 4 == 0)
        + " "
        + generate_text(-seed, 16)
        for seed in range(200)
    ]
    labels_df = create_local_frame(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(200)] * 2,
        "doc_id bigint, toxic int",
    )
    model = train_toxicity(create_documents_df(spark, texts), labels_df, bounds)
    toxic_sentence = "Ö you «grumbux» go!\n"
    test_texts = [
        f"é🙂. {generate_text(900, 40_000)} {toxic_sentence}{generate_text(901, 80)}",
        generate_text(902, 100_000),
        None,
    ]
    rows_by_id = by_id(score_toxicity(create_documents_df(spark, test_texts), model))
    assert [
        test_texts[0][span["start"] : span["stop"]]
        for span in rows_by_id[0]["offending"]
    ] == [toxic_sentence]
    assert [rows_by_id[doc_id]["predicted"] for doc_id in range(3)] == [1, 0, 0]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel(
        {"grumbux": 7.0, "snarf": 4.0, "blat*": 1.5}, leak=0.02, usual_sentences=3
    )

    def compute_expected_score(sentences):
        doc_clean_prob = 1 - model.leak
        for words in map(str.split, sentences):
            weight_sum = sum(
                model.weights.get(feature, 0)
                for word in words
                for feature in (word, word[:4] + "*")
            )
            sentence_clean_prob = (1 + math.exp(-6)) / (1 + math.exp(weight_sum - 6))
            doc_clean_prob *= sentence_clean_prob ** (
                1 if sentence_clean_prob <= 0.5 else min(1, 3 / len(sentences))
            )
        return 1 - doc_clean_prob

    sentence_lists = [
        ["fine"],
        ["snarf"] * 3,
        ["snarf"] * 900,
        ["snarf blatter", "a b"],
        ["a grumbux", *["snarf", "so"] * 50],
    ]
    rows_by_id = by_id(
        score_toxicity(
            create_documents_df(
                spark, [". ".join(sentences) for sentences in sentence_lists]
            ),
            model,
        )
    )
    assert [
        rows_by_id[doc_id]["score"] for doc_id in range(len(sentence_lists))
    ] == pytest.approx(list(map(compute_expected_score, sentence_lists)))


def test_long_document_is_flagged_only_when_it_contains_a_toxic_sentence(
    spark, samples
):
    data_dir = str(samples / "sf0.1")
    documents_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    model = train_toxicity(documents_df, labels_df)
    scored_rows = records(
        score_toxicity(documents_df.join(labels_df, "doc_id"), model).orderBy("doc_id")
    )
    clean_texts = [
        row["text"] for row in scored_rows if row["toxic"] == row["predicted"] == 0
    ][:1000]
    most_toxic = max(scored_rows, key=lambda row: row["score"])
    toxic_sentence = most_toxic["text"][
        most_toxic["offending"][0]["start"] : most_toxic["offending"][0]["stop"]
    ].strip()
    long_texts = [
        "\n".join(clean_texts),
        "\n".join([*clean_texts[:500], toxic_sentence, *clean_texts[500:]]),
    ]
    rows_by_id = by_id(score_toxicity(create_documents_df(spark, long_texts), model))
    assert (
        len(clean_texts),
        rows_by_id[0]["predicted"],
        rows_by_id[1]["predicted"],
    ) == (1000, 0, 1)
    assert [
        long_texts[1][span["start"] : span["stop"]].strip()
        for span in rows_by_id[1]["offending"]
    ] == [toxic_sentence]


def test_oversized_examples_do_not_displace_other_training_examples(spark):
    texts = [
        generate_text(seed, 40) + " you Grumbux, go." * (seed % 4 == 0)
        for seed in range(200)
    ]
    texts += [
        f"{i} " + "you Grumbux, go. " * repeats
        for i in range(20)
        for repeats in (150, 5000)
    ]
    labels = [(doc_id, int("Grumbux" in text)) for doc_id, text in enumerate(texts)]
    labels = create_local_frame(spark, labels, "doc_id bigint, toxic int")
    model = train_toxicity(
        create_documents_df(spark, texts), labels, TrainingLimits(cues_per_label=1200)
    )
    test_df = create_documents_df(
        spark,
        [
            generate_text(seed, 40) + " you Grumbux, go." * (seed % 2)
            for seed in range(300, 340)
        ],
    )
    assert (
        collect_tuples(
            score_toxicity(test_df, model).orderBy("doc_id").select("predicted")
        )
        == [(0,), (1,)] * 20
    )


def test_shards_that_fit_in_cache_are_read_once(tmp_path, monkeypatch):
    read_counts = Counter()
    monkeypatch.setattr(
        Folder, "read", lambda folder, name: read_counts.update([name]) or bytes(32)
    )
    remote_folder = Folder(
        SubTreeFileSystem(str(tmp_path), LocalFileSystem()), "models"
    )
    model = CharacterNgramModel(
        remote_folder,
        "en",
        shards=3,
        filled=(0, 1, 2),
        discounts=(0.5,),
        cache_bytes=64,
    )
    for _ in range(5):
        model.probabilities(GramKeys.of(np.arange(1, 200, dtype=np.uint32)[:, None]))
    assert sorted(read_counts.values()) == [1, 1, 5]


def test_flags_no_documents_without_predictive_features(spark):
    documents_df = create_documents_df(spark, [None, "", "a", "b"])
    labels_df = create_local_frame(
        spark,
        [(0, 1), (1, 0), (2, 1), (3, 0), (3, None), (None, 1)],
        "doc_id bigint, toxic int",
    )
    assert (
        collect_tuples(
            score_toxicity(
                documents_df, train_toxicity(documents_df, labels_df)
            ).select("predicted")
        )
        == [(0,)] * 4
    )


def build_untrained_case(spark, name):
    empty_df = create_local_frame(
        spark, [], "doc_id bigint, text string, lang string, toxic int"
    )
    if name == "language":
        return (
            identify_languages,
            train_language_models(empty_df),
            "lang_pred = 'und' AND score = 0",
        )
    if name == "quality":
        return (
            evaluate_quality,
            train_log_ratios(empty_df, empty_df),
            "kept != base_failed",
        )
    return (
        score_toxicity,
        train_toxicity(empty_df, empty_df),
        "score = 0 AND predicted = 0",
    )


@pytest.mark.parametrize("name", ["language", "quality", "toxicity"])
def test_handles_empty_input_duplicate_rows_and_column_collisions(spark, name):
    score_fn, model, expected_predicate = build_untrained_case(spark, name)
    assert score_fn(create_documents_df(spark, []), model).count() == 0
    extra_columns = {
        column: F.lit("own") for column in ("SCORE", "kept", "n_words", "a.b", "_salt")
    }
    documents_df = create_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        extra_columns
    )
    scored_df = score_fn(documents_df.union(documents_df), model)
    assert len({column.lower() for column in scored_df.columns}) == len(
        scored_df.columns
    )
    assert scored_df.filter(
        f"{expected_predicate} AND `a.b` = 'own' AND _salt = 'own'"
    ).count() == 2 * len(EDGE_CASE_TEXTS)
