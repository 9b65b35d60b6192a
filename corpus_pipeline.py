"""Build a mixed, tokenized training corpus from raw documents using the ``tablewright.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the data directory. Input columns are
passed through, except that columns added by the last two stages overwrite input columns of the same name.
Empty input produces empty output, and text is never truncated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import repartition_small_scan
from tablewright.llm import queries
from tablewright.llm.bpe import round_trip
from tablewright.llm.jaccard import SimilaritySettings, drop_near_duplicates
from tablewright.llm.language import identify_languages, train_language_models
from tablewright.llm.mixing import plan_mix
from tablewright.llm.toxicity import score_toxicity, train_toxicity
from tablewright.workspace import new_folder_path, materialize_parquet


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept.

    A fifth of the labels is held out from training so that the stage's results can be audited against them.
    """
    train_labels = queries.read_corpus_table(spark, sf_dir, "labels").filter(
        ~queries.is_toxicity_holdout()
    )
    model = train_toxicity(docs, train_labels)
    return _filter_by_text(
        docs, partial(score_toxicity, model=model), F.col("predicted") == 0
    )


def drop_unidentified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, or whose text is null or contains no letters.

    The language models are trained on all documents that have a ``lang`` label.
    """
    models = train_language_models(repartition_small_scan(docs, "doc_id"))
    return _filter_by_text(
        docs, partial(identify_languages, models=models), ~F.col("rejected")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Exact duplicate rows are kept once. Rows with no words or no id are never grouped and are all kept.
    """
    return drop_near_duplicates(
        repartition_small_scan(docs, "doc_id"),
        SimilaritySettings(width=5, threshold=0.8),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source matches its target weight.

    Files do not preserve row order, so each row gets a ``mix_position`` (the training sort key) and a ``mix_epoch``.
    Null counts as its own source, duplicate rows count as separate documents, and texts with no words are dropped.
    """
    return plan_mix(docs, queries.source_weight()).scheduled_documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the ``decoded`` text. Null text is treated as empty."""
    encoded = round_trip(docs, queries.tokenizer_path())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("language_id", drop_unidentified_languages),
    ("ngram_jaccard_join", deduplicate),
    ("mix_sources", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared workspace for the next stage."""
    output_dir = new_folder_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def _filter_by_text(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on a text classifier's output. Rows are packed into a struct so their columns cannot be overwritten."""
    classified = classify(
        repartition_small_scan(docs, "doc_id").select(
            F.struct("*").alias("document"), "text"
        )
    )
    return classified.filter(condition).select("document.*")
