"""Queries that run each operator on a full table from a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Queries that write files use a new shared folder.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import repartition_small_scan
from tablewright.llm.alignment import align_tokens, count_links, score_links
from tablewright.llm.bpe import round_trip
from tablewright.llm.divergence import audit_sources
from tablewright.llm.exact_dedup import find_exact_duplicates
from tablewright.llm.jaccard import SimilaritySettings, find_near_duplicate_groups
from tablewright.llm.language import identify_languages, train_language_models
from tablewright.llm.license_rules import STANDARD_RULES, Priority, Rule
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.mixing import plan_mix
from tablewright.llm.neighbours import find_nearest_neighbours
from tablewright.llm.quality import evaluate_quality, train_log_ratios
from tablewright.llm.token_store import read_token_store, write_token_store
from tablewright.llm.toxicity import score_toxicity, train_toxicity
from tablewright.llm.vocabularies import (
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
)
from tablewright.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tablewright.workspace import child_path, new_folder_path, materialize_parquet

TOKENIZER_NAME = "word_bpe_49k.json"
BYTE_TOKENIZER_NAME = "byte_bpe_50k.json"
PIECE_TOKENIZER_NAME = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
QUERY_ID_MODULUS = 100

# Phrases that are reported at every occurrence, regardless of what other rules match.
BASE_LICENSE_RULES = (
    Rule("mit", Priority.NOTICE, "under the <mit> license", pinned=True),
    Rule("apache-2", Priority.NAME, "<apache> license version 2", pinned=True),
    Rule("cc-by-nc", Priority.NAME, "<cc> by nc", pinned=True),
)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilaritySettings(width=3, threshold=0.9)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, with a third of them held out of training."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", is_language_holdout(), "text", "lang"
    )
    models = train_language_models(documents.filter("NOT held_out"))
    return identify_languages(documents, models).drop("text", "lang")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document, and flag those that resemble the ones labelled high quality."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    trusted = read_corpus_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = evaluate_quality(documents, train_log_ratios(documents, trusted))
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "log_ratio")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic sentences, with a fifth of the labels held out."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", is_toxicity_holdout(), "text"
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return score_toxicity(documents, train_toxicity(documents, labels)).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses and the positions of its base rule matches."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(documents, (*BASE_LICENSE_RULES, *STANDARD_RULES)).select(
        "doc_id",
        "n_words",
        F.size("pinned").cast("bigint").alias("n_base"),
        F.array_min("pinned.start").cast("bigint").alias("first_word"),
        F.array_max("pinned.start").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("pinned.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
        "detections",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    return round_trip(
        read_documents(spark, data_dir).select("doc_id", "text"), tokenizer_path()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back through the index."""
    store_path = new_folder_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, read them back, and resolve revisit records."""
    folder = new_folder_path(spark, "warc")
    archives_path = child_path(folder, "archives")
    write_archives(
        pages_to_captures(
            read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        archives_path,
    )
    headers = materialize_parquet(
        read_archives(spark, archives_path, with_payloads=False), folder, "headers"
    )
    return resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by ``source_weight``, and report how many words are taken from each document."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return plan_mix(documents, source_weight()).report()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark which one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    byte_vocab = load_byte_level_vocabulary(tokenizer_path(name=BYTE_TOKENIZER_NAME))
    piece_vocab = load_sentencepiece_vocabulary(
        tokenizer_path(name=PIECE_TOKENIZER_NAME)
    )
    aligned = align_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"),
        byte_vocab,
        piece_vocab,
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    count_columns = ("n_a", "n_b", "n_groups", "n_links")
    aligned_path = new_folder_path(spark, "aligned")
    aligned.select("doc_id", *count_columns, "links", digest).write.parquet(
        aligned_path, compression="zstd"
    )
    aligned = spark.read.parquet(aligned_path)
    return score_links(aligned, count_links(aligned)).select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by distance and list its most overrepresented terms."""
    return audit_sources(read_documents(spark, data_dir))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with at least one partition per core. A table with enough splits is not shuffled."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_NAME) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_weight() -> Column:
    """Assign the repeating weights 1, 2, 3 to the sources in name order."""
    return F.col("source_rank") % 3 + 1


def is_language_holdout() -> Column:
    return _in_fold(1, of=3)


def is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
