"""Test the source divergence audit against a Counter-based reference implementation. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.llm import queries
from tablewright.llm.divergence import AuditSettings, audit_sources
from tablewright.llm.term_counts import count_terms
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SCHEMA = "lang string, source string, text string"
ROWS = [
    *[
        ("en", f"site {i % 7}", generate_text(i, 60, "abc" + "defghij"[i % 7]))
        for i in range(70)
    ],
    *[
        (lang, source, text)
        for text in EDGE_CASE_TEXTS
        for lang, source in [(None, None), ("", "é"), ("en", "odd")]
    ],
    *[("", "", "Zebra zebra ZEBRA Ärger ärger 🙂 ｚ x_y")] * 3,
    *[
        ("en", "silent", None),
        ("few", "one", "a b"),
        ("few", "two", "c"),
        ("solo", "x", "a a"),
        ("solo", "x", "a"),
    ],
]


def brute_force_divergence(rows, settings):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(counts, vocabulary):
        total = sum(counts[term] + settings.smoothing for term in vocabulary)
        return {
            term: 1 + settings.scale * (counts[term] + settings.smoothing) // total
            for term in vocabulary
        }

    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= settings.min_documents
        ]
        source_dists = {
            source: compute_distribution(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        lang_dist = compute_distribution(
            sum(source_counts.values(), Counter()), vocabulary
        )
        for source, dist in source_dists.items():
            distances = {
                name: sum(abs(dist[t] - source_dists[name][t]) for t in vocabulary)
                for name in source_dists
                if name != source
            }
            terms = {
                t: dist[t] - lang_dist[t]
                for t in vocabulary
                if source_counts[source][t] and dist[t] > lang_dist[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, settings.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    result_df = queries.source_divergence(spark, corpus_dir)
    string_dtypes = [(name, "string") for name in ("lang", "source", "part", "item")]
    assert result_df.dtypes == [*string_dtypes, ("value", "bigint"), ("rank", "int")]
    rows = [(row["lang"], row["source"], row["text"]) for row in corpus["documents"]]
    assert_same_rows(
        collect_tuples(result_df), brute_force_divergence(rows, AuditSettings())
    )


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"digest_bits": 9, "tile_sources": 2, "tile_terms": 100},
        {"digest_bits": 1, "scale": 10**18},
    ],
)
def test_edge_cases_match_brute_force_across_digest_tile_and_scale_settings(
    spark, changes
):
    settings = replace(AuditSettings(min_documents=2, top_terms=5), **changes)
    colliding_columns = {
        name: F.lit(1)
        for name in ("group", "lang_no", "digest", "term", "count", "value")
    }
    documents_df = (
        create_local_frame(spark, ROWS, SCHEMA)
        .withColumns(colliding_columns)
        .repartition(3)
    )
    assert_same_rows(
        collect_tuples(audit_sources(documents_df, settings)),
        brute_force_divergence(ROWS, settings),
    )


def test_rare_terms_are_dropped_despite_hash_collisions(spark):
    rows = [
        ("en", "web", f"common {word}")
        for word in ("alpha", "beta", "gamma", "delta", "beta")
    ]
    term_counts = count_terms(
        create_local_frame(spark, rows, SCHEMA), min_documents=2, digest_bits=1
    )
    assert "string" not in dict(term_counts.counts.dtypes).values()
    result_df = term_counts.counts.join(
        term_counts.terms, ["lang_no", "digest", "variant"]
    ).select("term", "count")
    assert_same_rows(collect_tuples(result_df), [("common", 5), ("beta", 2)])


@pytest.mark.parametrize("rows", [[], [("en", "a", None), ("en", "b", "1 2")]])
def test_handles_empty_input_and_texts_without_terms(spark, rows):
    assert_same_rows(
        collect_tuples(audit_sources(create_local_frame(spark, rows, SCHEMA))),
        brute_force_divergence(rows, AuditSettings()),
    )
