"""Test license detection. All license notices are synthetic."""

import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm.license_rules import STANDARD_RULES, Priority, Rule
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.queries import license_findings
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, create_documents_df

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "a Creative Commons Attribution-NoDerivatives 4.0 International Licence": [
        "cc-by-nd"
    ],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See https://www.apache.org/licenses/LICENSE-2.0 or use GPLv3": [
        "apache-2",
        "gpl-3",
    ],
    "Copyright (c) 2020 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "It is not licensed under the MIT License.": [],
    "Er kam mit dem Zug, and an Apache license plate.": [],
    "under the mit licenseé": [],
}


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_scan(text, rules):
    """Apply every rule without keyword prefiltering and resolve overlaps by comparing all pairs of matches."""
    normalized = " " + " ".join(tokenize_words(text)) + " "
    spans = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            -rule.priority,
            rule_index,
            rule.label,
        )
        for rule_index, (rule, regex) in enumerate(rules)
        for match in regex.finditer(normalized)
    ]

    def covers(other, span):
        return (
            other[0] <= span[0]
            and span[1] <= other[1]
            and (other[:2] != span[:2] or other < span)
        )

    def overlaps_with_higher_priority(other, span):
        return other[2] < span[2] and other[0] < span[1] and span[0] < other[1]

    outermost_spans = [
        span for span in spans if not any(covers(other, span) for other in spans)
    ]
    resolved_spans = [
        span
        for span in outermost_spans
        if not any(
            overlaps_with_higher_priority(other, span) for other in outermost_spans
        )
    ]
    return [
        (label, start, stop)
        for start, stop, _, _, label in sorted(resolved_spans)
        if label
    ]


def test_query_reports_base_license_phrases(spark, corpus, tmp_path):
    texts = [row["text"] for row in corpus["documents"]]
    texts += [*LICENSE_NOTICES, "CC-BY-NC cc by nc " * 3000 + "Under the MIT license"]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = license_findings(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    for doc_id, row in by_id(result_df).items():
        words = tokenize_words(texts[doc_id])
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert tuple(row.values())[1:6] == (
            len(words),
            len(matches),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_every_rule_passes_keyword_prefilter_and_matches_brute_force(spark):
    search_settings = settings(database=None, phases=[Phase.generate], derandomize=True)
    examples = [
        find(
            st.from_regex(
                rule.regex.replace(r"\S+", "x").replace(r"\d", "2"), fullmatch=True
            ),
            bool,
            settings=search_settings,
        )
        for rule in STANDARD_RULES
    ]
    for rule, example in zip(STANDARD_RULES, examples):
        assert set(rule.keywords) & set(example.split()), rule
    texts = [*LICENSE_NOTICES, *examples, " ".join(examples), *EDGE_CASE_TEXTS]
    rows_by_id = by_id(scan_licenses(create_documents_df(spark, texts)))
    compiled_rules = [
        (rule, re.compile(f" (?:{rule.regex})(?= )")) for rule in STANDARD_RULES
    ]
    for doc_id, text in enumerate(texts):
        assert [
            tuple(detection.values())[:3]
            for detection in rows_by_id[doc_id]["detections"]
        ] == brute_force_scan(text, compiled_rules)
    assert [
        rows_by_id[doc_id]["licenses"] for doc_id in range(len(LICENSE_NOTICES))
    ] == list(LICENSE_NOTICES.values())


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(spark):
    rules = [
        Rule("first", Priority.NAME, "<a> b"),
        Rule("second", Priority.NAME, "a <b>"),
        Rule("inside", Priority.TAG, "<b>"),
        Rule("stronger", Priority.NOTICE, "b <c>"),
    ]
    documents_df = create_documents_df(spark, ["a b", "a b c", "b"]).withColumn(
        "Score", F.lit("own")
    )
    result_df = (
        scan_licenses(documents_df.union(documents_df), rules)
        .orderBy("doc_id")
        .select("licenses", "score")
    )
    assert (
        collect_tuples(result_df)
        == [(["first"], 0.6)] * 2 + [(["stronger"], 0.85)] * 2 + [(["inside"], 1.0)] * 2
    )
    assert scan_licenses(documents_df.limit(0), rules).count() == 0
    with pytest.raises(ValueError, match="keyword"):
        scan_licenses(documents_df, [Rule("ungated", Priority.NAME, "a")])


def test_long_match_suppresses_all_overlapping_lower_priority_matches(spark):
    high_priority_rule = Rule("strong", max(Priority), "<w0>(?: w[0-9]+){149}")
    low_priority_rules = [
        Rule("weak", min(Priority), f"<w{start}>(?: w[0-9]+){{149}}")
        for start in range(1, 120)
    ]
    documents_df = create_documents_df(spark, [" ".join(f"w{i}" for i in range(300))])
    assert collect_tuples(
        scan_licenses(documents_df, [high_priority_rule, *low_priority_rules]).select(
            "licenses"
        )
    ) == [(["strong"],)]
