"""License detection with prioritized regex rules, using built-in Spark functions and no shuffle.

Rules are stored in a single array literal rather than one expression each, so the query plan stays small as the
rule set grows. Each text is tokenized once and prefiltered by keyword. Most texts contain no keywords and skip
matching; the rest only evaluate rules whose keywords they contain. No step is quadratic in text length or match count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.license_rules import CONFIDENCE, STANDARD_RULES, Rule
from tablewright.llm.relational import with_struct_fields

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Tokenization strips ASCII punctuation, so this delimiter cannot collide with the text.
MATCH_DELIMITER = "#"

RULES_SCHEMA = """array<struct<
    rank int, label string, priority int, confidence double, pinned boolean, keywords array<string>, regex string>>"""


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Detect licenses in ``text`` and add the columns below. Word offsets are zero-based and ``stop`` is exclusive.

    - ``n_words``: the word count.
    - ``detections``: unsuppressed matches in text order, with ``label``, ``start``, ``stop`` and ``confidence``.
    - ``pinned``: all matches of pinned rules, including suppressed ones, with the same schema.
    - ``licenses``: the sorted, distinct labels from ``detections`` and ``pinned``.
    - ``score``: the highest detection confidence, or 0 if there are no detections.

    A match contained in another is suppressed in favor of the longer, more specific one. Identical spans are
    resolved by highest priority, then by rule order. Each remaining match is suppressed if it partially overlaps
    a higher-priority match.

    Null or empty text has no words and no matches. There is no limit on text or match length. Identical texts give
    identical results, empty input gives empty output, and existing columns with the same names are overwritten.
    """
    if not all(rule.keywords for rule in rules):
        raise ValueError("every rule needs a keyword")
    keywords = _typed_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )
    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )

    def scan_words(words: Column) -> Column:
        matches_expr = _bind_once(
            F.array_intersect(words, keywords),
            lambda matched_keywords: _find_matches(
                words, matched_keywords, _rules_literal(rules)
            ),
        )
        return _bind_once(
            matches_expr,
            lambda matches: _bind_once(
                _resolve_overlaps(matches),
                lambda detections: _build_scan_result(words, matches, detections),
            ),
        )

    return with_struct_fields(
        documents,
        _bind_once(
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0), scan_words
        ),
    )


def _rules_literal(rules: Sequence[Rule]) -> Column:
    rows = [
        {
            "rank": rank,
            "label": rule.label,
            "priority": rule.priority,
            "confidence": CONFIDENCE[rule.priority],
            "pinned": rule.pinned,
            "keywords": rule.keywords,
            "regex": f" (?:{rule.regex})(?= )",
        }
        for rank, rule in enumerate(sorted(rules, key=lambda rule: -rule.priority))
    ]
    return _typed_literal(rows, RULES_SCHEMA)


def _find_matches(words: Column, matched_keywords: Column, rules: Column) -> Column:
    """Return all matches of rules that pass the keyword prefilter, sorted by start, descending length and rank."""
    candidate_rules = F.filter(
        rules, lambda rule: F.arrays_overlap(rule["keywords"], matched_keywords)
    )
    normalized_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    matches = _bind_once(
        normalized_text,
        lambda text: F.flatten(
            F.transform(candidate_rules, lambda rule: _find_rule_matches(rule, text))
        ),
    )
    return F.when(F.size(matched_keywords) > 0, F.sort_array(matches)).otherwise(
        F.array()
    )


def _find_rule_matches(rule: Column, text: Column) -> Column:
    """Return one rule's matches with their word offsets.

    The text is split into alternating unmatched and matched segments. Every word is preceded by a space, so
    counting spaces gives the offsets.
    """
    segments = F.split(
        F.regexp_replace(
            text, rule["regex"], F.lit(f"{MATCH_DELIMITER}$0{MATCH_DELIMITER}")
        ),
        MATCH_DELIMITER,
    )
    word_counts = F.transform(
        segments,
        lambda segment: F.octet_length(segment)
        - F.octet_length(F.replace(segment, F.lit(" "))),
    )

    def build_match(start: Column, stop: Column) -> Column:
        rule_fields = (
            rule[name].alias(name)
            for name in ("rank", "label", "priority", "confidence", "pinned")
        )
        return F.struct(
            start.alias("start"),
            (start - stop).alias("shortness"),
            stop.alias("stop"),
            *rule_fields,
        )

    def build_matches(end_offsets: Column) -> Column:
        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(end_offsets) - 1), lambda i: i % 2 == 1
        )
        return F.transform(
            match_indices, lambda i: build_match(end_offsets[i - 1], end_offsets[i])
        )

    return _bind_once(
        _prefix_scan(word_counts, lambda left, right: left + right), build_matches
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Drop matches that are nested, overlap a higher-priority match or have no label.

    ``matches`` is sorted, so a match is nested if and only if an earlier match ends at or after its ``stop``.
    """
    running_max_stops = _prefix_scan(
        F.transform(matches, lambda match: match["stop"]), F.greatest
    )

    def drop_nested(max_stops: Column) -> Column:
        return F.filter(
            matches,
            lambda match, i: (i == 0) | (match["stop"] > F.get(max_stops, i - 1)),
        )

    def drop_suppressed(candidates: Column, max_length: Column) -> Column:
        def is_suppressed(match: Column, i: Column) -> Column:
            # Start offsets are distinct, so at most max_length candidates on either side can overlap this match.
            neighbors = F.slice(
                candidates, F.greatest(i + 1 - max_length, F.lit(1)), 2 * max_length + 1
            )
            return F.exists(
                neighbors,
                lambda other: (other["priority"] > match["priority"])
                & _overlaps(match, other),
            )

        return F.filter(
            candidates,
            lambda match, i: match["label"].isNotNull() & ~is_suppressed(match, i),
        )

    def resolve_partial_overlaps(candidates: Column) -> Column:
        return _bind_once(
            -F.array_min(candidates["shortness"]),
            lambda max_length: drop_suppressed(candidates, max_length),
        )

    return _bind_once(
        _bind_once(running_max_stops, drop_nested), resolve_partial_overlaps
    )


def _overlaps(left: Column, right: Column) -> Column:
    return (left["start"] < right["stop"]) & (right["start"] < left["stop"])


def _build_scan_result(words: Column, matches: Column, detections: Column) -> Column:
    def select_output_fields(match: Column) -> Column:
        return F.struct(
            *(
                match[name].alias(name)
                for name in ("label", "start", "stop", "confidence")
            )
        )

    pinned = F.filter(matches, lambda match: match["pinned"])
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.transform(detections, select_output_fields).alias("detections"),
        F.transform(pinned, select_output_fields).alias("pinned"),
        F.sort_array(F.array_union(detections["label"], pinned["label"])).alias(
            "licenses"
        ),
        F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias("score"),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array using ``combine``.

    Doubling the stride (Hillis-Steele) takes log n passes, whereas appending would copy the array n times.
    """

    def apply_scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return _bind_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")),
            arr,
            apply_scan_step,
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
