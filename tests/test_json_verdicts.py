"""Tests for JSON parse status against a strict parser. All inputs, including malformed ones, are synthetic."""

import json
import random

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.functions.json_syntax import is_valid_json_sql
from tablewright.operators.documents import (
    json_parse_status,
    with_overflow_flag,
    with_json,
    with_json_items,
)
from tests.awkward_rows import NON_OBJECT_BODIES
from tests.brute_force.json_rules import INVALID, parse
from tests.helpers import collect_tuples

BEYOND_LIMITS = [
    "[" * 1100 + "]" * 1100,
    '{"k":[' * 600 + "]}" * 600,
    "9" * 1200,
    '{"' + "n" * 60_000 + '":1}',
]
WITHIN_LIMITS = [
    "[" * 900 + "]" * 900,
    "9" * 900,
    '"' + "s" * 60_000 + '"',
    json.dumps('":[{' * 20_000),
]
INVALID_JSON_FRAGMENTS = [
    "NaN",
    "01",
    "'x'",
    '{"a":1,"\\u0061":2}',
    "[1,]",
    '{"a"}',
    "[1}",
    '"\\x"',
    '"\t"',
    "1 2",
    "[",
    '{"a":1,2}',
]
VALID_JSON_FRAGMENTS = [
    "0.5",
    '{"id":7,"tags":["a","]"]}',
    '"say \\"hi\\" \\\\"',
    "[[],{}]",
]


def test_syntax_check_matches_strict_parser_on_mutated_json(spark):
    rng = random.Random(5)
    seed_texts = [
        *VALID_JSON_FRAGMENTS,
        '{"a":{"a":[1,-2.5e+3,{"b":null}],"b":true},"é\\n":[[false],"\\u00e9"], "b" : {} }',
        " [ 0 ] ",
    ]
    texts = (
        [text for text in NON_OBJECT_BODIES if text is not None]
        + INVALID_JSON_FRAGMENTS
        + seed_texts
        + ["1],[2", "][", '{"a":1}}']
    )
    for _ in range(4000):
        chars = list(rng.choice(seed_texts[1:]))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'[]{}",:\\ 0a-.e\n', '"a"', "[]"]
            )
        texts.append("".join(chars))
    results = collect_tuples(
        create_local_frame(spark, zip(texts), "text string").selectExpr(
            "text", is_valid_json_sql("text")
        )
    )
    assert [
        text for text, is_valid in results if is_valid != (parse(text) is not INVALID)
    ] == []
    assert 400 < sum(is_valid for _, is_valid in results) < 3600


@settings(
    max_examples=1,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(st.integers())
def test_parse_status_matches_strict_parser_from_1kb_to_5mb(spark, seed):
    rng, cases = random.Random(seed), []
    for size in [1000] * 40 + [52_000] * 20 + [500_000] * 2 + [5_000_000]:
        filler = rng.choice(VALID_JSON_FRAGMENTS)
        edge_cases = [
            rng.choice(fragments)
            for fragments in (BEYOND_LIMITS, WITHIN_LIMITS, INVALID_JSON_FRAGMENTS)
            if rng.random() < 0.5
        ]
        parts = rng.sample(
            [",".join([filler] * (size // len(filler + ","))), *edge_cases],
            len(edge_cases) + 1,
        )
        text = rng.choice(["[%s]", '{"v":[%s]}']) % ",".join(parts)
        exceeds_limits = set(edge_cases) & set(BEYOND_LIMITS)
        cases.append(
            (
                text,
                (
                    "invalid"
                    if parse(text) is INVALID
                    else "too_large" if exceeds_limits else "valid"
                ),
            )
        )
    texts_df = with_overflow_flag(
        create_local_frame(spark, cases, "text string, expected string").repartition(4)
    )
    for parser in (with_json, with_json_items):
        status_df = parser(texts_df, "text", "value").select(
            "expected", json_parse_status(F.isnotnull("value")).alias("found")
        )
        assert set(collect_tuples(status_df)) == {
            (status, status) for status in ("valid", "invalid", "too_large")
        }
