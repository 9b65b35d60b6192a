"""Test exact deduplication against a dict-based reference implementation. All texts are synthetic."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.llm import queries
from tablewright.llm.exact_dedup import (
    ExactDedupSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "t w o\twords\n",
            "tw o words \x0c",
            "twowords",
            "two\xa0words",
            "é é",
            "éé  ",
            "ab",
        ]
    ),
    *[
        (90, "again"),
        (90, "again"),
        (90, "other"),
        (None, "again"),
        (None, "alone"),
        (None, "alone"),
        (None, None),
    ],
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, hashlib.sha256(
                normalized_text.encode()
            ).hexdigest()


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    result_df = queries.exact_duplicates(spark, corpus_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string>"
    )
    assert_same_rows(
        collect_tuples(result_df),
        brute_force_dedup((row["doc_id"], row["text"]) for row in corpus["documents"]),
    )


@pytest.mark.parametrize(
    "sameness",
    [
        ExactDedupSettings(),
        ExactDedupSettings(digest=lambda content: F.length(content) % 2, salts=2),
    ],
)
def test_edge_cases_and_hash_collisions_match_brute_force(spark, sameness):
    documents_df = create_local_frame(
        spark, ROWS, "doc_id bigint, text string"
    ).repartition(5)
    expected = list(brute_force_dedup(ROWS))
    assert_same_rows(
        collect_tuples(find_exact_duplicates(documents_df, sameness)), expected
    )
    deduplicated_df = drop_exact_duplicates(documents_df, sameness).select("doc_id")
    assert_same_rows(
        collect_tuples(deduplicated_df), [row[:1] for row in expected if row[3]]
    )


def test_colliding_columns_are_preserved_or_ignored(spark):
    extra_columns = [
        "content",
        "digest",
        "rank",
        "row",
        "salt",
        "copies",
        "key",
        "kept",
        "a.b",
    ]
    documents_df = create_documents_df(spark, ["ab", "a b", "c"]).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df),
        [(1, "a b", *extra_columns), (2, "c", *extra_columns)],
    )
    assert_same_rows(
        collect_tuples(find_exact_duplicates(documents_df)),
        brute_force_dedup(enumerate(["ab", "a b", "c"])),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_handles_skewed_input_with_salted_aggregation(spark):
    text = F.when(F.col("id") % 3 == 0, "the same").otherwise(
        F.col("id").cast("string")
    )
    documents_df = spark.range(30_000, numPartitions=12).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    group_sizes_df = (
        find_exact_duplicates(documents_df, ExactDedupSettings(salts=4))
        .groupBy("group_size", "kept")
        .count()
    )
    assert_same_rows(
        collect_tuples(group_sizes_df),
        [(1, True, 20_000), (10_000, True, 1), (10_000, False, 9_999)],
    )
    plan = get_physical_plan(drop_exact_duplicates(documents_df))
    assert re.search(r"hashpartitioning\(digest#\w+, salt#.*\n.*partial_min", plan)
    assert "Python" not in plan and "Arrow" not in plan
