"""Test token alignment against a byte-by-byte comparison of full-text encodings. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.frames import create_local_frame
from tablewright.llm import queries
from tablewright.llm.alignment import (
    align_tokens,
    count_links,
    parse_groups,
    score_links,
)
from tablewright.llm.arrays import lengths_to_offsets
from tablewright.llm.galloping import EndOffsetLists, intersect_intervals
from tablewright.llm.vocabularies import (
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
)
from tests.helpers import assert_same_rows, records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

BYTE_TOKENIZER_PATH = queries.tokenizer_path(name=queries.BYTE_TOKENIZER_NAME)
PIECE_TOKENIZER_PATH = queries.tokenizer_path(name=queries.PIECE_TOKENIZER_NAME)
METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x00\x85\xa0 　'.;1é漢🙂",
    "'s",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def vocabularies():
    return load_byte_level_vocabulary(
        BYTE_TOKENIZER_PATH
    ), load_sentencepiece_vocabulary(PIECE_TOKENIZER_PATH)


def brute_force_alignment(texts):
    """Return the expected ``METRIC_COLUMNS`` values for each text."""
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_PATH)
    model = SentencePieceProcessor(model_file=PIECE_TOKENIZER_PATH)
    tokenizer.encode_special_tokens = True
    byte_lookups = [vocabulary.token_bytes.to_pylist() for vocabulary in vocabularies()]

    def align(text):
        encodings = (
            [
                tokenizer.encode(f" {text}", add_special_tokens=False).ids,
                model.encode(text),
            ]
            if text
            else [[], []]
        )
        tokens = [
            [lookup[token_id] for token_id in ids]
            for ids, lookup in zip(encodings, byte_lookups)
        ]
        if any(b"".join(sequence) != f" {text}".encode() for sequence in tokens):
            return [], [], [], []
        byte_to_token = [
            [i for i, token in enumerate(sequence) for _ in token]
            for sequence in tokens
        ]
        links = sorted(set(zip(*byte_to_token)))
        groups = []
        for (prev_a, prev_b), (a, b) in zip([(-1, -1), *links], links):
            if a > prev_a and b > prev_b:
                groups.append(({}, {}))
            groups[-1][0][a], groups[-1][1][b] = str(encodings[0][a]), str(
                encodings[1][b]
            )
        serialized_groups = [
            "|".join(",".join(side.values()) for side in group) for group in groups
        ]
        return (
            *encodings,
            serialized_groups,
            [(encodings[0][a], encodings[1][b]) for a, b in links],
        )

    alignments = list(map(align, texts))
    link_counts = Counter(link for *_, links in alignments for link in links)
    max_counts = Counter()
    for (_, b), count in link_counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            *map(len, (a, b, groups, links)),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
            ";".join(groups),
        )
        for a, b, groups, links in alignments
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ab", "b", "b", ""]), max_size=300),
        max_size=6,
    ),
    st.booleans(),
)
def test_galloping_search_finds_common_end_offsets_and_overlaps(boundary_lists, swap):
    ends, counts, offset = {"a": [], "b": []}, {"a": [], "b": []}, 0
    for boundaries in boundary_lists:
        boundaries = [*boundaries, "ab"] if boundaries else []
        for side in "ab":
            side_ends = [
                offset + position
                for position, boundary in enumerate(boundaries, 1)
                if side in boundary
            ]
            ends[side] += side_ends
            counts[side].append(len(side_ends))
        offset += len(boundaries)
    sides = "ba" if swap else "ab"
    a, b = (ends[side] for side in sides)
    common, overlapping = intersect_intervals(
        *(
            EndOffsetLists(np.array(ends[side]), lengths_to_offsets(counts[side]))
            for side in sides
        )
    )
    assert common.T.tolist() == [
        [a.index(end), b.index(end)] for end in sorted(set(a) & set(b))
    ]
    expected_overlaps = {
        (np.searchsorted(a, end), np.searchsorted(b, end))
        for end in range(1, offset + 1)
    }
    assert list(map(tuple, overlapping.T)) == sorted(expected_overlaps)


def test_token_bytes_match_library_decoding():
    a, b = (vocabulary.token_bytes.to_pylist() for vocabulary in vocabularies())
    id_sequences = [[token_id] for token_id in range(len(a))]
    decoded = Tokenizer.from_file(BYTE_TOKENIZER_PATH).decode_batch(
        id_sequences, skip_special_tokens=False
    )
    assert [token.decode(errors="replace") for token in a] == decoded
    model = SentencePieceProcessor(model_file=PIECE_TOKENIZER_PATH)
    assert [b[model.piece_to_id(piece)] for piece in ("<0xC3>", "▁the", "▁▁")] == [
        b"\xc3",
        b" the",
        b"  ",
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    result_df = queries.token_alignment(spark, corpus_dir)
    assert result_df.dtypes == [
        *((name, "bigint") for name in ("doc_id", *METRIC_COLUMNS[:-1])),
        ("groups_sha256", "string"),
    ]
    expected = brute_force_alignment(row["text"] for row in corpus["documents"])
    assert_same_rows(
        collect_tuples(result_df),
        [
            (
                row["doc_id"],
                *metrics,
                groups and hashlib.sha256(groups.encode()).hexdigest(),
            )
            for row, (*metrics, groups) in zip(corpus["documents"], expected)
        ],
    )


@pytest.mark.parametrize(
    ("words_apart", "max_broadcast_pairs"), [(True, 1 << 20), (True, 40), (False, 1)]
)
def test_edge_cases_match_brute_force_across_split_and_broadcast_settings(
    spark, words_apart, max_broadcast_pairs
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        "a  ",
        "spoilt by ▁ alone",
        "▁ a",
        "漢字" * 3000,
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    vocab_a, vocab_b = vocabularies()
    aligned_df = align_tokens(
        create_documents_df(spark, texts),
        replace(vocab_a, encodes_words_apart=words_apart),
        vocab_b,
    )
    scored_df = score_links(aligned_df, count_links(aligned_df), max_broadcast_pairs)
    assert collect_tuples(
        scored_df.orderBy("doc_id").select(METRIC_COLUMNS)
    ) == brute_force_alignment(texts)


def test_groups_and_links_store_token_ids_in_text_order(spark):
    vocab_a, vocab_b = vocabularies()
    aligned_df = align_tokens(
        create_documents_df(spark, ["Unbelievably, 12345 naïve 🙂", None]),
        vocab_a,
        vocab_b,
    )
    row, null_text_row = records(
        aligned_df.withColumn("groups", parse_groups(F.col("groups"))).orderBy("doc_id")
    )
    assert (null_text_row["groups"], null_text_row["links"]) == ([], b"")
    for group in row["groups"]:
        tokens = (
            vocab_a.token_bytes.take(group["a"]).to_pylist(),
            vocab_b.token_bytes.take(group["b"]).to_pylist(),
        )
        assert set(accumulate(tokens[0])) & set(accumulate(tokens[1])) == {
            b"".join(tokens[0])
        }
    links = np.frombuffer(row["links"], "<u4").reshape(-1, 2).tolist()
    assert len(links) == row["n_links"] and links[0] == [
        row["groups"][0]["a"][0],
        row["groups"][0]["b"][0],
    ]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    extra_columns = ["links", "n_best", "groups", "row", "rare", "others", "a.b"]
    rows = [(1, "twice over"), (1, "twice over"), (None, "no id")]
    documents_df = create_local_frame(
        spark, rows, "doc_id bigint, text string"
    ).withColumns({name: F.lit(7) for name in extra_columns})
    aligned_df = align_tokens(documents_df, *vocabularies())
    scored_df = score_links(aligned_df, count_links(aligned_df), max_broadcast_pairs=1)
    expected = [
        (row[0], 7, 7, 7, 7, *metrics)
        for row, metrics in zip(rows, brute_force_alignment(text for _, text in rows))
    ]
    assert_same_rows(
        collect_tuples(
            scored_df.select(
                "doc_id", "row", "rare", "others", "`a.b`", *METRIC_COLUMNS
            )
        ),
        expected,
    )
    assert (
        score_links(aligned_df.limit(0), count_links(aligned_df.limit(0))).count() == 0
    )
