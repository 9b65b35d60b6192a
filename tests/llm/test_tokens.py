import hashlib
import json
import os
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.frames import create_local_frame
from tablewright.llm import queries, tokenizer
from tablewright.llm.bpe import TrieTokenizer, WordTrie, decode_tokens, encode_texts
from tablewright.llm.perfect_hash import PerfectHash
from tablewright.llm.token_store import TokenStore, read_token_store, write_token_store
from tablewright.llm.tokenizer import TextEncoder, TokenizerFile
from tablewright.storage import Folder
from tests.helpers import assert_same_rows, records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, create_documents_df

TEXT_STRATEGY = st.text() | st.text("aeinst'S.!<|> é́\n1")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_path())


@pytest.fixture(scope="module")
def encoders():
    tokenizer_file = TokenizerFile.read(queries.tokenizer_path())
    return TextEncoder(
        tokenizer_file, TrieTokenizer(tokenizer_file).encode
    ), TextEncoder.of_library(tokenizer_file)


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_round_trip_matches_reference_tokenizer(spark, corpus_dir, corpus, library):
    encoded = {
        row["doc_id"]: encode_token_ids(library, row["text"])
        for row in corpus["documents"]
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(
        collect_tuples(queries.bpe_round_trip(spark, corpus_dir)), expected
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encoders_match_reference_tokenizer_on_arbitrary_text(library, encoders, texts):
    for encode in encoders:
        assert encode(pa.array(texts, pa.string())).to_pylist() == [
            encode_token_ids(library, text) for text in texts
        ]


def test_encodes_words_with_shared_prefixes_beyond_cache_limit(
    library, encoders, monkeypatch
):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 0)
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("aoh", repeat=length)
    ]
    words += [
        f"{chr(first)}x{chr(last)}"
        for first in range(33, 256)
        for last in range(33, 256, 3)
    ]
    expected = [encode_token_ids(library, word) for word in words]
    assert all(encode(pa.array(words)).to_pylist() == expected for encode in encoders)
    assert WordTrie(["tea", "ten", "te", "a", "tea"]).branches == [
        (0, "a"),
        (0, "te"),
        (2, "tea"),
        (2, "ten"),
    ]


def test_byte_level_tokenizer_round_trip_is_lossless(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents_df = (
        create_documents_df(spark, EDGE_CASE_TEXTS)
        .withColumn("token_ids", F.lit("own"))
        .coalesce(1)
    )
    actual = by_id(decode_tokens(encode_texts(documents_df, path), path))
    reference_tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (actual[doc_id]["token_ids"], actual[doc_id]["decoded"]) == (
            encode_token_ids(reference_tokenizer, text),
            text or "",
        )
    assert encode_texts(create_documents_df(spark, []), path).count() == 0


def test_decoding_skips_null_and_unknown_ids(spark):
    tokens_df = create_local_frame(
        spark, [(None,), ([],), ([512, None, -3, 10**6, 513],)], "token_ids array<int>"
    ).coalesce(1)
    assert [
        row["decoded"]
        for row in records(decode_tokens(tokens_df, queries.tokenizer_path()))
    ] == ["", "", "in th"]


def test_token_store_round_trip_matches_reference_tokenizer(
    spark, corpus_dir, corpus, library
):
    expected, offset = [], 0
    for row in sorted(corpus["documents"], key=lambda row: row["doc_id"]):
        ids = [*encode_token_ids(library, row["text"]), 2]
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert_same_rows(
        collect_tuples(queries.token_store_round_trip(spark, corpus_dir)), expected
    )


def test_shards_store_raw_ids_in_order_and_lookups_match_only_existing_keys(
    spark, tmp_path, library
):
    keys = [
        (-5, 0),
        (3, 0),
        (3, 1),
        (3, 2),
        *((doc_id, 0) for doc_id in range(10, 200, 2)),
        (None, 0),
        (None, 1),
    ]
    texts = [None, "a", "a", "b", *(f"text {i}" for i in range(95)), "", "x"]
    rows = [
        (doc_id, text, "own", "own")
        for (doc_id, _), text in zip(keys, texts, strict=True)
    ]
    documents_df = create_local_frame(
        spark, rows[::-1], "doc_id bigint, text string, occurrence string, shard string"
    )
    store_path, eos_id = tmp_path / "a store", 70_000
    write_token_store(
        documents_df,
        str(store_path),
        queries.tokenizer_path(),
        eos_id,
        keys_per_index=2,
    )
    expected = [[*encode_token_ids(library, text), eos_id] for text in texts]

    id_type = json.loads((store_path / "manifest.json").read_text())["id_type"]
    raw_ids = np.concatenate(
        [np.fromfile(shard, id_type) for shard in sorted(store_path.glob("*.bin"))]
    )
    assert raw_ids.tolist() == [token for ids in expected for token in ids]
    store = TokenStore.open(Folder.from_uri(store_path.as_uri()))
    assert [store.get(*key).tolist() for key in keys] == expected
    assert not any(store.get(doc_id) is not None for doc_id in range(11, 1000, 2))
    lookup_df = create_local_frame(
        spark, [(12,), (12,), (13,), (None,)], "doc_id bigint"
    )
    actual = {
        row["doc_id"]: row["ids"]
        for row in records(read_token_store(spark, str(store_path), lookup_df))
    }
    assert actual == {doc_id: store.get(doc_id).tobytes() for doc_id in (12, None)}
    with pytest.raises(FileExistsError):
        write_token_store(
            documents_df, str(store_path), queries.tokenizer_path(), eos_id
        )


@pytest.mark.parametrize("hot_id", [None, 7])
def test_duplicate_rows_are_spread_across_shards_and_numbered_consecutively(
    spark, tmp_path, library, hot_id
):
    duplicates_df = spark.range(600, numPartitions=6).selectExpr(
        f"bigint({hot_id or 'NULL'}) AS doc_id", "'same' AS text"
    )
    documents_df = duplicates_df.union(create_documents_df(spark, ["first"]))
    write_token_store(
        documents_df,
        str(tmp_path),
        queries.tokenizer_path(),
        2,
        text_bytes_per_shard=400,
    )
    first_length, duplicate_length = (
        len(encode_token_ids(library, text)) + 1 for text in ("first", "same")
    )

    assert (
        max(TokenStore.open(Folder.at(spark, str(tmp_path))).manifest.shard_sizes)
        <= first_length + 200 * duplicate_length
    )
    expected = [
        (0, 0, 0),
        *((hot_id, i, first_length + i * duplicate_length) for i in range(600)),
    ]
    assert_same_rows(
        collect_tuples(
            read_token_store(spark, str(tmp_path)).select(
                "doc_id", "occurrence", "start"
            )
        ),
        expected,
    )


def test_empty_token_store_returns_no_documents(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []), str(tmp_path), queries.tokenizer_path(), 2
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0
    assert TokenStore.open(Folder.at(spark, str(tmp_path))).get(1) is None


@pytest.mark.parametrize("size", [0, 1, 64, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash(keys)) == list(range(size))
    assert perfect_hash.bits.nbytes * 8 <= 4 * size + 512
