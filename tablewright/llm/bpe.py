"""Trie-based byte-pair encoding (BPE) and decoding.

Dropping the last token of a string's encoding gives the encoding of the remaining prefix. Storing the *last token*
of each prefix therefore describes the encodings of all prefixes, and it can be computed from the last tokens of the
shorter ones. Distinct words are inserted into a trie, a depth-first traversal computes that state once per node, and
each word's tokens are recovered by backtracking. Results match the ``tokenizers`` library without special tokens
added; its normalizer and pre-tokenizer prepare the words, but its BPE model is not used.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.arrays import to_list_array, lengths_to_offsets
from tablewright.llm.tasks import Columns, sanitise_text, with_computed_columns
from tablewright.llm.tokenizer import TextEncoder, TokenizerFile, to_byte_level_word

NO_TOKEN = -1
MAX_CACHED_PAIRS = 500_000


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each row's ``text`` into ``token_ids``. Null or empty text gives an empty array.

    Special tokens that appear literally in a text are encoded as those tokens. Identical texts get identical ids,
    and empty input gives empty output. Texts are never truncated, and the added columns overwrite input columns
    with the same names.
    """
    codec = _LazyCodec(tokenizer_path)
    return with_computed_columns(
        documents, sanitise_text(), codec.encoding, "token_ids array<int>"
    )


def decode_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded``, keeping special tokens.

    Null arrays are treated as empty, and null or unknown ids are skipped. If the tokenizer has no decoder,
    tokens are joined with spaces.
    """
    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    return with_computed_columns(
        encoded, ids, _LazyCodec(tokenizer_path).decoding, "decoded string"
    )


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode_texts`` and ``decode_tokens`` in one pass, to show each text as a model will see it."""
    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(
        documents, sanitise_text(), _LazyCodec(tokenizer_path).round_trip, schema
    )


class WordTrie:
    """A path-compressed trie, stored in depth-first order.

    Words are inserted in sorted order, so each adds one branch at the depth of its common prefix with the
    previous word. No per-node objects are allocated, regardless of word length.
    """

    def __init__(self, words: Iterable[str]) -> None:
        self.branches: list[tuple[int, str]] = []
        prev_word = ""
        for word in sorted(set(words)):
            depth = min(len(prev_word), len(word))
            while prev_word[:depth] != word[:depth]:
                depth //= 2
            while prev_word[depth : depth + 1] == word[depth]:
                depth += 1
            self.branches.append((depth, word))
            prev_word = word


class BpeMergeModel:
    """An incremental BPE model that computes a prefix's last token from the last tokens of shorter prefixes."""

    def __init__(self, model: dict) -> None:
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"only BPE models without {', '.join(unsupported_options)} are supported"
            )
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._widths = dict.fromkeys(self._ids.values(), 1)
        self._by_pair: dict[tuple[int, int], tuple[int, int]] = {}
        self._origins: dict[int, tuple[int, int]] = {}
        self._crossings: dict[int, int] = {}
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        seen_ids = set()
        for rank, (first, second) in enumerate(merge_pairs):
            left_id = self._ids[first]
            right_id = self._ids[second]
            merged_id = self._ids[first + second]
            if merged_id in seen_ids:
                raise ValueError(
                    f"token {first + second!r} is made by two merges, or after it is used"
                )
            seen_ids.update((left_id, right_id, merged_id))
            self._by_pair[left_id, right_id], self._origins[merged_id] = (
                rank,
                merged_id,
            ), (rank, right_id)
            self._widths[merged_id] = self._widths[left_id] + self._widths[right_id]

    def encode(self, trie: WordTrie) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its token ids. ``last_tokens[n]`` is the last token of the current n-symbol prefix."""
        ids = self._ids
        widths = self._widths
        last_tokens = [NO_TOKEN]
        for depth, word in trie.branches:
            del last_tokens[depth + 1 :]
            for symbol in word[len(last_tokens) - 1 : -1]:
                last_tokens.append(self._step(last_tokens, ids[symbol]))
            # The last symbol carries the end-of-word suffix, so it is a leaf that longer words cannot share.
            tokens = [self._step(last_tokens, ids[word[-1] + self._word_end])]
            prefix_length = len(word) - widths[tokens[0]]
            while prefix_length:
                tokens.append(last_tokens[prefix_length])
                prefix_length -= widths[last_tokens[prefix_length]]
            yield word, tokens[::-1]

    def _step(self, last_tokens: list[int], token: int) -> int:
        """Return the last token after appending the symbol ``token`` and merging leftwards until no merge applies."""
        while (prev_token := last_tokens[-self._widths[token]]) != NO_TOKEN:
            merged = self._crossings.get(prev_token << 32 | token)
            if merged is None:
                merged = self._crossing(prev_token, token)
            if merged == NO_TOKEN:
                break
            token = merged
        return token

    def _crossing(self, prev_token: int, token: int) -> int:
        """Return the result of the earliest merge of a suffix of ``prev_token`` with ``token``, or ``NO_TOKEN``.

        While ``prev_token`` is being built, each right-most subtoken is available until the merge that consumes it.
        On equal ranks, the left pair takes priority.
        """
        merged = NO_TOKEN
        suffix = prev_token
        consumed_rank = math.inf
        while suffix != NO_TOKEN:
            rank, candidate = self._by_pair.get((suffix, token), (math.inf, NO_TOKEN))
            if rank < consumed_rank:
                merged = candidate
            consumed_rank, suffix = self._origins.get(suffix, (0, NO_TOKEN))
        if len(self._crossings) < MAX_CACHED_PAIRS:
            self._crossings[prev_token << 32 | token] = merged
        return merged


class TrieTokenizer:
    """Encodes and decodes text using the configuration in a tokenizer file."""

    def __init__(self, file: TokenizerFile) -> None:
        config = json.loads(file.content)
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = Tokenizer.from_str(json.dumps(config | empty_model_config))
        unsupported_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(config["normalizer"]),
        )
        if any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ):
            raise ValueError(
                "only added tokens that match exactly as they are spelt are supported"
            )
        if '"ByteLevel"' not in json.dumps(config["pre_tokenizer"]):
            raise ValueError("only byte-level tokenizers are supported")
        self._merges = BpeMergeModel(config["model"])
        self._by_words = file.by_words
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._decoder = hf_tokenizer.decoder
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        id_to_token = {
            token_id: token
            for token, token_id in (config["model"]["vocab"] | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        pretokenized = list(map(self._parts, texts))
        trie = WordTrie(
            part for parts in pretokenized for part in parts if isinstance(part, str)
        )
        tokens_by_part = dict(self._merges.encode(trie)) | {
            token_id: [token_id] for token_id in self._added.values()
        }
        return [
            [token for part in parts for token in tokens_by_part[part]]
            for parts in pretokenized
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(NO_TOKEN).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        offsets -= np.searchsorted(pc.indices_nonzero(tokens.is_null()), offsets)
        token_lists = to_list_array(tokens.drop_null(), offsets)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            (self._decoder.decode(tokens.as_py()) for tokens in token_lists),
            pa.string(),
        )

    def _parts(self, text: str) -> list[str | int]:
        """Pre-tokenize a text into BPE input words and added-token ids."""
        if self._by_words and (byte_level_word := to_byte_level_word(text)):
            return [byte_level_word]
        parts: list[str | int] = []
        for segment in filter(None, self._split_at_added(text)):
            if segment in self._added:
                parts.append(self._added[segment])
            else:
                normalized = (
                    segment
                    if self._normalizer is None
                    else self._normalizer.normalize_str(segment)
                )
                parts += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return parts


class _LazyCodec:
    """Builds the tokenizer lazily inside each task, so only the tokenizer file is serialized."""

    def __init__(self, path: str) -> None:
        self._file = TokenizerFile.read(path)

    @cached_property
    def _tokenizer(self) -> TrieTokenizer:
        return TrieTokenizer(self._file)

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(self._file, self._tokenizer.encode)

    def encoding(self, texts: pa.Array) -> Columns:
        return [self._encoder(texts)]

    def decoding(self, ids: pa.ListArray) -> Columns:
        return [self._tokenizer.decode(ids)]

    def round_trip(self, texts: pa.Array) -> Columns:
        ids = self._encoder(texts)
        return [ids, self._tokenizer.decode(ids)]
