"""Load tokenizer files for the ``tokenizers`` library and encode text, tokenizing each distinct word only once."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablewright.llm.arrays import to_list_array
from tablewright.llm.words import EncodedWords

TOKEN_IDS_TYPE = pa.list_(pa.int32())
REMEMBERED_BYTES = 16 << 20
WORDS_PER_CALL = 4000

# Word-level BPE preprocessing: NFC-normalize and lowercase, then split into contractions, runs of letters,
# single digits and runs of other symbols. Whitespace is dropped, so each word is tokenized independently.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Most words are *simple*: Latin-1 letters with optional trailing punctuation. For these, the settings above only
# lowercase the letters and split off the punctuation, which is much faster as a vectorized operation.
LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
TRAILING_PUNCTUATION = ".,;:!?"

_LOWERCASE_WORD = re.compile(f"[{LOWERCASE_LETTERS}]+")
_BYTE_LEVEL_TRANSLATION = {
    ord(letter): ByteLevel(add_prefix_space=False).pre_tokenize_str(letter)[0][0]
    for letter in LOWERCASE_LETTERS
}


def to_byte_level_word(word: str) -> str | None:
    """Return the byte-level representation of a word of lowercase Latin-1 letters, or None for any other word."""
    if _LOWERCASE_WORD.fullmatch(word):
        return word if word.isascii() else word.translate(_BYTE_LEVEL_TRANSLATION)
    return None


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizer.json``, serialized with each task so executors do not need a copy of the file."""

    content: str
    by_words: bool

    @classmethod
    def read(cls, path: str | os.PathLike) -> TokenizerFile:
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        is_word_level = (
            (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == WORD_PRE_TOKENIZERS
            and all(
                token.split() == [token] and token.strip(LETTERS + TRAILING_PUNCTUATION)
                for token in added_tokens
            )
        )
        return cls(content, is_word_level)

    def load(self) -> Tokenizer:
        """Load the tokenizer without truncation or padding. Parallelism defaults to off, since a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class TextEncoder:
    """A caching text encoder that calls ``encode`` only on cache misses, in sorted batches.

    Entries are single words if the tokenizer allows it, and whole texts otherwise. Memory is bounded: the cache
    stops growing once its keys reach ``REMEMBERED_BYTES``, by which point it will hold the frequent ones.
    """

    def __init__(
        self, file: TokenizerFile, encode: Callable[[list[str]], Iterable[list[int]]]
    ) -> None:
        self._by_words = file.by_words
        self._encode = encode
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    @classmethod
    def of_library(cls, file: TokenizerFile) -> TextEncoder:
        """Create an encoder backed by ``tokenizers``. Words that need no preprocessing go directly to the model."""
        tokenizer = file.load()
        tokenize = tokenizer.model.tokenize

        def encode(words: list[str]) -> Iterable[list[int]]:
            for word in words:
                if file.by_words and (byte_level_word := to_byte_level_word(word)):
                    yield [token.id for token in tokenize(byte_level_word)]
                else:
                    yield tokenizer.encode(word, add_special_tokens=False).ids

        return cls(file, encode)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_words:
            return self._encode_all(
                EncodedWords.of_lists(to_list_array(texts, np.arange(len(texts) + 1)))
            )
        words = EncodedWords.split(texts)
        return words.expand(
            self._encode_all(
                EncodedWords.split(_normalize_simple_words(words.distinct))
            )
        )

    def _encode_all(self, words: EncodedWords) -> pa.ListArray:
        # Look up cached words in the current batch so that the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._known, words.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_misses = cache_misses[pc.sort_indices(words.distinct.take(cache_misses))]
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))

        new_words = words.distinct.take(cache_misses)
        chunks = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        encoded = (
            pa.array(
                self._encode(chunk.to_numpy(zero_copy_only=False).tolist()),
                TOKEN_IDS_TYPE,
            )
            for chunk in chunks
        )
        token_ids = pa.concat_arrays([self._ids, *encoded])
        if self._known.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            self._known, self._ids = (
                pa.concat_arrays([self._known, new_words]),
                token_ids,
            )
        return words.expand(token_ids.take(cache_indices))


def _normalize_simple_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` so that case and punctuation variants of a word are encoded only once."""
    letters = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, LETTERS)
    is_simple = pc.equal(
        pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
        pc.binary_length(words),
    )
    return pc.if_else(
        is_simple,
        pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " "),
        words,
    )
