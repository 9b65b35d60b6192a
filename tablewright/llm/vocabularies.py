"""Tokenizer vocabularies that map each token to its bytes, so that two encodings of a text can be aligned.

A vocabulary embeds its tokenizer file and is serialized with the tasks, so executors need no copy of that file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to the same code points, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE_AFTER_WORD = re.compile(rb"[^ ] ")

Encoder = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    token_bytes: pa.Array
    """The bytes of each token, indexed by token id."""
    open_encoder: Callable[[], Encoder]
    """Creates an encoder for texts with a leading space. It neither adds special tokens nor parses them in the input."""
    encodes_words_apart: bool
    """Whether a text can be split between a word and the following space without changing its tokens."""


def load_byte_level_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level tokenizer saved by the ``tokenizers`` library."""
    definition = Path(path).read_text(encoding="utf-8")
    non_printable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): bytes([byte]) for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + index): bytes([byte]) for index, byte in enumerate(non_printable)
    }
    id_to_token = {
        token_id: token
        for token, token_id in Tokenizer.from_str(definition).get_vocab().items()
    }
    tokens = [
        b"".join(
            char_to_byte.get(char, char.encode())
            for char in id_to_token.get(token_id, "")
        )
        for token_id in range(max(id_to_token) + 1)
    ]
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    can_split_on_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
    return Vocabulary(
        pa.array(tokens, pa.binary()),
        partial(_build_byte_level_encoder, definition),
        can_split_on_words,
    )


def load_sentencepiece_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model, decoding U+2581 as a space and ``<0xHH>`` as the byte HH."""
    definition = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=definition)
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for token_id, piece in enumerate(
            map(model.id_to_piece, range(model.vocab_size()))
        )
    ]
    can_split_on_words = not any(map(_SPACE_AFTER_WORD.search, tokens))
    return Vocabulary(
        pa.array(tokens, pa.binary()),
        partial(_build_sentencepiece_encoder, definition),
        can_split_on_words,
    )


def _build_byte_level_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Encode one text per call: a batch would use the library's thread pool and compete with other Spark tasks.
    return lambda texts: [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]


def _build_sentencepiece_encoder(definition: bytes) -> Encoder:
    model = SentencePieceProcessor(model_proto=definition)
    n_prefix_spaces = model.normalize("a").count(_PIECE_SPACE)
    return lambda texts: model.encode(
        [text[n_prefix_spaces:] for text in texts], num_threads=1
    )
