"""Vectorized word operations on batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)


@dataclass
class EncodedWords:
    """Dictionary-encoded words, so that expensive operations run once per distinct word.

    The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Encode each list of strings as the words of one text, dropping empty strings."""
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if is_non_empty.all() else words.filter(is_non_empty)
        ).dictionary_encode()
        raw_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        offsets = raw_offsets - np.searchsorted(
            np.flatnonzero(~is_non_empty), raw_offsets
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.owners] - np.arange(len(self.codes))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts))

    def expand(self, lists_by_code: pa.ListArray) -> pa.ListArray:
        """Map each word to its list in ``lists_by_code``, and return one concatenated list per text."""
        lists = lists_by_code.take(self.codes)
        return to_list_array(lists.values, lists.offsets.to_numpy()[self.offsets])

    def window_hashes(self, hashes_by_code: np.ndarray, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at the end of its text."""
        n_words = len(self.codes)
        padded = np.concatenate(
            [hashes_by_code[self.codes], np.zeros(width, np.uint64)]
        )
        hashes = np.zeros(n_words, np.uint64)
        for offset in range(width):
            hashes = splitmix64(
                hashes + padded[offset : offset + n_words] * (self.remaining > offset)
            )
        return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
