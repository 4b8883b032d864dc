"""Whitespace tokenization and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from bondlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains the words from `offsets[t]` to
    `offsets[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and the vocabulary id of each word occurrence."""
        words = to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, halves: int = 1) -> list[np.ndarray]:
        """Return one or both 64-bit halves of each word's 128-bit hash."""
        vocabulary, word_ids = self.vocabulary()
        return [half[word_ids] for half in hash_halves(vocabulary)[:halves]]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position within that text of each n-gram of `length` words."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(
            np.zeros_like(counts), counts
        )


def hash_halves(words: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each byte string as a (2, n) array of 64-bit halves."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def combine_hashes(
    values: np.ndarray, starts: np.ndarray, steps: range | list[int]
) -> np.ndarray:
    """For each start, hash the sequence of `values[start + step]` over all `steps`."""
    hashes = np.zeros(len(starts), np.uint64)
    for step in steps:
        hashes += values[step:].take(starts)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes
