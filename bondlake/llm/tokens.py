"""Byte-level BPE tokenization with a cache, so each distinct word is encoded only once."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bondlake.llm import arrays
from bondlake.llm.words import hash_halves

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_IDS = 5_000_000
_WORDS_PER_CALL = 500


class WordwiseEncoder:
    """Produces the same token ids as tokenizing whole texts, without adding special tokens.

    A byte-level tokenizer never merges across certain boundaries, such as a space before a word.
    Texts are split at those boundaries and each piece's token ids are cached. Special-token strings
    inside a text are encoded as ordinary text, so a document cannot inject a boundary token.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        if not is_byte_level or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
            raise ValueError(
                "Expected a byte-level tokenizer without prefix space or normalizer"
            )
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(self.vocabulary_size, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @cached_property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, offsets = arrays.flatten_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        encoded = arrays.to_binary_array(data, split_points).dictionary_encode()
        starts, lengths = (
            values[encoded.indices.to_numpy()]
            for values in self._look_up(encoded.dictionary)
        )
        text_offsets = arrays.lengths_to_offsets(lengths)[
            np.searchsorted(split_points, offsets)
        ]
        return self._ids[arrays.ranges(starts, lengths)], text_offsets

    def _forget(self) -> None:
        """Reset the cache, which maps sorted word hashes (high and low halves) to id ranges."""
        self._high, self._low = np.zeros((2, 1), np.uint64)
        self._starts, self._lengths = np.zeros((2, 1), np.int32)
        self._ids = np.zeros(0, "<u4")

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count of each distinct word, tokenizing any misses."""
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        high, low = hash_halves(words)
        positions = np.searchsorted(self._high, high, side="right") - 1
        starts = self._starts[positions]
        lengths = self._lengths[positions]
        misses = np.flatnonzero(
            (self._high[positions] != high) | (self._low[positions] != low)
        )
        misses = misses[np.argsort(high[misses])]

        ids, lengths[misses] = self._tokenise(words.take(misses))
        starts[misses] = (
            len(self._ids) + arrays.lengths_to_offsets(lengths[misses])[:-1]
        )
        self._ids = np.concatenate([self._ids, ids])
        self._high = np.insert(self._high, positions[misses] + 1, high[misses])
        self._low = np.insert(self._low, positions[misses] + 1, low[misses])
        self._starts = np.insert(self._starts, positions[misses] + 1, starts[misses])
        self._lengths = np.insert(self._lengths, positions[misses] + 1, lengths[misses])
        return starts, lengths

    def _tokenise(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word counts. Invalid UTF-8 becomes U+FFFD."""
        id_chunks = [np.zeros(0, "<u4")]
        lengths = [np.zeros(0, int)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            raw = words[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            decoded = [word.decode(errors="replace") for word in raw]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [decoded], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, "<u4"))
            word_offsets = arrays.lengths_to_offsets(
                [len(word.encode()) for word in decoded]
            )
            token_offsets = arrays.lengths_to_offsets(self._token_bytes[id_chunks[-1]])
            lengths.append(np.diff(np.searchsorted(token_offsets, word_offsets)))
        return np.concatenate(id_chunks), np.concatenate(lengths)


class SharedEncoder:
    """Broadcasts a tokenizer from a local JSON file, by default in `$TOKENIZER_DIR`, to tasks.

    Executors do not need the file, and each worker reuses its word cache across tasks.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )

    def get(self) -> WordwiseEncoder:
        state = self._per_worker.value
        if "encoder" not in state:
            state["encoder"] = WordwiseEncoder(state["definition"])
        return state["encoder"]


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, spaces next to visible ASCII, and ASCII letter-to-non-letter edges."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = data == 0x20
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_space[:-1] & is_visible[1:]
    is_split[1:-1] |= is_space[1:] & is_visible[:-1]
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[offsets] = True
    return np.flatnonzero(is_split)
