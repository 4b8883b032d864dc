"""Word shingles and their TF-IDF weights.

A shingle's weight is `(1 + ln tf) * (1 + ln(N / df))`, where `df` is its exact document frequency
among the `N` texts. Frequencies of the most common shingles are broadcast so they cannot cause
skew. All other shingles are counted in a shuffle and joined back to the texts that contain them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.llm import arrays
from bondlake.llm.words import TokenizedTexts, combine_hashes
from bondlake.llm.workspace import store

_SLICES, _SLICE_COUNTERS = 2**8, 2**14
_NUM_COUNTERS = _SLICES * _SLICE_COUNTERS
# Pre-aggregate counters in groups of this many tasks, so no reducer reads from every task.
_FAN_IN = 256
# Rare shingles are shuffled in bins. Use enough bins to balance the load and keep each one small.
_LEAST_BINS, _BIN_SHINGLES = 2**11, 2**19


class ShingleSets(NamedTuple):
    """Each text's distinct shingle `hashes` and their `values`, delimited by `offsets`."""

    hashes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def count_shingles(texts: pa.Array, length: int) -> ShingleSets:
    """Count each text's shingles of `length` words after ASCII lowercasing.

    A text with at least one word but fewer than `length` produces a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    (word_hashes,) = words.hashes()
    # Zero-pad each text so that a short one still forms a full shingle.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], length - 1), 0)
    doc_starts = words.offsets[:-1] + (length - 1) * np.arange(len(texts))
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    hashes = combine_hashes(padded, arrays.ranges(doc_starts, counts), range(length))

    offsets = arrays.lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    run_offsets = arrays.find_run_offsets(
        hashes, arrays.offsets_to_parent_indices(offsets)
    )
    return ShingleSets(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


@dataclass(frozen=True)
class TfIdf:
    """A TF-IDF model, scaled so that a shingle occurring once in the corpus has weight 1."""

    length: int
    size: int
    bins: int
    common: Broadcast

    @classmethod
    def fit(cls, texts: DataFrame, length: int, max_common: int = 500_000) -> "TfIdf":
        """Count the common shingles in the `text` column. `max_common` does not affect weights.

        A shingle is common if it accounts for over `1 / max_common` of all (text, shingle) pairs.
        As in Park, Chen and Yu (1995), the first pass hashes shingles into a fixed number of
        counters. The second pass counts only the shingles whose counter exceeds the threshold.
        """
        sc = texts.sparkSession.sparkContext
        counters = _compute_hashed_counts(texts, length)
        threshold = max(counters.sum() / max_common, 1.0)
        exact_counts = _compute_exact_counts(
            texts, length, sc.broadcast(counters > threshold)
        )
        common = exact_counts.filter(F.col("df") > float(threshold)).toArrow()

        table = _Frequencies.of(common["hash"].to_numpy(), common["df"].to_numpy())
        num_bins = _LEAST_BINS * (
            1 + int(counters.sum()) // (_LEAST_BINS * _BIN_SHINGLES)
        )
        return cls(length, max(texts.count(), 1), num_bins, sc.broadcast(table))

    def rare_frequencies(self, texts: DataFrame) -> DataFrame:
        """Return `rare_hashes` and `rare_dfs` per `key` for rare shingles found in multiple texts.

        Texts with no such shingles are omitted.
        """
        binned = texts.mapInArrow(self._binned, "bin long, pairs binary")
        binned = binned.repartition("bin").sortWithinPartitions("bin")
        shared = binned.mapInArrow(
            _find_shared_shingles, "key long, hash long, df long"
        )
        by_text = shared.repartition("key").groupBy("key")
        aggregated = by_text.agg(F.collect_list(F.struct("hash", "df")).alias("rare"))
        return aggregated.selectExpr(
            "key", "rare.hash AS rare_hashes", "rare.df AS rare_dfs"
        )

    def weigh(self, texts: pa.RecordBatch) -> ShingleSets:
        """Compute weights for a batch of `text` rows left-joined with `rare_frequencies`."""
        hashes, counts, offsets = count_shingles(texts["text"], self.length)
        weights = np.ones(len(hashes))
        weights[counts > 1] += np.log(counts[counts > 1])
        rare = (
            texts[name].flatten().to_numpy() for name in ("rare_hashes", "rare_dfs")
        )
        for table in (self.common.value, _Frequencies.of(*rare)):
            indices, doc_freqs = table.find(hashes)
            weights[indices] *= 1 - np.log(doc_freqs) / (1 + math.log(self.size))
        return ShingleSets(hashes, weights, offsets)

    def _binned(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield packed (hash, text key) pairs for rare shingles, one row per chunk and bin."""
        for chunk in arrays.chunk_text_batches(batches):
            rows = chunk.sort_by("key")
            hashes, _, offsets = count_shingles(rows["text"], self.length)
            keys = np.repeat(rows["key"].to_numpy(), np.diff(offsets))
            common, _ = self.common.value.find(hashes)
            hashes = np.delete(hashes, common).view(np.int64)
            keys = np.delete(keys, common)
            bins = (hashes % self.bins).astype(np.min_scalar_type(self.bins))
            order = np.argsort(bins, kind="stable")
            bin_offsets = arrays.find_run_offsets(bins[order])
            yield pa.record_batch(
                {
                    "bin": bins[order[bin_offsets[:-1]]].astype(np.int64),
                    "pairs": _pack_pairs(hashes[order], keys[order], bin_offsets),
                }
            )


class _Frequencies(NamedTuple):
    """A lookup table of sorted `hashes` and their document frequencies (`dfs`).

    `screen` is a bitmap prefilter that skips the binary search for most absent hashes.
    """

    screen: np.ndarray
    hashes: np.ndarray
    dfs: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, doc_freqs: np.ndarray) -> "_Frequencies":
        prefilter = np.zeros(_NUM_COUNTERS, bool)
        order = np.argsort(hashes)
        prefilter[_hash_to_counter_index(hashes)] = True
        return cls(prefilter, hashes[order], doc_freqs[order])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices and document frequencies of the `hashes` found in the table."""
        candidates = np.flatnonzero(self.screen[_hash_to_counter_index(hashes)])
        candidate_hashes = hashes[candidates].view(np.int64)
        indices = np.minimum(
            np.searchsorted(self.hashes, candidate_hashes), len(self.hashes) - 1
        )
        is_match = self.hashes[indices] == candidate_hashes
        return candidates[is_match], self.dfs[indices[is_match]]


def _pack_pairs(hashes: np.ndarray, keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list of pairs, delta-encoding keys and transposing bytes for compression."""
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    pairs = np.column_stack([hashes, deltas]).view(np.uint8)
    return pa.array(
        [pairs[a:b].T.tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()
    )


def _unpack_pairs(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    blocks = [
        np.frombuffer(blob, np.uint8).reshape(16, -1) for blob in packed.to_pylist()
    ]
    hashes, deltas = np.hstack(blocks).T.copy().view(np.int64).T.copy()
    sizes = [block.shape[1] for block in blocks]
    sums = np.cumsum(deltas)
    return hashes, sums - np.repeat(
        (sums - deltas)[arrays.lengths_to_offsets(sizes)[:-1]], sizes
    )


def _find_shared_shingles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_group(batches, "bin"):
        hashes, keys = _unpack_pairs(batch["pairs"])
        order = np.argsort(hashes)
        counts = np.diff(arrays.find_run_offsets(hashes[order]))
        doc_freqs = np.repeat(counts, counts)
        shared = order[doc_freqs > 1]
        yield pa.record_batch(
            {
                "key": keys[shared],
                "hash": hashes[shared],
                "df": doc_freqs[doc_freqs > 1],
            }
        )


def _hash_to_counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)


def _compute_hashed_counts(texts: DataFrame, length: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for chunk in arrays.chunk_text_batches(batches):
            np.add.at(
                counters,
                _hash_to_counter_index(count_shingles(chunk["text"], length).hashes),
                1,
            )
        yield _slice_counters(counters)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _slice_counters(_sum_counter_slices(batches))

    schema = "slice long, counters array<int>, counts array<long>"
    sums = texts.mapInArrow(count_partition, schema).withColumn(
        "team", F.spark_partition_id() / _FAN_IN
    )
    for partition_cols in (["slice", F.floor("team")], ["slice"]):
        sums = sums.repartition(*partition_cols).mapInArrow(merge_counts, schema)
    return _sum_counter_slices(store(sums, "shingle-counters").toArrow().to_batches())


def _slice_counters(counters: np.ndarray) -> pa.RecordBatch:
    nonzero_indices = np.flatnonzero(counters)
    offsets = arrays.find_run_offsets(nonzero_indices // _SLICE_COUNTERS)
    return pa.record_batch(
        {
            "slice": nonzero_indices[offsets[:-1]] // _SLICE_COUNTERS,
            "counters": arrays.to_list_array(nonzero_indices.astype(np.int32), offsets),
            "counts": arrays.to_list_array(counters[nonzero_indices], offsets),
        }
    )


def _sum_counter_slices(slices: Iterable[pa.RecordBatch]) -> np.ndarray:
    counters = np.zeros(_NUM_COUNTERS, np.int64)
    for batch in slices:
        np.add.at(
            counters,
            *(batch[name].flatten().to_numpy() for name in ("counters", "counts")),
        )
    return counters


def _compute_exact_counts(
    texts: DataFrame, length: int, candidate_mask: Broadcast
) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            hashes = count_shingles(chunk["text"], length).hashes.view(np.int64)
            candidates = hashes[candidate_mask.value[_hash_to_counter_index(hashes)]]
            yield pa.record_batch(
                list(np.unique(candidates, return_counts=True)), ["hash", "df"]
            )

    partial_counts = texts.mapInArrow(count_partition, "hash long, df long")
    return partial_counts.groupBy("hash").agg(F.sum("df").alias("df"))
