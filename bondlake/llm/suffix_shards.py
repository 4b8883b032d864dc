"""Batch-level task functions for suffix-array deduplication. See `suffix_dedup`."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bondlake.llm import arrays
from bondlake.llm.repeats import combine_windows, merge_spans
from bondlake.llm.suffix_arrays import (
    build_lcp_array,
    to_uint64_windows,
    compute_match_lengths,
    merge_runs,
    build_suffix_array,
)
from bondlake.llm.words import combine_hashes

Batches = Iterable[pa.RecordBatch]

# A byte span of a document. If `head` is set, the span covers the windows that share one sampled
# suffix, `head` is that suffix's prefix, and `tied` means another span has the same prefix.
# A null `head` marks a confirmed duplicate.
SPAN_SCHEMA = "head binary, key long, start int, end int, tied boolean, first boolean"
# The text of a span that shares its prefix with another span.
PASSAGE_SCHEMA = "key long, start int, text binary"

_PREFIX_BYTES = 32
_MERGE_BUFFER_BYTES = 8 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShardedSuffixMatcher:
    """Finds duplicate `length`-byte windows using one suffix array per shard of `shard_bytes`."""

    length: int
    shard_bytes: int

    @property
    def head_bytes(self) -> int:
        return min(_PREFIX_BYTES, (self.length + 1) // 2)

    def index(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Map `key` and `text` to spans: each shard's duplicates, then its sorted sample."""
        for batch in batches:
            keys = batch["key"].to_numpy()
            data, offsets = arrays.flatten_bytes(batch["text"])
            for shard_start in range(0, len(data) - self.length + 1, self.shard_bytes):
                # Shards overlap so that each window lies in exactly one, regardless of text length.
                shard = data[
                    shard_start : shard_start + self.shard_bytes + self.length - 1
                ]
                yield from self._index_shard(shard, offsets - shard_start, keys)

    def combine(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge adjacent shards' sorted runs, flagging ties and the `first` span per prefix."""
        for batch in arrays.coalesce_batches(batches, _MERGE_BUFFER_BYTES):
            yield batch.filter(batch["head"].is_null())
            yield self._merged(batch.filter(batch["head"].is_valid()))

    def find_ties(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge all sorted runs in a prefix partition and drop spans whose prefix is unique.

        Only the first span per prefix is buffered, so a hot prefix takes no extra memory.
        """
        buffered = []
        for batch in arrays.coalesce_batches(batches, _MERGE_BUFFER_BYTES):
            is_sampled = batch["head"].is_valid()
            yield batch.filter(pc.invert(is_sampled))
            merged = self._merged(
                pa.concat_batches([*buffered, batch.filter(is_sampled)])
            )
            yield merged.filter(pc.invert(merged["first"]))
            buffered = [merged.filter(merged["first"])]
        yield from (spans.filter(spans["tied"]) for spans in buffered)

    def resolve_ties(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans in the passages, which must be sorted by `tie`."""
        for batch in arrays.rebatch_by_group(batches, "tie"):
            duplicates, distinct = _deduplicate_passages(batch)
            yield duplicates
            tie_offsets = arrays.find_run_offsets(distinct["tie"].to_numpy())
            distinct = distinct.filter(
                np.repeat(np.diff(tie_offsets) > 1, np.diff(tie_offsets))
            )
            tie_offsets = arrays.find_run_offsets(distinct["tie"].to_numpy())
            sizes = np.diff(arrays.flatten_bytes(distinct["text"])[1][tie_offsets])
            for group in arrays.slice_by_size(sizes, self.shard_bytes):
                yield self._repeated_spans(
                    distinct[tie_offsets[group.start] : tie_offsets[group.stop]]
                )

    def add_sides(self, batches: Batches, backwards: bool) -> Iterator[pa.RecordBatch]:
        """Add the sort key `side`: the sampled prefix and the rest of the passage after it.

        With `backwards`, the key is the prefix and everything before it, in reverse byte order.
        """
        for passages in arrays.chunk_text_batches(
            filter(len, batches), self.shard_bytes
        ):
            data, offsets = arrays.flatten_bytes(passages["text"])
            starts = self._sampled_suffixes(data)[offsets[:-1]]
            if backwards:
                ends = starts + self.head_bytes
                data, starts, sizes = data[::-1], len(data) - ends, ends - offsets[:-1]
            else:
                sizes = offsets[1:] - starts
            sort_keys = arrays.to_binary_array(
                data[arrays.ranges(starts, sizes)], arrays.lengths_to_offsets(sizes)
            )
            yield passages.append_column("side", sort_keys)

    def narrow(self, batches: Batches, backwards: bool) -> Iterator[pa.RecordBatch]:
        """Split passages sorted by `side` into duplicate spans (null `text`) and unresolved ones.

        Passages containing the same window have sort keys with a common prefix, so they form a
        contiguous range. If that range crosses a shard boundary, it includes the shard's first or
        last passage. Each side can therefore be trimmed where it diverges from both of those
        without missing any duplicates.
        """
        for shard in arrays.chunk_text_batches(filter(len, batches), self.shard_bytes):
            duplicates, distinct = _deduplicate_passages(shard)
            for spans in (duplicates, self._repeated_spans(distinct)):
                yield spans.append_column("text", pa.nulls(len(spans), pa.binary()))

            data, offsets = arrays.flatten_bytes(shard["text"])
            trim_sizes = _count_unshared_bytes(shard["side"])
            sizes = np.diff(offsets) - trim_sizes
            rows = np.flatnonzero(sizes >= self.length)
            shifts = trim_sizes[rows] if backwards else 0
            sizes = sizes[rows]
            starts = shard["start"].to_numpy()[rows] + shifts
            trimmed_data = data[arrays.ranges(offsets[rows] + shifts, sizes)]
            texts = arrays.to_binary_array(
                trimmed_data, arrays.lengths_to_offsets(sizes)
            )
            unresolved = _spans(shard["key"].to_numpy()[rows], starts, starts + sizes)
            yield _deduplicate_passages(unresolved.append_column("text", texts))[1]

    def fingerprint(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Hash each window of the passages that `narrow` left unresolved."""
        steps = sorted({*range(0, self.length - 8, 8), max(self.length - 8, 0)})
        for batch in batches:
            duplicates, distinct = _deduplicate_passages(batch)
            null_hashes = pa.nulls(len(duplicates), pa.int64())
            yield duplicates.add_column(0, "low", null_hashes).add_column(
                0, "high", null_hashes
            )
            for passages in arrays.chunk_text_batches(
                [distinct], arrays.CHUNK_BYTES // 4
            ):
                data, offsets = arrays.flatten_bytes(passages["text"])
                windows = np.flatnonzero(self._fits(len(data), offsets))
                row_indices = np.searchsorted(offsets, windows, side="right") - 1
                starts = (
                    passages["start"].to_numpy()[row_indices]
                    + windows
                    - offsets[row_indices]
                )
                words = _read_leading_bytes(data, self.length)
                halves = [
                    combine_hashes(arrays.mix64(w), windows, steps)
                    for w in (words, ~words)
                ]
                keys = passages["key"].to_numpy()
                yield combine_windows(keys, row_indices, starts, self.length, halves)

    def _repeated_spans(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_bytes(passages["text"])
        duplicates, _, _ = self._classify_windows(data, offsets)
        row_indices, starts, ends = self._spans(duplicates, offsets)
        base_offsets = passages["start"].to_numpy()[row_indices]
        return _spans(
            passages["key"].to_numpy()[row_indices],
            base_offsets + starts,
            base_offsets + ends,
        )

    def _index_shard(
        self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        duplicates, distinct, ranks = self._classify_windows(data, offsets)
        row_indices, starts, ends = self._spans(duplicates, offsets)
        yield _build_span_batch(
            pa.nulls(len(row_indices), pa.binary()), keys[row_indices], starts, ends
        )

        samples = self._sampled_suffixes(data)[distinct]
        run_offsets = arrays.find_run_offsets(
            samples, distinct - np.arange(len(distinct))
        )
        order = np.argsort(ranks[samples[run_offsets[:-1]]])
        first_indices = run_offsets[:-1][order]
        last_indices = run_offsets[1:][order] - 1
        row_indices = (
            np.searchsorted(offsets, distinct[first_indices], side="right") - 1
        )
        prefixes = data[samples[first_indices, None] + np.arange(self.head_bytes)]
        yield _build_span_batch(
            arrays.to_binary_array(
                prefixes.ravel(), self.head_bytes * np.arange(len(prefixes) + 1)
            ),
            keys[row_indices],
            distinct[first_indices] - offsets[row_indices],
            distinct[last_indices] + self.length - offsets[row_indices],
        )

    def _fits(self, size: int, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the positions whose window fits within the shard and a single text."""
        ends = np.append(offsets[(offsets > 0) & (offsets < size)], size)
        return (
            np.repeat(ends, np.diff(ends, prepend=0)) >= np.arange(size) + self.length
        )

    def _classify_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shard's duplicate windows, each window's first occurrence, and suffix ranks."""
        suffix_array, ranks = build_suffix_array(data)
        matches_previous = build_lcp_array(data, suffix_array) >= self.length
        mask = self._fits(len(data), offsets)

        match_ranks = np.flatnonzero(
            matches_previous | np.append(matches_previous[1:], False)
        )
        windows = suffix_array[match_ranks]
        group_ids = np.cumsum(~matches_previous[match_ranks])
        windows, group_ids = windows[mask[windows]], group_ids[mask[windows]]
        run_offsets = arrays.find_run_offsets(group_ids)
        mask[windows] = False
        mask[np.minimum.reduceat(windows, run_offsets[:-1])] = True
        duplicates = windows[np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets))]
        return np.sort(duplicates), np.flatnonzero(mask), ranks

    def _sampled_suffixes(self, data: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimizer. Equal windows select the same one."""
        hashes = (
            _read_leading_bytes(data, self.head_bytes) + np.uint64(1)
        ) * _HASH_MULTIPLIER
        minima = (hashes >> np.uint64(22) << np.uint64(21)).view(np.int64) | np.arange(
            len(hashes)
        )
        num_candidates = self.length - self.head_bytes + 1
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & (2**21 - 1)

    def _spans(
        self, windows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        row_indices = np.searchsorted(offsets, windows, side="right") - 1
        starts = windows - offsets[row_indices]
        return merge_spans(row_indices, starts, starts + self.length)

    def _merged(self, spans: pa.RecordBatch) -> pa.RecordBatch:
        prefixes = spans["head"]
        run_breaks = pc.less(prefixes[1:], prefixes[:-1]).to_numpy(zero_copy_only=False)
        keys = arrays.flatten_bytes(prefixes)[0].reshape(-1, self.head_bytes)
        order = merge_runs(keys, arrays.lengths_to_offsets(run_breaks)[: len(prefixes)])
        first = arrays.changes(keys.view(f"S{self.head_bytes}").ravel()[order])
        tied = spans["tied"].to_numpy(zero_copy_only=False)[order]
        tied |= ~(first & np.roll(first, -1))
        merged = spans.drop_columns(["tied", "first"]).take(order)
        return merged.append_column("tied", pa.array(tied)).append_column(
            "first", pa.array(first)
        )


def cut_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Explode each document's tied spans (`stretches`) into one row per span, with its text."""
    for chunk in arrays.chunk_text_batches(batches):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        row_indices, tie_ids, starts, ends = arrays.flatten_struct_lists(
            chunk["stretches"], "tie", "start", "end"
        )
        keys = chunk["key"].take(row_indices)
        data_starts = offsets[row_indices] + starts
        sizes = ends - starts
        spans = pa.record_batch({"tie": tie_ids, "key": keys, "start": starts})
        for row_slice in arrays.slice_by_size(sizes, arrays.CHUNK_BYTES):
            passages = data[arrays.ranges(data_starts[row_slice], sizes[row_slice])]
            texts = arrays.to_binary_array(
                passages, arrays.lengths_to_offsets(sizes[row_slice])
            )
            yield spans[row_slice].append_column("text", texts)


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans of passages that occur more than once, and one passage per distinct text."""
    text_ids = passages["text"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    duplicates = passages.filter(counts[text_ids] > 1)
    starts = duplicates["start"].to_numpy()
    ends = starts + pc.binary_length(duplicates["text"]).to_numpy()
    return _spans(duplicates["key"].to_numpy(), starts, ends), passages.take(
        first_indices
    )


def _count_unshared_bytes(texts: pa.Array) -> np.ndarray:
    """Count each text's bytes after its longest common prefix with the first or last text."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, sizes = offsets[:-1], np.diff(offsets)
    prefix_lengths = [
        np.minimum(
            compute_match_lengths(data, starts, np.full_like(starts, starts[i])),
            sizes[i],
        )
        for i in (0, -1)
    ]
    return np.maximum(sizes - np.maximum(*prefix_lengths), 0)


def _read_leading_bytes(data: np.ndarray, limit: int) -> np.ndarray:
    """Read the `min(limit, 8)` bytes starting at each position as a uint64."""
    return to_uint64_windows(data) & np.uint64(2 ** (8 * min(limit, 8)) - 1)


def _spans(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.record_batch({"key": keys, **bounds})


def _build_span_batch(
    prefixes: pa.Array, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    all_false = pa.array(np.zeros(len(keys), bool))
    spans = _spans(keys, starts, ends).add_column(0, "head", prefixes)
    return spans.append_column("tied", all_false).append_column("first", all_false)
