"""Exact word-level substring deduplication using anchors sampled with a difference cover.

A difference cover is a set of residues whose pairwise differences include every residue. For any
two equal windows, some offset smaller than the period lands on a cover position in both. Only the
anchors at those positions, 5 in 21 by default, need to be hashed and shuffled. Each repeated anchor
is then extended left and right to the full windows that contain it. Windows are compared by 128-bit
fingerprint, which avoids pairwise comparison of an anchor's occurrences.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlake.llm import arrays, repeats
from bondlake.llm.corpus import Corpus, utf8
from bondlake.llm.words import TokenizedTexts, combine_hashes
from bondlake.llm.workspace import Workspace, store


@dataclass(frozen=True)
class DifferenceCover:
    period: int = 21
    residues: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), np.mod(self.residues, self.period))
        return in_cover[positions % self.period]


def remove_repeated_words(
    docs: DataFrame, window: int = 35, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and are not normalized. All occurrences are removed,
    including repeats within a document. The cover does not affect the result, but its period must
    not exceed `window`.

    Returns `docs` with these columns, replacing any existing columns of the same name:

    - `n_words`: the word count before removal;
    - `removed_spans`: the maximal removed spans, as word positions `[start, end)`;
    - `kept_text`: the text without the removed words and their trailing whitespace.

    Null text is treated as empty, and long texts are not truncated. Each row is a separate document
    regardless of `doc_id`, so duplicate rows match each other. Empty input produces empty output.
    """
    if cover.period > window:
        raise ValueError(
            f"A window of {window} words needs a cover of at most that period"
        )
    corpus = Corpus(docs)
    matcher = _AnchorMatcher(window, cover)
    anchors = corpus.texts.mapInArrow(matcher.anchors, _ANCHOR_SCHEMA)
    with Workspace(docs.sparkSession, "substring-dedup") as workspace:
        candidates = corpus.texts.join(
            workspace.store(_find_shared_anchors(anchors), "shared-anchors"), "key"
        )
        # Texts with shared passages usually have the same minimum anchor hash. Sorting by it
        # co-locates them, so their windows are combined before the shuffle.
        candidates = workspace.store(
            candidates.orderBy("least_anchor", "key"), "seeded-texts"
        )
        matches = repeats.repeated_windows(
            candidates.mapInArrow(matcher.extend, repeats.WINDOW_SCHEMA)
        )
        spans = store(repeats.group_spans_by_document(matches), "repeated-words")

    def build_output_columns(doc_matches: Column) -> dict[str, Column]:
        schema = f"n_words long, removed_spans {repeats.SPANS_TYPE}, kept_text binary"
        deduped = F.arrow_udf(_remove_spans, schema)(
            utf8(F.col("text")), doc_matches["spans"]
        )
        return {
            "n_words": deduped["n_words"],
            "removed_spans": deduped["removed_spans"],
            "kept_text": deduped["kept_text"].cast("string"),
        }

    return corpus.attach(spans, build_output_columns)


# Whether an anchor is the only, the first or a later occurrence of its hash within a chunk.
_ALONE, _FIRST, _LATER = range(3)
_ANCHOR_SCHEMA = "anchor long, key long, position int, standing byte"


@dataclass(frozen=True)
class _AnchorMatcher:
    window: int
    cover: DifferenceCover

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the n-gram at each cover position, using a length that fits in every window."""
        length = self.window - self.cover.period + 1
        for chunk in arrays.chunk_text_batches(batches):
            words = TokenizedTexts(chunk["text"])
            doc_indices, positions = words.windows(length)
            is_anchor = (
                self.cover.holds(positions) & (words.counts >= self.window)[doc_indices]
            )
            doc_indices = doc_indices[is_anchor]
            positions = positions[is_anchor]
            word_indices = words.offsets[doc_indices] + positions
            hashes = combine_hashes(words.hashes()[0], word_indices, range(length))

            order = np.argsort(hashes)
            is_first = arrays.changes(hashes[order])
            status = np.empty(len(order), np.int8)
            status[order] = np.where(
                is_first, np.where(np.roll(is_first, -1), _ALONE, _FIRST), _LATER
            )
            yield pa.record_batch(
                {
                    "anchor": hashes.view(np.int64),
                    "key": chunk["key"].to_numpy()[doc_indices],
                    "position": positions.astype(np.int32),
                    "standing": status,
                }
            )

    def extend(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprint the windows that contain any of a document's shared anchors."""
        for chunk in arrays.chunk_text_batches(batches):
            words = TokenizedTexts(chunk["text"])
            doc_indices = arrays.offsets_to_parent_indices(
                arrays.get_list_offsets(chunk["positions"])
            )
            anchor_positions = chunk["positions"].flatten().to_numpy()
            doc_indices, lower, upper = repeats.merge_spans(
                doc_indices,
                np.maximum(anchor_positions - self.cover.period + 1, 0),
                np.minimum(anchor_positions, words.counts[doc_indices] - self.window)
                + 1,
            )
            doc_indices = np.repeat(doc_indices, upper - lower)
            starts = arrays.ranges(lower, upper - lower)
            word_indices, window_offsets = words.offsets[doc_indices] + starts, range(
                self.window
            )
            fingerprints = [
                combine_hashes(half, word_indices, window_offsets)
                for half in words.hashes(2)
            ]
            keys = chunk["key"].to_numpy()
            yield repeats.combine_windows(
                keys, doc_indices, starts, self.window, fingerprints
            )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Return the `positions` and minimum hash of each document's repeated anchors.

    The first occurrence in a chunk represents the later ones, which are salted to avoid skew.
    """
    status = F.col("standing")
    salt = F.when(status == _LATER, F.xxhash64("key", "position"))
    counted = anchors.withColumn(
        "copies", F.count("*").over(Window.partitionBy("anchor", salt))
    )
    shared = counted.filter((status != _ALONE) | (F.col("copies") > 1))
    return shared.groupBy("key").agg(
        F.collect_list("position").alias("positions"),
        F.min("anchor").alias("least_anchor"),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = [
        _remove_chunk_spans(texts[rows], spans[rows])
        for rows in arrays.slice_texts(texts)
    ]
    return pa.concat_arrays(chunks)


def _remove_chunk_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    doc_indices, starts, ends = repeats.merge_spans(
        *arrays.flatten_struct_lists(spans, "start", "end")
    )
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[doc_indices] + ends
    ]
    kept_text = repeats.remove_byte_spans(
        words.data,
        words.text_offsets,
        words.starts[words.offsets[doc_indices] + starts],
        np.minimum(next_word_starts, words.text_offsets[doc_indices + 1]),
    )
    removed_spans = repeats.build_span_lists(doc_indices, starts, ends, len(texts))
    return pa.StructArray.from_arrays(
        [words.counts, removed_spans, kept_text],
        ["n_words", "removed_spans", "kept_text"],
    )
