"""Window matching and span removal helpers shared by word- and byte-level deduplication."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlake.llm.arrays import (
    to_binary_array,
    changes,
    to_list_array,
    lengths_to_offsets,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"
WINDOW_SCHEMA = "high long, low long, key long, start int, end int"


def merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each document's spans and merge those that overlap or are adjacent."""
    doc_bits = doc_indices.astype(np.int64) << 32
    order = np.argsort(doc_bits + starts, kind="stable")
    starts = (doc_bits + starts)[order]
    max_ends = np.maximum.accumulate((doc_bits + ends)[order])
    is_first = np.ones(len(order), bool)
    is_first[1:] = starts[1:] > max_ends[:-1]
    is_last = np.roll(is_first, -1)
    return (
        starts[is_first] >> 32,
        starts[is_first] & 0xFFFFFFFF,
        max_ends[is_last] & 0xFFFFFFFF,
    )


def build_span_lists(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: int
) -> pa.Array:
    """Convert merged spans to an Arrow column of type `SPANS_TYPE`."""
    bounds = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_list_array(
        spans, lengths_to_offsets(np.bincount(doc_indices, minlength=rows))
    )


def remove_byte_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint spans from a flat byte buffer and return the remaining texts."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(data[keep_mask], offsets - removed_before)


def combine_windows(
    keys: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    length: int,
    fingerprints: list[np.ndarray],
) -> pa.RecordBatch:
    """Combine a chunk's windows map-side into `WINDOW_SCHEMA` rows before the shuffle.

    Windows that repeat within the chunk are confirmed duplicates and become spans with a null
    fingerprint. Only one window per 128-bit fingerprint is emitted for matching across chunks.
    """
    high, low = (half.view(np.int64) for half in fingerprints)
    order = np.argsort(high)
    is_first = changes(high[order], low[order])
    representatives = order[is_first]
    duplicates = order[~(is_first & np.roll(is_first, -1))]
    local_spans = merge_spans(
        doc_indices[duplicates], starts[duplicates], starts[duplicates] + length
    )
    null_hashes = pa.nulls(len(local_spans[0]), pa.int64())
    return pa.record_batch(
        {
            "high": pa.concat_arrays([pa.array(high[representatives]), null_hashes]),
            "low": pa.concat_arrays([pa.array(low[representatives]), null_hashes]),
            "key": keys[np.concatenate([doc_indices[representatives], local_spans[0]])],
            "start": np.concatenate([starts[representatives], local_spans[1]]).astype(
                np.int32
            ),
            "end": np.concatenate(
                [starts[representatives] + length, local_spans[2]]
            ).astype(np.int32),
        }
    )


def repeated_windows(windows: DataFrame) -> DataFrame:
    """Return `key`, `start` and `end` for the duplicates in the output of `combine_windows`."""
    is_local_duplicate = F.col("high").isNull()
    salted = windows.withColumns(
        {"settled": is_local_duplicate, "high": F.coalesce("high", "key")}
    )
    counted = salted.withColumn(
        "copies", F.count("*").over(Window.partitionBy("high", "low"))
    )
    return counted.filter("settled OR copies > 1").select("key", "start", "end")


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect `spans` into one row per `key`. The list size is bounded by the document length."""
    return spans.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
