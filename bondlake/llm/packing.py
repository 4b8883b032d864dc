"""Pack examples into training sequences subject to token, segment and loss-token limits.

Segments are limited because attention kernels store them in a fixed-size table. Loss tokens are
limited because their logits dominate the memory of a training step. This is a vector bin packing
problem, solved with the dot-product heuristic of Panigrahy et al. (2011).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.llm import arrays
from bondlake.llm.corpus import utf8
from bondlake.llm.tokens import SharedEncoder
from bondlake.llm.workspace import store
from bondlake.schema import LONG, struct_of

_ENCODE_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class SequenceLimits:
    tokens: int = 1024
    segments: int = 16
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"Every limit must be positive: {self}")


def tokenize_and_split(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    tokenizer: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize examples and split any that exceed the sequence limits into pieces.

    An example consists of an optional prompt, its `text` and `eos_id`. Prompt tokens are excluded
    from the loss. Nulls are treated as empty, so every row, including duplicates, produces at
    least one piece.

    Returns one row per piece with `doc_id`, `start`, `length`, `loss_tokens` (the number of
    trailing tokens included in the loss), `doc_tokens` and `ids` (little-endian uint32). Other
    columns of `docs` are ignored. Empty input produces empty output, here and in later steps.
    """
    shared_encoder = SharedEncoder(docs.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches, _ENCODE_CHUNK_BYTES):
            texts = pa.concat_arrays([chunk["prompt"], chunk["text"]])
            interleaved_indices = np.arange(len(texts)).reshape(2, -1).T.ravel()
            ids, offsets = shared_encoder.get().encode(texts.take(interleaved_indices))
            ids = np.insert(ids, offsets[2::2], eos_id)
            prompt_lengths = np.diff(offsets)[::2]
            doc_lengths = np.diff(offsets[::2]) + 1
            doc_indices, starts, ends = _compute_piece_bounds(
                prompt_lengths, doc_lengths, limits
            )
            byte_offsets = 4 * arrays.lengths_to_offsets(ends - starts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": ends - starts,
                    "loss_tokens": ends
                    - np.clip(prompt_lengths[doc_indices], starts, ends),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": arrays.to_binary_array(ids.view(np.uint8), byte_offsets),
                }
            )

    prompt = F.col(prompt_column) if prompt_column else F.lit("")
    examples = docs.select(
        "doc_id", utf8(prompt).alias("prompt"), utf8(F.col("text")).alias("text")
    )
    count_fields = "start long, length long, loss_tokens long, doc_tokens long"
    return examples.mapInArrow(
        tokenize_batches, f"doc_id {examples.dtypes[0][1]}, {count_fields}, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 4096
) -> DataFrame:
    """Assign each piece from `tokenize_and_split` to exactly one sequence.

    Pieces are hash-partitioned into pools of about `pool_size`, which are packed independently.
    Ties are broken by lowest `doc_id` and `start`, so the result does not depend on row order.

    Returns all columns of `pieces` plus `sequence_id` (unique but not consecutive) and `offset`
    (contiguous from 0), overwriting any existing columns with those names.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    num_pools = max(math.ceil(pieces.count() / pool_size), 1)

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        lengths = table["length"].to_numpy()
        demands = np.stack(
            [lengths, np.ones_like(lengths), table["loss_tokens"].to_numpy()]
        )
        capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        order, bins = pack_bins_by_dot_product(demands, capacity)
        pool_offsets = arrays.lengths_to_offsets(lengths[order])[:-1]
        offsets = pool_offsets - pool_offsets[np.searchsorted(bins, bins)]
        packed = table.select(["piece"]).take(order)
        packed = packed.append_column(
            "sequence_id", [bins * num_pools + table["pool"][0].as_py()]
        )
        return packed.append_column("offset", [offsets])

    pool_id = F.pmod(F.xxhash64(*_piece_key_columns(pieces)), F.lit(num_pools)).alias(
        "pool"
    )
    packing_columns = ["doc_id", "start", "length", "loss_tokens"]
    by_pool = pieces.select(
        pool_id, *packing_columns, F.struct("*").alias("piece")
    ).groupBy("pool")
    packed = by_pool.applyInArrow(
        pack_pool, struct_of(piece=pieces.schema, sequence_id=LONG, offset=LONG)
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence from the output of `pack_pieces`.

    Returns `sequence_id`, `segment_lengths`, `input_ids` and `loss_mask`. The last two are padded
    to the token limit.
    """

    def assemble_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, "sequence_id"):
            lengths = batch["length"].to_numpy()
            loss_tokens = batch["loss_tokens"].to_numpy()
            run_offsets = arrays.find_run_offsets(batch["sequence_id"].to_numpy())
            token_offsets = limits.tokens * np.arange(len(run_offsets))
            starts = (
                token_offsets[arrays.offsets_to_parent_indices(run_offsets)]
                + batch["offset"].to_numpy()
            )
            ids = np.full(token_offsets[-1], pad_id, np.int32)
            mask = np.zeros(token_offsets[-1], bool)
            ids[arrays.ranges(starts, lengths)] = arrays.flatten_bytes(batch["ids"])[
                0
            ].view("<u4")
            mask[arrays.ranges(starts + lengths - loss_tokens, loss_tokens)] = True
            yield pa.record_batch(
                {
                    "sequence_id": batch["sequence_id"].take(run_offsets[:-1]),
                    "segment_lengths": arrays.to_list_array(lengths, run_offsets),
                    "input_ids": arrays.to_list_array(ids, token_offsets),
                    "loss_mask": arrays.to_list_array(mask, token_offsets),
                }
            )

    projected = packed.select("sequence_id", "offset", "length", "loss_tokens", "ids")
    ordered = projected.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )
    array_fields = (
        "segment_lengths array<long>, input_ids array<int>, loss_mask array<boolean>"
    )
    return ordered.mapInArrow(assemble_batches, f"sequence_id long, {array_fields}")


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items (columns of `demands`) and return their indices and bins in placement order.

    Bins are filled one at a time. Among the items that still fit, each step picks the one whose
    demand has the largest dot product with the remaining capacity, both normalised by total
    capacity. Each dimension is weighted by its mean demand, so the scarcest resource counts most.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError(f"An item does not fit in an empty bin of {capacity}")
    weights = demands.mean(axis=1) / capacity.astype(float) ** 3
    unassigned = np.ones(demands.shape[1], bool)
    order, bins, bin_id = [], [], 0
    while len(order) < len(unassigned):
        remaining = capacity
        candidates = np.flatnonzero(unassigned)
        while len(candidates):
            candidate_demands = demands.take(candidates, axis=1)
            best = candidates[
                np.argmax(
                    (candidate_demands * (weights * remaining)[:, None]).sum(axis=0)
                )
            ]
            unassigned[best], remaining = False, remaining - demands[:, best]
            order.append(best)
            bins.append(bin_id)
            candidates = candidates[
                (candidate_demands <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        bin_id += 1
    return np.array(order), np.array(bins)


def _piece_key_columns(pieces: DataFrame) -> list[Column | str]:
    """Return the columns that identify a piece, adding file metadata to distinguish duplicates."""
    key_columns = ["doc_id", "start"]
    if pieces.groupBy(*key_columns).count().filter("count > 1").isEmpty():
        return key_columns
    file_metadata = pieces.metadataColumn("_metadata")
    return [*key_columns, file_metadata["file_size"], file_metadata["row_index"]]


def _compute_piece_bounds(
    prompt_lengths: np.ndarray, doc_lengths: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return each piece's document index, start and end, making pieces as long as limits allow."""
    bounds = []
    for doc_index, (prompt_length, doc_length) in enumerate(
        zip(prompt_lengths.tolist(), doc_lengths.tolist())
    ):
        start = 0
        while start < doc_length:
            end = min(
                doc_length,
                start + limits.tokens,
                max(start, prompt_length) + limits.loss_tokens,
            )
            bounds.append((doc_index, start, end))
            start = end
    return np.array(bounds).T.copy()
