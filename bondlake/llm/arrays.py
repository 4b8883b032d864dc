"""NumPy views of Arrow batches. Nested lists are represented as a flat array plus offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of this size to bound the memory used by a task's temporary arrays.
CHUNK_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into `lists.flatten()`. Nulls are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flatten_struct_lists(lists: pa.Array, *field_names: str) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into parent list indices, followed by one array per named field."""
    structs = lists.flatten()
    fields = [
        structs.field(name).to_numpy(zero_copy_only=False) for name in field_names
    ]
    return offsets_to_parent_indices(get_list_offsets(lists)), *fields


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices. A slice may exceed `target_size` by less than its last row's size."""
    boundaries = find_run_offsets(
        lengths_to_offsets(sizes)[:-1] // target_size
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def slice_texts(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose `text` column holds about `target_bytes` bytes."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], target_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach `min_bytes`. The last may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `group_column` so that no group spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        last_group_start = find_run_offsets(batch[group_column].to_numpy())[-2]
        if last_group_start:
            yield batch[:last_group_start]
        buffered = [batch[last_group_start:]]
    yield from buffered
