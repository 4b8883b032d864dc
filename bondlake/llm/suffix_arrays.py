"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted runs."""

import numpy as np

from bondlake.llm.arrays import changes

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 2**21 - 1

_COMPARISONS_PER_STEP = 2**12


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, the rank of the suffix at each position.

    Uses the prefix doubling algorithm of Larsson and Sadakane (2007). Suffixes with the same first
    `depth` bytes form a group. Each pass sorts every group by the rank of the suffix `depth` bytes
    ahead, doubling the depth. Singleton groups are fully sorted, so later passes skip them.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    bits = max(size.bit_length(), 1)
    keys, depth = _pack_prefixes(data, 63 - bits)
    suffix_array = np.empty(size, np.int64)
    # A group's rank is the 1-based index of its first member. The empty suffix has rank 0.
    ranks = np.zeros(size + 1, np.int32)
    indices = suffixes = np.arange(size)
    while len(indices):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & (2**bits - 1)
        is_group_start = changes(keys >> bits)
        group_ranks = np.maximum.accumulate(indices * is_group_start) + 1
        suffix_array[indices], ranks[suffixes] = suffixes, group_ranks

        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << bits | ranks.take(suffixes + depth, mode="clip")
        depth *= 2
    return suffix_array, ranks[:-1] - 1


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, in suffix array order.

    As in Kasai et al. (2001), suffixes are processed in text order. If a suffix and its predecessor
    both continue the previous pair's match, their LCP is one byte shorter and needs no comparison.
    The remaining pairs are compared in a single batch.
    """
    size = len(data)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = np.diff(predecessor) == 1
    is_reducible[1:] &= data[:-1] == data.take(predecessor[:-1], mode="clip")

    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + compute_match_lengths(
        data, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def merge_runs(keys: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably merge sorted runs of fixed-length byte strings.

    Each row of `keys` is one string, and `run_ids` holds its 0-based run number. Adjacent runs are
    merged pairwise by binary-searching the first for each entry of the second. Strings are prefixed
    with their pair number, so one call searches all pairs at a merge level.
    """
    order = np.arange(len(keys))
    prefixed_keys = np.empty(
        len(keys), [("pair", ">u4"), ("key", np.uint8, keys.shape[1:])]
    )
    prefixed_keys["key"] = keys
    strings = prefixed_keys.view(f"S{prefixed_keys.itemsize}")
    while run_ids.any():
        left = np.flatnonzero(run_ids % 2 == 0)
        right = np.flatnonzero(run_ids % 2)
        prefixed_keys["pair"] = run_ids = run_ids // 2
        from_right = np.zeros(len(keys), bool)
        insertion_points = np.searchsorted(strings[left], strings[right], side="right")
        from_right[insertion_points + np.arange(len(right))] = True
        merged = np.empty_like(order)
        merged[~from_right], merged[from_right] = left, right
        strings[:], order = strings[merged], order[merged]
    return order


def to_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()


def _pack_prefixes(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Bit-pack the longest prefix of each suffix that fits in `bits`, using a dense alphabet."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    width = max(int(codes[-1]).bit_length(), 1)
    depth = bits // width
    symbols = np.concatenate([codes[data], np.zeros(depth, np.int64)])
    packed = symbols[: len(data)].copy()
    for offset in range(1, depth):
        packed <<= width
        packed |= symbols[offset : offset + len(data)]
    return packed, depth


def compute_match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's LCP length, comparing more bytes per step as fewer pairs remain."""
    words = to_uint64_windows(data)
    limits = len(data) - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(words[left] ^ words[right]).astype(np.int64)
    active = np.flatnonzero(lengths == 8)
    while len(active):
        width = max(_COMPARISONS_PER_STEP // len(active), 1)
        offsets = lengths[active, None] + 8 * np.arange(width)
        diff_bits = words.take(left[active, None] + offsets, mode="clip")
        diff_bits ^= words.take(right[active, None] + offsets, mode="clip")
        stops = np.where(
            diff_bits.any(axis=1), (diff_bits != 0).argmax(axis=1), width - 1
        )
        matched_bytes = 8 * stops + _count_trailing_zero_bytes(
            diff_bits[np.arange(len(stops)), stops]
        )
        lengths[active] += matched_bytes
        active = active[
            (matched_bytes == 8 * width) & (lengths[active] < limits[active])
        ]
    return np.minimum(lengths, limits)


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each value."""
    return np.bitwise_count(~values & (values - np.uint64(1))) >> 3
