"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

For each sample, an element draws `r` and `c` from Gamma(2, 1) and `beta` from U(0, 1), seeded by
its hash. For weight `w`, `t = floor(ln w / r + beta)` and `a = c / exp(r (t - beta + 1))`. The
sample is the element with the smallest `a`, paired with its `t`. The probability that two sets
produce the same sample equals their weighted Jaccard similarity.

The draws are derived from two exponentials `e1`, `e2` and a uniform `u`: `c = e1 + e2`,
`r = -ln u - ln(e1 / c)` and `beta = -ln u / r`. They have the required distributions, since
`e1 / c` is uniform and independent of `c`. Nearly all elements have weight 1, which gives `t = 0`
and `a = e1`, so their minimum can be found from a single integer hash without logarithms.
"""

import numpy as np

from bondlake.llm import arrays
from bondlake.llm.shingles import ShingleSets

# Small enough for a block to stay in the CPU cache across all samples.
_ELEMENTS_PER_BLOCK = 2**15


def sample_sets(sets: ShingleSets, num_samples: int) -> np.ndarray:
    """Return one signature of 64-bit sample ids per set. All sets must be non-empty."""
    multipliers = arrays.mix64(
        np.arange(1, num_samples + 1, dtype=np.uint64)
    ) | np.uint64(1)
    signatures = np.empty((len(sets.offsets) - 1, num_samples), np.uint64)
    for rows in arrays.slice_by_size(
        np.diff(sets.offsets) + num_samples, _ELEMENTS_PER_BLOCK
    ):
        offsets = sets.offsets[rows.start : rows.stop + 1]
        elements = slice(offsets[0], offsets[-1])
        block = ShingleSets(
            sets.hashes[elements], sets.values[elements], offsets - offsets[0]
        )
        signatures[rows] = _sample_block(block, multipliers).T
    return signatures


def _sample_block(sets: ShingleSets, multipliers: np.ndarray) -> np.ndarray:
    set_indices = arrays.offsets_to_parent_indices(sets.offsets)
    is_unit_weight = sets.values == 1
    signatures = np.zeros((len(multipliers), len(sets.offsets) - 1), np.uint64)
    unit_min = np.full(signatures.shape, np.inf, np.float32)

    hashes, run_starts = (
        sets.hashes[is_unit_weight],
        arrays.find_run_offsets(set_indices[is_unit_weight])[:-1],
    )
    active_sets = set_indices[is_unit_weight][run_starts]
    signatures[:, active_sets] = [
        np.minimum.reduceat(hashes * factor, run_starts) for factor in multipliers
    ]
    unit_min[:, active_sets] = np.log(
        _exponential_from_bits(signatures[:, active_sets])
    )

    hashes, run_offsets = sets.hashes[~is_unit_weight], arrays.find_run_offsets(
        set_indices[~is_unit_weight]
    )
    active_sets = set_indices[~is_unit_weight][run_offsets[:-1]]
    log_weights = np.log(sets.values[~is_unit_weight], dtype=np.float32)
    for sample_slice in arrays.slice_by_size(
        np.full(len(multipliers), len(hashes)), _ELEMENTS_PER_BLOCK
    ):
        draws = multipliers[sample_slice, None] * hashes
        t, log_a = _compute_weighted_draws(draws, log_weights)
        weighted_min = np.minimum.reduceat(log_a, run_offsets[:-1], axis=1)
        weighted_min[weighted_min >= unit_min[sample_slice, active_sets]] = np.nan
        sample, element = np.nonzero(
            log_a == np.repeat(weighted_min, np.diff(run_offsets), axis=1)
        )
        sample_ids = draws[sample, element] + t[sample, element].astype(np.int64).view(
            np.uint64
        )
        signatures[
            sample_slice.start + sample, set_indices[~is_unit_weight][element]
        ] = sample_ids
    return signatures


def _compute_weighted_draws(
    draws: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `t` and `ln a`, where `ln a` simplifies to `ln e1 - r t`."""
    rehashed = arrays.mix64(draws)
    e1 = _exponential_from_bits(draws)
    e2 = _exponential_from_bits(rehashed)
    minus_log_u = _exponential_from_bits(rehashed << np.uint64(32))
    r = minus_log_u + np.log(1 + e2 / e1)
    t = np.floor((log_weights + minus_log_u) / r)
    return t, np.log(e1) - r * t


def _exponential_from_bits(bits: np.ndarray) -> np.ndarray:
    """Convert hash bits to a positive Exp(1) variate that increases with the high bits."""
    high_bits = (bits >> np.uint64(41)).astype(np.int32).astype(np.float32)
    return -np.log((2**23 - 0.5 - high_bits) / 2**23)
