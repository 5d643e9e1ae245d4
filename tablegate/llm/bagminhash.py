"""BagMinHash signatures, based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018).

Weights are discretized into levels 1, 2, 3, ... Each element has a unit-rate Poisson process per level, and each
point of a process is assigned to a random signature component. A component stores the minimum arrival time over
the levels covered by the bag's weights. The probability that a component matches between two bags is therefore
exactly their weighted Jaccard similarity.

Two optimizations make this fast. First, levels are grouped into octaves (0, 1], (1, 2], (2, 4], ... with one process
each, and a point's level is chosen by descending the octave's binary tree, so the cost is logarithmic in the weight.
Second, points are generated in ascending order, so a process stops once it exceeds the signature's maximum value.
"""

import numpy as np

from tablegate.llm.arrays import (
    GOLDEN_GAMMA,
    random_uint64,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)
from tablegate.llm.bags import Bags

SIGNATURE_SIZE = 256
# With fewer active processes than this, each one generates multiple points per pass.
_POINTS_PER_PASS = 16_384


def compute_signatures(bags: Bags, seed: int = 0) -> np.ndarray:
    """Compute one row of ``SIGNATURE_SIZE`` minimum arrival times per bag, independently of the other bags."""
    octave_counts = np.frexp(bags.weights - 1)[1] + 1
    octave_idx = concat_ranges(np.zeros_like(octave_counts), octave_counts)
    levels_below = (1 << octave_idx) >> 1
    width = np.maximum(levels_below, 1)
    covered_levels = np.minimum(
        np.repeat(bags.weights, octave_counts) - levels_below, width
    )
    state = mix64(
        np.repeat(bags.elements, octave_counts) ^ random_uint64(64, seed)[octave_idx]
    )
    bag_idx = np.repeat(offsets_to_parent_indices(bags.offsets), octave_counts)
    last_time = np.zeros(len(state))

    signatures = np.full((len(bags.offsets) - 1, SIGNATURE_SIZE), np.inf)
    while len(state):
        steps = np.arange(
            1, min(_POINTS_PER_PASS // len(state), SIGNATURE_SIZE) + 2, dtype=np.uint64
        )
        states = state + (steps * GOLDEN_GAMMA)[:, None]
        bits = mix64(states)
        times = -np.log(((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53) / width
        times[0] += last_time
        if len(steps) > 1:
            times = times.cumsum(axis=0)
        flat_idx = bag_idx * SIGNATURE_SIZE + (
            bits.view(np.int64) & (SIGNATURE_SIZE - 1)
        )
        np.minimum.at(
            signatures.ravel(),
            flat_idx.ravel(),
            _mask_above_weight(times, bits, width, covered_levels).ravel(),
        )
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        state, last_time, bag_idx, width, covered_levels = (
            values[active]
            for values in (states[-1], times[-1], bag_idx, width, covered_levels)
        )
    return signatures


def _mask_above_weight(
    times: np.ndarray, bits: np.ndarray, width: np.ndarray, covered_levels: np.ndarray
) -> np.ndarray:
    """Return a copy of ``times`` with infinity for points whose sampled level exceeds the element's weight."""
    partial_octaves = np.flatnonzero(covered_levels < width)
    level = mix64(bits[:, partial_octaves]).view(np.int64) & (
        width[partial_octaves] - 1
    )
    masked = times.copy()
    masked[:, partial_octaves] = np.where(
        level < covered_levels[partial_octaves], times[:, partial_octaves], np.inf
    )
    return masked


def compute_lsh_buckets(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of consecutive components to an LSH bucket. Different bands never share a bucket."""
    num_bands = SIGNATURE_SIZE // rows_per_band
    hashed = mix64(signatures.view(np.uint64) ^ random_uint64(SIGNATURE_SIZE, seed=1))[
        :, : num_bands * rows_per_band
    ]
    return (
        hashed.reshape(len(signatures), num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
