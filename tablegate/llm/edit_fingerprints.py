"""Fingerprints that embed edit distance into Hamming distance.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016). A random walk over a text emits the current character
at each step, and a random bit that depends only on the step and the character decides whether it advances. All texts
share the same random bits. Walks over two similar texts therefore agree until an edit, diverge, and soon
resynchronize, so k edits typically change O(k^2) outputs.

A fingerprint stores one byte for every 2^level-th step of several walks, using the lowest level at which the samples
cover the whole text. A run of insertions can keep two walks out of sync until the end of a short text, so
near-duplicate clustering does not rely on fingerprints: candidate pairs come from ``compute_edit_buckets`` and are
verified by exact edit distance.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablegate.llm.arrays import binary_array, to_byte_buffer, random_uint64, mix64
from tablegate.llm.bags import Bags, code_points, hash_shingles
from tablegate.llm.buckets import Similarity
from tablegate.llm.edit_buckets import compute_edit_buckets, sample_edit_grams
from tablegate.llm.execution import apply_text_udf

NUM_WALKS = 4
NUM_SAMPLES = 64
# All texts in a slice advance in lockstep, so a large slice amortizes the cost of its longest text.
_SLICE_BYTES = 16 << 20
_GRAM_CHARS = 3
# Maximum number of characters compared at once: per match, and across all matches.
_BLOCK_CHARS, _COMPARED_CHARS = 512, 1 << 20


def _steps_needed(lengths: np.ndarray) -> np.ndarray:
    """Return the step budget for a walk: the mean of two steps per character, plus six standard deviations."""
    return (2 * lengths + 6 * np.sqrt(2 * lengths)).astype(np.int64) + 16


def _sampling_levels(lengths: np.ndarray) -> np.ndarray:
    return np.frexp((_steps_needed(lengths) - 1) // NUM_SAMPLES)[1].astype(np.int64)


def code_points_to_symbols(points: np.ndarray) -> np.ndarray:
    """Hash code points to odd 16-bit symbols. Symbol 0 is reserved as the end-of-text sentinel."""
    symbols = points * np.uint32(0x9E3779B1)
    symbols >>= np.uint32(16)
    return symbols.astype(np.uint16) | np.uint16(1)


def generate_walk_multipliers(start_step: int, end_step: int, seed: int) -> np.ndarray:
    """Return a multiplier per step and walk. A walk advances if the 16-bit product with its symbol has the top bit set."""
    counters = np.arange(start_step * NUM_WALKS, end_step * NUM_WALKS, dtype=np.uint64)
    return (
        mix64(counters + random_uint64(1, seed))
        .astype(np.uint16)
        .reshape(-1, NUM_WALKS, 1)
    )


def embed(texts: pa.Array, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's character count and per-walk samples. Samples past the end of the text are 0."""
    points, offsets = code_points(texts)
    symbols = np.insert(code_points_to_symbols(points), offsets[1:], 0)
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_steps = _steps_needed(lengths)[longest_first]
    levels = _sampling_levels(lengths)[longest_first]
    positions = np.tile(
        (offsets[:-1] + np.arange(len(texts)))[longest_first], (NUM_WALKS, 1)
    )

    samples = np.zeros((len(texts), NUM_WALKS, NUM_SAMPLES), np.uint8)
    step = 0
    for sample_step in np.unique(
        (np.arange(1, NUM_SAMPLES + 1) << np.unique(levels)[:, None]) - 1
    ).tolist():
        positions = np.ascontiguousarray(
            positions[:, : np.count_nonzero(n_steps > sample_step)]
        )
        if not positions.size:
            break
        for multipliers in generate_walk_multipliers(step, sample_step, seed):
            moves = symbols.take(positions)
            moves *= multipliers
            moves >>= 15
            positions += moves
        step = sample_step
        sample_number, remainder = np.divmod(
            sample_step + 1, 1 << levels[: positions.shape[1]]
        )
        sampled_idx = np.flatnonzero(remainder == 0)
        current_symbols = symbols[positions[:, sampled_idx]].T
        samples[longest_first[sampled_idx], :, sample_number[sampled_idx] - 1] = (
            np.where(current_symbols, current_symbols % 255 + 1, 0)
        )
    return lengths, samples


def _downsample(samples: np.ndarray, level_deltas: np.ndarray) -> np.ndarray:
    """Return the samples that the same walks would produce at a higher sampling level."""
    indices = (np.arange(1, NUM_SAMPLES + 1) << level_deltas[:, None, None]) - 1
    return np.take_along_axis(samples, np.minimum(indices, NUM_SAMPLES - 1), axis=2) * (
        indices < NUM_SAMPLES
    )


def edit_fingerprint(text: Column, seed: int = 0) -> Column:
    """Compute a deterministic 257-byte fingerprint of the whole text. Null is treated as an empty string."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        lengths, samples = embed(texts, seed)
        rows = np.column_stack(
            [
                _sampling_levels(lengths).astype(np.uint8),
                samples.reshape(len(texts), -1),
            ]
        )
        return binary_array(rows, np.arange(len(rows) + 1) * rows.shape[1])

    return apply_text_udf(
        compute_fingerprints, "binary", F.coalesce(text, F.lit("")), budget=_SLICE_BYTES
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, ignoring samples past the end of both texts.

    The result is 1 for identical texts (even empty ones), about 0.07 for unrelated prose, and null if either is null.
    """

    def compute_match_ratio(*sides: pa.Array) -> pa.Array:
        matrices = [to_byte_buffer(side)[0].reshape(len(side), -1) for side in sides]
        level = np.maximum(matrices[0][:, 0], matrices[1][:, 0]).astype(np.int64)
        left_samples, right_samples = (
            _downsample(
                side[:, 1:].reshape(-1, NUM_WALKS, NUM_SAMPLES), level - side[:, 0]
            )
            for side in matrices
        )
        n_compared = np.count_nonzero(left_samples | right_samples, axis=(1, 2))
        return pa.array(
            1
            - np.count_nonzero(left_samples != right_samples, axis=(1, 2))
            / np.maximum(n_compared, 1)
        )

    empty_fingerprint = F.lit(bytes(1 + NUM_WALKS * NUM_SAMPLES))
    match_ratio = apply_text_udf(
        compute_match_ratio,
        "double",
        F.coalesce(left, empty_fingerprint),
        F.coalesce(right, empty_fingerprint),
    )
    return F.when(left.isNotNull() & right.isNotNull(), match_ratio)


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``."""
    (distance,) = _edit_distances(
        pa.array([left]), pa.array([right]), lambda length: limit
    ).tolist()
    return distance if distance >= 0 else None


def _edit_distances(
    left_texts: pa.Array, right_texts: pa.Array, get_edit_limit: Callable[[int], int]
) -> np.ndarray:
    """Return each pair's edit distance, or -1 if it exceeds the edit limit for the longer text's length.

    For each edit count, tracks the furthest position in the left text reachable on every diagonal (Ukkonen, 1985).
    This takes about limit^2 steps plus one pass over the texts, vectorized across all pairs.
    """
    (left, left_offsets), (right, right_offsets) = code_points(left_texts), code_points(
        right_texts
    )
    left, right = (
        sliding_window_view(np.pad(points, (0, _BLOCK_CHARS)), _BLOCK_CHARS)
        for points in (left, right)
    )
    left_lengths = np.diff(left_offsets)
    right_lengths = np.diff(right_offsets)
    limits = np.fromiter(
        map(get_edit_limit, np.maximum(left_lengths, right_lengths).tolist()), np.int64
    )

    distances = np.full(len(limits), -1)
    active = np.flatnonzero(abs(left_lengths - right_lengths) <= limits)
    n_edits = 0
    furthest = np.zeros((len(active), 1), np.int64)
    while len(active):
        diagonals = np.arange(-n_edits, n_edits + 1)
        ends = np.minimum(
            left_lengths[active, None], right_lengths[active, None] - diagonals
        )
        furthest = np.minimum(furthest, ends)
        left_starts = left_offsets[active, None] + furthest
        right_starts = right_offsets[active, None] + furthest + diagonals
        furthest += _match_lengths(
            left, right, *map(np.ravel, (left_starts, right_starts, ends - furthest))
        ).reshape(ends.shape)
        is_done = (
            (furthest == left_lengths[active, None])
            & (furthest + diagonals == right_lengths[active, None])
        ).any(axis=1)
        distances[active[is_done]] = n_edits
        is_pending = ~is_done & (limits[active] > n_edits)
        previous = np.pad(furthest[is_pending], ((0, 0), (2, 2)), constant_values=-1)
        furthest = np.maximum(
            previous[:, :-2], np.maximum(previous[:, 1:-1], previous[:, 2:]) + 1
        )
        n_edits, active = n_edits + 1, active[is_pending]
    return distances


def _match_lengths(
    left: np.ndarray,
    right: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length at each pair of start positions, capped at ``max_lengths``."""
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths)
    block_size = 1
    active = active[left[left_starts[active], 0] == right[right_starts[active], 0]]
    while len(active):
        block_size = min(
            8 * block_size, _BLOCK_CHARS, _COMPARED_CHARS // len(active) + 1
        )
        offsets = lengths[active]
        mismatches = (
            left[left_starts[active] + offsets, :block_size]
            != right[right_starts[active] + offsets, :block_size]
        )
        n_matched = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), block_size
        )
        lengths[active] += n_matched
        active = active[
            (n_matched == block_size) & (offsets + block_size < max_lengths[active])
        ]
    return np.minimum(lengths, max_lengths)


def edit_distance_similarity(
    max_edits: int = 16, max_edit_ratio: float = 0.05, seed: int = 0
) -> Similarity:
    """Build a ``Similarity`` that caps character edits at ``max_edits`` and at ``max_edit_ratio`` of the longer text.

    Pass it to ``find_near_duplicate_clusters`` or ``drop_near_duplicates``. Every matching pair shares a bucket
    wherever the edits occur, and every edge is verified, so the seed affects the cost but not the resulting clusters.
    """

    def get_edit_limit(length: int) -> int:
        return min(max_edits, int(max_edit_ratio * length), length)

    def is_within_limit(left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        return _edit_distances(left_texts, right_texts, get_edit_limit) >= 0

    def max_changed_grams(larger_bag_size: Column) -> Column:
        """Bound the number of changed character n-grams: each edit removes at most n and adds at most n."""
        return _GRAM_CHARS * F.least(
            F.lit(max_edits),
            F.floor(max_edit_ratio * (larger_bag_size + _GRAM_CHARS - 1)),
        )

    return Similarity(
        buckets=F.array_distinct(
            apply_text_udf(
                lambda texts: compute_edit_buckets(texts, get_edit_limit, seed),
                "array<long>",
            )
        ),
        holds=lambda left, right: apply_text_udf(
            is_within_limit, "boolean", left, right
        ),
        bags=lambda texts: Bags.of(*hash_shingles(*code_points(texts), _GRAM_CHARS)),
        marks=lambda texts: sample_edit_grams(texts, max_edits),
        max_missing=lambda length: F.least(
            F.lit(max_edits), F.floor(max_edit_ratio * (length + max_edits))
        ),
        max_difference=lambda left, right: 2
        * max_changed_grams(F.greatest(left, right)),
    )
