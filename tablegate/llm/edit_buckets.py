"""Prefix filtering that guarantees a shared bucket for any two texts within a small edit distance.

A text's buckets are its character n-grams in ascending hash order, up to the first hash at which k + 1 of them are
non-overlapping (Xiao, Wang and Lin, "Ed-Join", 2008). Given two texts at most k edits apart, consider the one with the
lower cutoff. Each edit destroys at most one of its k + 1 n-grams, so at least one also occurs in the other text and is
a bucket for both.

Texts are only compared within a tier of similar lengths, which determines k and the n-gram width.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tablegate.llm.arrays import (
    GOLDEN_GAMMA,
    random_uint64,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from tablegate.llm.bags import Bags, code_points

# Unrelated texts rarely share an n-gram this long. Longer n-grams overlap more often, which requires more buckets.
_MAX_GRAM_CHARS = 64
# Tier width as a multiple of its edit limit, chosen so that most texts belong to only one tier.
_TIER_WIDTH = 4
# A text index and a hash are packed into 64 bits, so a single cumulative minimum covers all texts in a slice.
_HASH_BITS = np.uint64(44)
# Per allowed edit: the approximate number of n-grams sampled from a text, and the length band width in characters.
_MARKS_PER_EDIT, _BAND_PER_EDIT = 4, 8
_SAMPLED_GRAM_CHARS = (12, 32)


def compute_edit_buckets(
    texts: pa.Array, get_edit_limit: Callable[[int], int], seed: int = 0
) -> pa.Array:
    """Return each text's buckets. Two distinct texts share one if they are within the longer text's edit limit.

    ``get_edit_limit`` must return 0 for length 0 and increase by 0 or 1 with each additional character.
    """
    points, offsets = code_points(texts)
    lengths = np.diff(offsets)
    min_lengths, max_lengths, edit_limits = _build_length_tiers(
        int(lengths.max(initial=0)), get_edit_limit
    )
    first_tier = np.searchsorted(max_lengths, lengths)
    n_tiers = np.searchsorted(min_lengths, lengths, side="right") - first_tier
    if not n_tiers.any():
        return list_array(np.zeros(0, np.int64), lengths_to_offsets(n_tiers))

    # From here on, each (text, tier) pair is treated as a separate text.
    text_idx = offsets_to_parent_indices(lengths_to_offsets(n_tiers))
    tier_idx = concat_ranges(first_tier, n_tiers)
    n_required = edit_limits[tier_idx] + 1
    # If the edits can change almost the entire text, the n-gram width is 0 and the tier becomes a single bucket.
    widths = np.minimum(2 * min_lengths[tier_idx] // (3 * n_required), _MAX_GRAM_CHARS)
    n_grams = lengths[text_idx] - widths + 1
    hashes = _gram_hashes(
        points, concat_ranges(offsets[text_idx], n_grams), np.repeat(widths, n_grams)
    )
    hashes = mix64(
        hashes + np.repeat(random_uint64(len(edit_limits), seed)[tier_idx], n_grams)
    )
    keys = np.repeat(
        np.arange(len(text_idx), 0, -1).astype(np.uint64) << _HASH_BITS, n_grams
    )
    keys |= hashes >> (np.uint64(64) - _HASH_BITS)

    gram_offsets = lengths_to_offsets(n_grams)
    selected = np.flatnonzero(
        keys
        <= np.repeat(
            _estimate_key_cutoffs(keys, gram_offsets, widths, n_required), n_grams
        )
    )
    parent_idx = np.searchsorted(gram_offsets, selected, side="right") - 1
    selected = selected[
        keys[selected]
        <= _find_min_key_cutoffs(
            keys[selected], selected, parent_idx, widths, n_required
        )[parent_idx]
    ]
    return list_array(
        hashes[selected].view(np.int64),
        np.searchsorted(selected, gram_offsets[lengths_to_offsets(n_tiers)]),
    )


def sample_edit_grams(texts: pa.Array, max_edits: int) -> Bags:
    """Sample weighted n-grams from each text. A text within ``max_edits`` is missing at most weight 1 per edit.

    Within a length band, sampling depends only on the n-gram's hash. Each text is sampled in every band that its
    near-duplicates can fall into. Non-overlapping samples from the text's own band have weight 1; all others have 0.
    """
    points, offsets = code_points(texts)
    lengths = np.diff(offsets)
    target_samples = _MARKS_PER_EDIT * (max_edits + 1)
    band_width = _BAND_PER_EDIT * (max_edits + 1)
    first_band = np.maximum(lengths - max_edits, 0) // band_width
    n_bands = (lengths + max_edits) // band_width - first_band + 1
    text_idx = offsets_to_parent_indices(lengths_to_offsets(n_bands))
    band_idx = concat_ranges(first_band, n_bands)
    spacing = (band_idx + 1) * band_width // target_samples
    widths = np.clip(spacing, *_SAMPLED_GRAM_CHARS)
    n_grams = np.maximum(lengths[text_idx] - widths + 1, 0)
    starts = concat_ranges(offsets[text_idx], n_grams)
    hashes = mix64(_gram_hashes(points, starts, np.repeat(widths, n_grams)))
    selected = np.flatnonzero(
        hashes
        <= np.repeat(np.iinfo(np.uint64).max // spacing.astype(np.uint64), n_grams)
    )
    sample_offsets = np.searchsorted(selected, lengths_to_offsets(n_grams))
    parent_idx = offsets_to_parent_indices(sample_offsets)

    weights = np.zeros(len(selected), np.int64)
    next_disjoint = np.searchsorted(selected, selected + widths[parent_idx])
    is_own_band = band_idx == lengths[text_idx] // band_width
    cursors = sample_offsets[:-1][is_own_band]
    ends = sample_offsets[1:][is_own_band]
    while (in_bounds := cursors < ends).any():
        weights[cursors[in_bounds]] = 1
        cursors = next_disjoint[cursors[in_bounds]]
        ends = ends[in_bounds]
    sample_hashes = (
        hashes[selected] + mix64(band_idx.astype(np.uint64))[parent_idx]
    ).view(np.int64)
    order = np.lexsort((sample_hashes, parent_idx))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(sample_hashes[order]) != 0) | (np.diff(parent_idx) != 0)
    run_offsets = np.append(np.flatnonzero(is_first), len(order))
    return Bags(
        sample_hashes[order][is_first],
        segment_sums(weights[order], run_offsets),
        np.searchsorted(run_offsets, sample_offsets[lengths_to_offsets(n_bands)]),
    )


def _build_length_tiers(
    max_length: int, get_edit_limit: Callable[[int], int]
) -> np.ndarray:
    """Return the min length, max length and edit limit of each tier that allows edits, covering up to ``max_length``."""
    tiers, low = [], 0
    while low - get_edit_limit(low) <= max_length:
        high = low + _TIER_WIDTH * get_edit_limit(low)
        if get_edit_limit(high):
            tiers.append((low - get_edit_limit(low), high, get_edit_limit(high)))
        low = high + 1
    return np.array(tiers, np.int64).reshape(-1, 3).T


def _gram_hashes(
    points: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes from prefix sums, so the cost is independent of n-gram width."""
    prefix_sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.full(len(points), GOLDEN_GAMMA)) * points, out=prefix_sums[1:]
    )
    hashes = prefix_sums[starts + widths]
    hashes -= prefix_sums[starts]
    hashes *= np.cumprod(
        np.full(len(prefix_sums), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
    )[starts]
    return hashes


def _estimate_key_cutoffs(
    keys: np.ndarray, offsets: np.ndarray, widths: np.ndarray, n_required: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each text's cutoff: ``n_required`` equal segments each hold an n-gram at or below it."""
    segment_lengths = np.repeat(
        (np.diff(offsets) + widths - 1) // n_required, n_required
    )
    starts = (
        np.repeat(offsets[:-1], n_required)
        + concat_ranges(np.zeros_like(n_required), n_required) * segment_lengths
    )
    counts = segment_lengths - np.repeat(widths, n_required) + 1
    min_keys = np.minimum.reduceat(
        keys[concat_ranges(starts, counts)], lengths_to_offsets(counts)[:-1]
    )
    return np.maximum.reduceat(min_keys, lengths_to_offsets(n_required)[:-1])


def _find_min_key_cutoffs(
    keys: np.ndarray,
    positions: np.ndarray,
    parent_idx: np.ndarray,
    widths: np.ndarray,
    n_required: np.ndarray,
) -> np.ndarray:
    """For each text, return the smallest key with ``n_required`` non-overlapping n-grams at or below it.

    Each iteration computes the cutoff for one more n-gram over every prefix of the positions. Earlier texts have higher
    keys, so a selection that extends into a previous text is never the minimum.
    """
    n_disjoint_before = np.searchsorted(
        positions, positions - widths[parent_idx], side="right"
    )
    ends = np.searchsorted(parent_idx, np.arange(len(n_required)), side="right")
    prefix_cutoffs = np.zeros(len(keys) + 1, np.uint64)
    cutoffs = np.zeros(len(n_required), np.uint64)
    for count in range(1, n_required.max() + 1):
        prefix_cutoffs[1:] = np.minimum.accumulate(
            np.maximum(keys, prefix_cutoffs[n_disjoint_before])
        )
        prefix_cutoffs[0] = np.iinfo(np.uint64).max
        cutoffs = np.where(n_required == count, prefix_cutoffs[ends], cutoffs)
    return cutoffs
