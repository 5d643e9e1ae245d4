"""Fixed-depth suffix sorting by bucket-pointer refinement, and q-gram minimizers to partition suffixes across tasks.

The refinement follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np

from tablegate.llm.arrays import (
    GOLDEN_GAMMA,
    random_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_INITIAL_GRAM_BYTES = 8
_BYTE_HASHES = random_uint64(256, seed=0)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Windows hashed per segment. Bounds memory regardless of text length and keeps the working set in the CPU cache.
_SEGMENT_WINDOWS = 1 << 16
_MAX_RUN_WINDOWS = 1024


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted by the first ``depth`` bytes.

    Suffixes are initially bucketed by their first q-gram. A bucket with a common prefix of ``prefix_len`` bytes is
    sorted by the pointers of the suffixes at offsets ``prefix_len``, ``2 * prefix_len``, and so on. The updated
    pointers become the next pass's sort keys, so the sorted depth grows geometrically. Singleton buckets need no
    further refinement. The order of suffixes shorter than ``depth`` is unspecified.
    """
    size = len(data)
    prefix_len = min(_INITIAL_GRAM_BYTES, depth)
    padded = np.append(data, np.zeros(_INITIAL_GRAM_BYTES, np.uint8))
    keys = np.ndarray(size, ">u8", padded, strides=1).astype(np.uint64) >> np.uint64(
        8 * (_INITIAL_GRAM_BYTES - prefix_len)
    )
    pointers = np.zeros(size + depth, np.uint64)
    pointer_bits = max(size - 1, 1).bit_length()
    # Suffixes whose buckets still need refinement, and the suffix array positions they occupy.
    suffixes = positions = np.arange(size)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_offsets = run_offsets(keys[order])
        bucket_sizes = np.diff(bucket_offsets)
        pointers[suffixes] = np.repeat(positions[bucket_offsets[:-1]], bucket_sizes)
        if prefix_len == depth:
            break
        needs_refinement = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[needs_refinement]
        positions = positions[needs_refinement]
        next_prefix_len = min(depth, prefix_len * (64 // pointer_bits))
        keys = pointers[suffixes]
        for offset in range(prefix_len, next_prefix_len, prefix_len):
            keys = (
                keys << np.uint64(pointer_bits)
                | pointers[suffixes + min(offset, next_prefix_len - prefix_len)]
            )
        prefix_len = next_prefix_len
    return pointers[:size].view(np.int64)


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, text_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return the start offsets of windows that occur more than once, weighting each text by ``text_counts``."""
    windows_per_text = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], windows_per_text)
    buckets = bucket_pointers(data, width)[starts]
    return starts[
        np.bincount(buckets, np.repeat(text_counts, windows_per_text))[buckets] > 1
    ]


def partition_by_minimizer(
    data: np.ndarray, offsets: np.ndarray, width: int, gram: int
) -> dict[str, np.ndarray]:
    """Bucket each window by its minimizer (the q-gram with the smallest hash), so identical windows share a bucket.

    Consecutive windows usually share a minimizer. Returns one entry per run of such windows: ``text`` (text index),
    ``start`` (offset in that text), ``length`` (in bytes), ``bucket`` and ``anchors`` (2 if the minimizer recurs within
    the run, otherwise 1).
    """
    # The rolling hash is computed modulo 2^64, where the odd base has a multiplicative inverse.
    num_powers = min(len(data), _SEGMENT_WINDOWS + width)
    powers, inverses = (
        np.cumprod(
            np.full(num_powers, pow(int(GOLDEN_GAMMA), sign, 1 << 64), np.uint64)
        )
        for sign in (1, -1)
    )
    runs = [np.zeros((5, 0), np.int64)]
    for start in range(0, len(data) - width + 1, _SEGMENT_WINDOWS):
        segment = data[start : start + _SEGMENT_WINDOWS + width - 1]
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(_BYTE_HASHES[segment] * powers[: len(segment)])
        )
        hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * inverses[
            : len(segment) - gram + 1
        ]
        runs.append(
            _find_minimizer_runs(
                hashes.view(np.int64),
                _find_minimizers(hashes, width - gram + 1),
                offsets - start,
                width,
            )
        )
    return dict(zip(("text", "start", "length", "bucket", "anchors"), np.hstack(runs)))


def _find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the high 32 bits; leftmost on ties."""
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _LOW_32_MASK).view(np.int64)


def _find_minimizer_runs(
    hashes: np.ndarray, minimizer_idx: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return one segment's runs, given each window's minimizer position and text offsets relative to the segment."""
    text_bounds = np.clip(
        np.concatenate([offsets, offsets - width + 1]), 0, len(minimizer_idx)
    )
    run_bounds = np.union1d(run_offsets(hashes[minimizer_idx]), text_bounds)
    # Only periodic text produces long runs with the same minimizer. Split them to keep rows small.
    num_parts = -(-np.diff(run_bounds) // _MAX_RUN_WINDOWS)
    first_idx = (
        np.repeat(run_bounds[:-1], num_parts)
        + concat_ranges(np.zeros_like(num_parts), num_parts) * _MAX_RUN_WINDOWS
    )
    last_idx = np.append(first_idx[1:], len(minimizer_idx)) - 1
    text_idx = np.searchsorted(offsets, first_idx, side="right") - 1
    anchor_counts = 1 + (minimizer_idx[last_idx] != minimizer_idx[first_idx])
    columns = np.stack(
        [
            text_idx,
            first_idx - offsets[text_idx],
            last_idx - first_idx + width,
            hashes[minimizer_idx[first_idx]],
            anchor_counts,
        ]
    )
    return columns[:, last_idx + width <= offsets[text_idx + 1]]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text. Return sorted starts, ends and per-text list offsets."""
    if not len(starts):
        return starts, ends, np.zeros(num_texts + 1, np.int64)
    # Starts and ends can be sorted independently: there is a gap wherever the n-th end precedes the next start.
    starts = np.sort(text_idx << 32 | starts)
    ends = np.sort(text_idx << 32 | ends)
    is_gap = ends[:-1] < starts[1:]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    return (
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(starts >> 32, minlength=num_texts)),
    )
