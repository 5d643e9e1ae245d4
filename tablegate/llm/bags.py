"""Represent texts as multisets (bags) of hashed shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablegate.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)

SHINGLE_WORDS = 5
# The bag index and hash are packed into 64 bits, so a single sort orders all bags in a slice.
_HASH_BITS = np.uint64(50)
_MAX_BAGS = 1 << 14


def hash_shingles(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and per-text offsets. Texts shorter than ``width`` are padded to a single shingle."""
    lengths = np.diff(offsets)
    padded = np.insert(
        symbols.astype(np.uint64),
        np.repeat(offsets[1:], np.maximum(width - lengths, 0)),
        0,
    )
    lengths = np.maximum(lengths, width)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[step : step + len(hashes)]
    return mix64(
        hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - width + 1)]
    ), lengths_to_offsets(lengths - width + 1)


def hash_word_shingles(
    words: Words, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    return hash_shingles(
        hash_strings(words.distinct)[words.codes], words.offsets, width
    )


@dataclass(frozen=True)
class Bags:
    """A batch of multisets. Bag ``i`` has the distinct ``elements[offsets[i]:offsets[i + 1]]``, with counts in ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Bags":
        if len(offsets) - 1 > _MAX_BAGS:
            raise ValueError(f"more than {_MAX_BAGS} texts in one slice")
        keys = np.sort(
            _tag_with_bag_index(hashes >> (np.uint64(64) - _HASH_BITS), offsets)
        )
        runs = run_offsets(keys)
        elements = keys[runs[:-1]] & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))
        return cls(elements, np.diff(runs), np.searchsorted(runs, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return segment_sums(self.weights, self.offsets)

    def overlaps(self, other: "Bags") -> np.ndarray:
        """Return the multiset intersection size of each bag and the bag at the same index in ``other``."""
        keys = _tag_with_bag_index(self.elements, self.offsets)
        other_keys = _tag_with_bag_index(other.elements, other.offsets)
        idx = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
        return segment_sums(
            np.minimum(self.weights, other.weights[idx]) * (other_keys[idx] == keys),
            self.offsets,
        )

    def parities(self, num_words: int) -> np.ndarray:
        """Build a parity bitmap of ``num_words`` 64-bit words per bag, flipping one bit per element occurrence.

        Shared occurrences cancel out, so the Hamming distance is a lower bound on the symmetric difference size.
        """
        occurrences = concat_ranges(self.elements.astype(np.int64), self.weights)
        bit_idx = (
            np.repeat(offsets_to_parent_indices(self.offsets), self.weights)
            * 64
            * num_words
        )
        bit_idx += (mix64(occurrences) % np.uint64(64 * num_words)).astype(np.int64)
        bitmaps = np.zeros((len(self.offsets) - 1) * num_words, np.int64)
        np.bitwise_xor.at(bitmaps, bit_idx >> 6, 1 << (bit_idx & 63))
        return bitmaps.reshape(-1, num_words)


def _tag_with_bag_index(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return offsets_to_parent_indices(offsets).astype(np.uint64) << _HASH_BITS | elements


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the per-text offsets."""
    strings = texts.to_pylist()
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, strings)))
