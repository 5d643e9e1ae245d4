"""Flat NumPy views of Arrow batches, for vectorized processing of thousands of texts without per-word loops."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The odd integer nearest to 2^64 divided by the golden ratio. Its multiples are evenly distributed over 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers. Used in place of a seeded random generator."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + mix64(np.array([seed]))
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from each segment's raw bytes, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * elements.itemsize),
        pa.py_buffer(elements.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def matrix_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, to_python_list(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from texts that are already split into words, dropping empty strings."""
        flattened = word_lists.flatten()
        is_word = pc.binary_length(flattened).to_numpy() > 0
        encoded = flattened.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def totals(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum over each text's words, given one precomputed value per distinct word."""
        return segment_sums(np.asarray(word_values)[self.codes], self.offsets)

    def expand(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its dictionary entry's elements. Return the flattened elements and per-text offsets."""
        lengths = np.diff(offsets)[self.codes]
        return elements[
            concat_ranges(offsets[self.codes], lengths)
        ], lengths_to_offsets(segment_sums(lengths, self.offsets))
