"""Vectorized line operations on a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablegate.llm.arrays import Words, lengths_to_offsets, offsets_to_parent_indices


def first_occurrence_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first occurrence of each key."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


class Lines:
    """Documents split on line feeds. Document ``i`` has lines ``texts[offsets[i]:offsets[i + 1]]`` (at least one)."""

    def __init__(self, documents: pa.Array):
        split = pc.split_pattern(documents, "\n")
        self.texts = split.flatten()
        self.offsets = lengths_to_offsets(split.value_lengths().to_numpy())

    @cached_property
    def words(self) -> Words:
        """The words of each line."""
        return Words.of(self.texts)

    @property
    def document_words(self) -> Words:
        return Words(
            self.words.distinct, self.words.codes, self.words.offsets[self.offsets]
        )

    @property
    def is_repeat(self) -> np.ndarray:
        """Mask of the non-blank lines that duplicate an earlier line in the same document."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        return ~first_occurrence_mask(
            offsets_to_parent_indices(self.offsets) * len(codes) + codes
        ) & (self.words.counts > 0)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous line's value (lag) for each line, or 0 for a document's first line."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.offsets[:-1]] = 0
        return shifted

    def following(self, values: np.ndarray) -> np.ndarray:
        """Return the next line's value (lead) for each line, or 0 for a document's last line."""
        shifted = np.roll(values, -1, axis=0)
        shifted[self.offsets[1:] - 1] = 0
        return shifted
