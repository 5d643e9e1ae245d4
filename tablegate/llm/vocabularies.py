"""Public tokenizer vocabularies, loaded once per Python worker.

A vocabulary is identified by a path that exists on every executor. A bare file name is resolved against the
``TOKENIZER_DIR`` environment variable. Most words in a corpus are repeats, so each distinct word in a batch is
encoded only once, and the token ids of frequent words are cached across batches.
"""

import os
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tablegate.llm.arrays import (
    Words,
    to_python_list,
    binary_array,
    to_byte_buffer,
    lengths_to_offsets,
)

# Token ids are passed between operators as little-endian unsigned 32-bit integers in a binary column.
ID_TYPE = np.dtype("<u4")

BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"

# In UTF-8, every whitespace character starts with one of these bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_RUN = 64


def vocabulary_path(name: str) -> str:
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


class WordEncodingCache:
    """Caches the token ids of distinct words, passing only cache misses to ``encode``.

    Frequent words tend to appear early, so the cache keeps the first words it sees. It is cleared periodically in
    case the input has switched to another language.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 12 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids, self._encoded_bytes = (
            pa.array([], pa.string()),
            pa.array([], pa.binary()),
            0,
        )

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and each word's offset into them."""
        words = words.cast(pa.string())
        # It is faster to build the hash table on the small input slice and probe it with the larger cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = self._encode(misses)
        all_ids = pa.concat_arrays([self._ids, new_ids])

        self._encoded_bytes += misses.nbytes + new_ids.nbytes
        if self._encoded_bytes <= self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), all_ids
        elif self._encoded_bytes > 20 * self._max_bytes:
            self._forget()
        data, offsets = to_byte_buffer(all_ids.take(cache_indices))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def serialize_ids(id_lists: list[list[int]]) -> pa.Array:
    """Serialize each list of token ids as ``ID_TYPE`` bytes."""
    offsets = lengths_to_offsets(list(map(len, id_lists)))
    return binary_array(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets
    )


def _pretoken_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space that precedes a visible character. Splitting a text there does not change its tokens."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    mask[space_indices[~_MAY_START_SPACE[data[space_indices + 1]]]] = True
    return mask


class ByteLevelVocabulary:
    """A byte-level BPE vocabulary from a ``tokenizers`` file. Special tokens in the input are encoded as plain text."""

    def __init__(self, path: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_plain
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer is not None
        ):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self.size = self._tokenizer.get_vocab_size()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.size)
            ]
        )
        self.memory = WordEncodingCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated runs, since the per-call overhead exceeds the cost of encoding one word."""
        data, offsets = to_byte_buffer(words)
        is_run_start = ~_pretoken_start_mask(data)[offsets]
        is_run_start[::_WORDS_PER_RUN] = True
        runs = to_python_list(
            binary_array(data, offsets[is_run_start]).view(pa.string())
        )
        encodings = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them.

        The ids match the library's encoding of each whole text. If given, ``end_id`` is appended to every text.
        """
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = _pretoken_start_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        words = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )
        ids, offsets = words.expand(*self.memory.ids(words.distinct))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class PieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.is_fallback = np.array(
            [
                model.is_byte(token_id) or model.is_unknown(token_id)
                for token_id in range(self.size)
            ]
        )
        self.memory = WordEncodingCache(
            lambda words: serialize_ids(
                model.encode(to_python_list(words), num_threads=1)
            )
        )


@cache
def byte_level_vocabulary(path: str) -> ByteLevelVocabulary:
    return ByteLevelVocabulary(path)


@cache
def piece_vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)
