"""Byte-level BPE using a ranks file, with long documents pre-tokenized in overlapping chunks.

Regex pre-tokenization is sequential: each pre-token starts where the previous one ends. However, once two scans
share a boundary, they agree from that point on. Long texts are therefore split into overlapping chunks, scanned in
parallel tasks, and joined at the first boundary that adjacent chunks share. BPE merges are then applied to each
pre-token independently. The token IDs match those from a single pass over the full text, as in ``tiktoken``.
"""

import base64
import heapq
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm.arrays import (
    Words,
    to_python_list,
    binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tablegate.llm.execution import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    map_slices,
    apply_text_udf,
)
from tablegate.llm.vocabularies import (
    ID_TYPE,
    MULTILINGUAL_RANKS,
    WordEncodingCache,
    serialize_ids,
    vocabulary_path,
)
from tablegate.runtime.sizes import get_shuffle_partitions

# Pre-tokenization pattern for the public ranks files. It matches every character and uses no lookbehind.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLITTER = regex.compile(SPLIT_PATTERN)
# A chunk boundary can change the last two pre-tokens: a truncated "'ll" is scanned as "'" and "l".
_UNSTABLE_TAIL_PRETOKENS = 2


class BpeRanks:
    """BPE tokenizer loaded from a ranks file with one base64 token and rank per line. A token's ID is its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as ranks_file:
            self._rank_of = {
                base64.b64decode(line[0]): int(line[1])
                for line in map(bytes.split, ranks_file)
                if line
            }
        tokens = [b""] * (max(self._rank_of.values()) + 1)
        for token, rank in self._rank_of.items():
            tokens[rank] = token
        self._token_bytes, self._token_offsets = to_byte_buffer(pa.array(tokens))
        self._memory = WordEncodingCache(
            lambda pretokens: serialize_ids(
                [
                    self.merge(pretoken.encode())
                    for pretoken in to_python_list(pretokens)
                ]
            )
        )

    def merge(self, pretoken: bytes) -> list[int]:
        """Merge adjacent pairs by lowest rank, leftmost first, until no pair forms a token. Runs in O(n log n)."""
        get_rank, size = self._rank_of.get, len(pretoken)
        if (token_id := get_rank(pretoken)) is not None:
            return [token_id]
        # Symbols form a doubly linked list over byte positions. ``next_pos`` is None for a symbol removed by a merge.
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pretoken[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if middle is None or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
            if (
                start
                and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, next_pos[end]))
        return [
            get_rank(pretoken[start : next_pos[start]])
            for start in range(size)
            if next_pos[start]
        ]

    def encode(self, pretokenized_texts: Sequence[list[str]]) -> pa.Array:
        """Encode pre-tokenized texts as token IDs."""
        words = Words.from_lists(pa.array(pretokenized_texts, pa.list_(pa.string())))
        return binary_array(*words.expand(*self._memory.ids(words.distinct)))

    def decode(self, encoded: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(encoded)
        ids = data.view(ID_TYPE)
        lengths = np.diff(self._token_offsets)[ids]
        raw_bytes = self._token_bytes[concat_ranges(self._token_offsets[ids], lengths)]
        return binary_array(
            raw_bytes,
            lengths_to_offsets(segment_sums(lengths, offsets // ID_TYPE.itemsize)),
        )


@cache
def load_ranks(path: str) -> BpeRanks:
    return BpeRanks(path)


def scan_chunk(chunk: str, is_last: bool) -> list[int]:
    """Return the chunk's pre-token lengths, excluding trailing pre-tokens that subsequent text could change."""
    lengths = list(map(len, _SPLITTER.findall(chunk)))
    return lengths if is_last else lengths[:-_UNSTABLE_TAIL_PRETOKENS]


def merge_chunk_pretokens(
    text: str, boundaries_by_chunk: Iterable[np.ndarray]
) -> list[str]:
    """Reconstruct the text's pre-tokens from the boundaries found in each chunk.

    A chunk's boundaries are reused from the last confirmed boundary onward if they include it. Otherwise, such as
    after a pre-token longer than the overlap, the text is scanned sequentially until the boundaries align.
    """
    confirmed = [0]
    for chunk_boundaries in boundaries_by_chunk:
        while confirmed[-1] < chunk_boundaries[-1]:
            idx = np.searchsorted(chunk_boundaries, confirmed[-1])
            if chunk_boundaries[idx] == confirmed[-1]:
                confirmed += chunk_boundaries[idx + 1 :].tolist()
            else:
                confirmed.append(_SPLITTER.match(text, confirmed[-1]).end())
    return [text[start:end] for start, end in zip(confirmed, confirmed[1:])]


def encode(
    docs: DataFrame,
    ranks: str = MULTILINGUAL_RANKS,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` (little-endian uint32) for each row, without special tokens.

    Null or empty text produces no IDs, and duplicate rows are preserved. Results do not depend on the chunk or
    overlap size. Only texts longer than one chunk are shuffled.
    """
    path = vocabulary_path(ranks)
    texts_df = select_keyed_texts(docs)
    is_long = F.length("text") > chunk_chars

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        return load_ranks(path).encode(
            [_SPLITTER.findall(text) for text in to_python_list(texts)]
        )

    def encode_chunked_texts(batch: pa.RecordBatch) -> dict:
        pretokenized_texts = []
        for chunks in batch["chunks"]:
            text = "".join(chunk["own"].as_py() for chunk in chunks)
            boundaries = (
                chunk["start"].as_py()
                + lengths_to_offsets(chunk["lengths"].values.to_numpy())
                for chunk in chunks
            )
            pretokenized_texts.append(merge_chunk_pretokens(text, boundaries))
        return {
            "doc_id": batch["doc_id"],
            "copies": batch["copies"],
            "ids": load_ranks(path).encode(pretokenized_texts),
        }

    short_df = texts_df.where(~is_long).select(
        "key.doc_id", apply_text_udf(encode_short_texts, "binary").alias("ids")
    )
    pretokenized_df = _pretokenize_chunks(
        texts_df.where(is_long), chunk_chars, overlap_chars
    )
    grouped_df = pretokenized_df.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "own", "lengths"))).alias(
            "chunks"
        ),
        F.count_if(F.col("start") == 0).alias("copies"),
    )
    grouped_df = grouped_df.selectExpr(
        "key.doc_id", "copies", "chunks", f"size(chunks) * {chunk_chars}L AS size"
    )
    long_df = map_slices(
        grouped_df,
        encode_chunked_texts,
        "doc_id long, copies long, ids binary",
        sized_by="size",
    )
    return short_df.union(
        long_df.select("*", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "doc_id", "ids"
        )
    )


def _pretokenize_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per chunk with its ``start`` offset, non-overlapping text (``own``) and pre-token ``lengths``."""

    def split_into_chunks(batch: pa.RecordBatch) -> dict:
        texts = to_python_list(batch["text"])
        starts_by_text = [range(0, len(text), chunk_chars) for text in texts]
        window_chars = chunk_chars + overlap_chars
        return {
            "key": batch["key"].take(
                np.repeat(np.arange(len(batch)), list(map(len, starts_by_text)))
            ),
            "start": list(chain.from_iterable(starts_by_text)),
            "is_last": [
                start == starts[-1] for starts in starts_by_text for start in starts
            ],
            "text": [
                text[start : start + window_chars]
                for text, starts in zip(texts, starts_by_text)
                for start in starts
            ],
        }

    def pretokenize_batch(batch: pa.RecordBatch) -> dict:
        chunks = to_python_list(batch["text"])
        return {
            "key": batch["key"],
            "start": batch["start"],
            "own": [chunk[:chunk_chars] for chunk in chunks],
            "lengths": list(map(scan_chunk, chunks, batch["is_last"].to_pylist())),
        }

    chunks_df = map_slices(
        texts_df,
        split_into_chunks,
        f"key {ROW_KEY_TYPE}, start int, is_last boolean, text string",
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession)
    )
    return map_slices(
        repartitioned_df,
        pretokenize_batch,
        f"key {ROW_KEY_TYPE}, start int, own string, lengths array<int>",
    )


def decode(ids: Column, ranks: str = MULTILINGUAL_RANKS) -> Column:
    """Decode token IDs to raw bytes (empty for null input). A partial token sequence may not be valid UTF-8."""
    path = vocabulary_path(ranks)
    return apply_text_udf(
        lambda encoded: load_ranks(path).decode(encoded),
        "binary",
        F.coalesce(ids, F.lit(b"")),
    )
