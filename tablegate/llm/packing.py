"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity. The resulting chunks are hashed into groups of bounded
size, and each group is packed independently. Each group is a representative sample of the corpus's length distribution,
so packing is almost as efficient as packing the whole corpus at once, while scaling to any number of tasks.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.arrays import binary_array, concat_ranges
from tablegate.llm.execution import (
    make_batch_builder,
    select_keyed_texts,
    slice_batches,
)
from tablegate.llm.vocabularies import (
    BYTE_BPE,
    ID_TYPE,
    byte_level_vocabulary,
    vocabulary_path,
)
from tablegate.runtime.sizes import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class BinTree:
    """Tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)
        self._capacity = capacity

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the item's offset within the bin."""
        remaining, node = self._room, 1
        if remaining[node] < length:
            raise ValueError(f"no bin has room for {length}")
        while node < self._first_leaf:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within the bin. Items of equal length are placed in input order."""
    tree = BinTree(len(lengths), capacity)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        bins[item], offsets[item] = tree.place(int(lengths[item]))
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    vocabulary: str = BYTE_BPE,
    group_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents, split them into chunks and assign each chunk to a training sequence.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.
    ``start`` is the chunk's token offset in its document, and ``offset`` is its token offset in the sequence.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only ``end_id``. Every
    token belongs to exactly one chunk, and duplicate rows are packed once per occurrence. Sequence ids are unique but
    not consecutive. Groups average at most ``group_pieces`` chunks. Group assignment and the order of equal-length
    chunks are hash-based, so they are deterministic across retries.
    """
    texts = select_keyed_texts(docs)
    # Every token is at least one byte, so this gives an upper bound on the chunk count without tokenising.
    max_chunks = (
        texts.agg(F.sum(F.expr(f"octet_length(text) div {capacity} + 1"))).first()[0]
        or 1
    )
    num_groups = ceil(max_chunks / group_pieces)
    group_id = F.pmod(F.hash("identity", "copy", "start", F.lit(seed)), num_groups)
    schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    build_batch = make_batch_builder(schema)

    def pack_group(chunks: pa.Table) -> pa.Table:
        sorted_chunks = chunks.sort_by(
            [(name, "ascending") for name in ("identity", "copy", "start")]
        )
        columns = {
            name: sorted_chunks[name].combine_chunks()
            for name in sorted_chunks.column_names
        }
        bins, offsets = first_fit_decreasing(columns["length"].to_numpy(), capacity)
        sequence_ids = columns["group"][0].as_py() << 32 | bins
        return pa.table(
            build_batch(columns | {"sequence_id": sequence_ids, "offset": offsets})
        )

    chunks = _tokenize_and_split(
        texts, capacity, end_id, vocabulary_path(vocabulary)
    ).withColumn("group", group_id)
    # Groups are similar in size, so round-robin assignment balances tasks better than hash partitioning.
    partitioned_df = chunks.repartitionById(
        min(num_groups, get_shuffle_partitions(docs.sparkSession)), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(pack_group, schema)


def _tokenize_and_split(
    texts: DataFrame, capacity: int, end_id: int, vocab_path: str
) -> DataFrame:
    """Tokenise texts and split them into chunks of at most ``capacity`` tokens.

    ``copy`` numbers duplicate rows within a partition. It acts as a salt so they do not all hash to the same group.
    """
    schema = f"{_PIECE_SCHEMA}, identity long, copy long"
    build_batch = make_batch_builder(schema)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_hash, salt = None, 0
        for batch in slice_batches(batches):
            salts = []
            for row_hash in batch["identity"].to_pylist():
                prev_hash, salt = row_hash, salt + 1 if row_hash == prev_hash else 0
                salts.append(salt)
            ids, offsets = byte_level_vocabulary(vocab_path).encode(
                batch["text"], end_id
            )
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            bounds = np.append(offsets[doc_idx] + starts, len(ids))
            key_cols = {
                name: batch[name].take(doc_idx) for name in ("doc_id", "identity")
            }
            size_cols = {
                "start": starts,
                "length": np.diff(bounds),
                "doc_tokens": token_counts[doc_idx],
            }
            yield build_batch(
                key_cols
                | size_cols
                | {"ids": binary_array(ids, bounds), "copy": np.array(salts)[doc_idx]}
            )

    hashed_df = texts.select("key.doc_id", F.xxhash64("key").alias("identity"), "text")
    return hashed_df.sortWithinPartitions("identity").mapInArrow(
        tokenize_partition, schema
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence: padded ``ids`` and ordered chunk ``lengths``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    grouped_df = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return grouped_df.select(
        "sequence_id", padded_ids.alias("ids"), F.col("parts.length").alias("lengths")
    )
