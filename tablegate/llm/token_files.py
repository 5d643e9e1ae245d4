"""Read and write token ids as Arrow files that a trainer can memory-map.

A directory contains shards and a ``manifest`` table with one row per shard. Each shard is an Arrow IPC file: a stream
of record batches with a footer that indexes them. Each row is one fixed-length sequence:

- ``ids``: a fixed-size list of 16-bit ids, or of 32-bit ids for a larger vocabulary.
- ``mask``: a fixed-size list that is false for padding. Only a shard's last sequence can be padded.
- ``doc_ids`` and ``doc_starts``: the ids and offsets of the documents that start in the sequence.

Documents are sorted by ascending ``doc_id`` across shards. Batches are uncompressed and have a fixed row count, so any
sequence can be located from its index and read zero-copy.

Executors access the directory through ``pyarrow.fs``. Each task attempt writes to a unique file name, and readers use
only the files listed in the manifest, which Spark commits last. Failed or retried tasks cannot corrupt the dataset.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.arrays import binary_array, list_array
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
from tablegate.operators.ordering import add_running_totals
from tablegate.runtime.files import StoragePath
from tablegate.runtime.sizes import get_shuffle_partitions
from tablegate.runtime.workspace import materialize

BATCH_SEQUENCES = 512

_SHARD_SCHEMA = (
    "shard long, file string, n_documents long, n_sequences long, n_tokens long"
)


class _ShardWriter:
    """Write a stream of documents as fixed-length sequences, buffering fewer than two batches at a time."""

    def __init__(
        self, sink: pa.NativeFile, length: int, id_type: np.dtype, pad_id: int
    ):
        columns = {
            "ids": pa.list_(pa.from_numpy_dtype(id_type), length),
            "mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_starts": pa.list_(pa.int32()),
        }
        self._schema = pa.schema(columns)
        self._file = pa.ipc.new_file(sink, self._schema)
        self._length, self._pad_id = length, pad_id
        self._ids = np.zeros(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, np.int64)
        self.totals = {"n_documents": 0, "n_sequences": 0, "n_tokens": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._starts = np.append(self._starts, len(self._ids) + offsets[:-1])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))
        while len(self._ids) >= BATCH_SEQUENCES * self._length:
            self._write(BATCH_SEQUENCES * self._length)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()

    def _write(self, num_tokens: int) -> None:
        num_rows = -(-num_tokens // self._length)
        ids = np.pad(
            self._ids[:num_tokens],
            (0, num_rows * self._length - num_tokens),
            constant_values=self._pad_id,
        )
        doc_offsets = np.searchsorted(
            self._starts, np.arange(num_rows + 1) * self._length
        )
        num_docs = int(doc_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < num_tokens, self._length
            ),
            list_array(self._doc_ids[:num_docs], doc_offsets),
            list_array(
                (self._starts[:num_docs] % self._length).astype(np.int32), doc_offsets
            ),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids, self._starts = (
            self._ids[num_tokens:],
            self._doc_ids[num_docs:],
            self._starts[num_docs:] - num_tokens,
        )
        for name, count in {
            "n_documents": num_docs,
            "n_sequences": num_rows,
            "n_tokens": num_tokens,
        }.items():
            self.totals[name] += count


class Shard:
    """Random-access reader for a shard's sequences. Local files are memory-mapped; remote files are read per batch."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        self._source = (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        )
        self._file = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._file.get_batch(0))

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_idx = self._file.num_record_batches - 1
        return last_batch_idx * self._batch_rows + len(
            self._file.get_batch(last_batch_idx)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask as zero-copy views."""
        batch_idx, row_idx = divmod(index, self._batch_rows)
        if not 0 <= batch_idx < self._file.num_record_batches:
            raise IndexError(index)
        batch = self._file.get_batch(batch_idx)
        return (
            batch["ids"][row_idx].values.to_numpy(zero_copy_only=True),
            batch["mask"][row_idx].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (document ids, token ids, token offsets within the shard)."""
        doc_ids = pa.array([], pa.int64())
        starts = np.zeros(0, np.int64)
        ids = []
        end = 0
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            row_indices = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
            local_starts = (
                row_indices * batch["ids"].type.list_size
                + batch["doc_starts"].flatten().to_numpy()
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            starts = np.append(starts, end + local_starts)
            ids.append(
                batch["ids"].flatten().filter(batch["mask"].flatten()).to_numpy()
            )
            end += len(ids[-1])
            # Keep the last document buffered, since it may continue in the next batch.
            if len(starts) > 1:
                complete_ids, pending_ids = np.split(
                    np.concatenate(ids), [starts[-1] - starts[0]]
                )
                yield doc_ids[:-1], complete_ids, starts
                doc_ids = doc_ids[-1:]
                starts = starts[-1:]
                ids = [pending_ids]
        yield doc_ids, np.concatenate(ids), np.append(starts, end)


def write_token_files(
    docs: DataFrame,
    folder: str,
    length: int = 2048,
    end_id: int = 2,
    pad_id: int = 0,
    vocabulary: str = BYTE_BPE,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory with one shard per shuffle partition.

    ``folder`` is an absolute path or a URI. Null or empty text yields only ``end_id``. Null document ids sort first,
    rows with the same id are ordered by a hash of their text, and duplicate rows are written once per occurrence. Empty
    input produces an empty manifest and no shards.
    """
    spark = docs.sparkSession
    vocab_path = vocabulary_path(vocabulary)
    if StoragePath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    build_batch = make_batch_builder(_SHARD_SCHEMA)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        tokenizer = byte_level_vocabulary(vocab_path)
        shard_id = TaskContext.get().partitionId()
        id_type = np.dtype(
            np.uint16
            if max(tokenizer.size - 1, end_id, pad_id) < 1 << 16
            else np.uint32
        )
        filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.arrow"
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}") as sink:
            writer = _ShardWriter(sink, length, id_type, pad_id)
            for batch in chain([first_slice], slices):
                writer.add(batch["doc_id"], *tokenizer.encode(batch["text"], end_id))
            writer.close()
        yield build_batch(
            {
                key: [value]
                for key, value in {
                    "shard": shard_id,
                    "file": filename,
                    **writer.totals,
                }.items()
            }
        )

    # Use the input partition id as the last range key so that even duplicate rows can be split across shards.
    texts = select_keyed_texts(docs).select(
        "key.*", "text", F.spark_partition_id().alias("task")
    )
    partitioned_df = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", "content", "task"
    )
    shards = materialize(
        partitioned_df.sortWithinPartitions("doc_id", "content").mapInArrow(
            write_shard, _SHARD_SCHEMA
        )
    )
    manifest_df = add_running_totals(shards, [], ["shard"], ["n_tokens"])
    manifest_df.selectExpr(
        *shards.columns, "n_tokens_so_far - n_tokens AS start"
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its file name, counts and ``start``, the total tokens in all preceding shards."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset) and ``ids`` as 32-bit integers."""
    schema = "doc_id long, start long, ids binary"
    build_batch = make_batch_builder(schema)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with Shard(f"{folder}/{entry['file']}") as shard:
                for doc_ids, ids, offsets in shard.documents():
                    encoded = binary_array(ids.astype(ID_TYPE), offsets - offsets[0])
                    yield build_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["start"] + offsets[:-1],
                            "ids": encoded,
                        }
                    )

    return (
        read_manifest(spark, folder)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_shards, schema)
    )
