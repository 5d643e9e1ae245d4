import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tablegate.llm.jobs import export_token_files
from tablegate.llm.token_files import (
    BATCH_SEQUENCES,
    Shard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    id_bytes,
    generate_text,
    read_stored_rows,
    token_ids,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("length, end_id", [(8, 2), (2048, 70_000)])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_documents, tmp_path, length, end_id
):
    write_token_files(odd_documents, str(tmp_path), length, end_id)
    starts, doc_ids, encoded_docs = zip(
        *collect_sorted_rows(
            read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
        )
    )
    assert_same_rows(
        zip(doc_ids, encoded_docs),
        [
            (doc_id, id_bytes([*token_ids(text), end_id]))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert list(starts) == [
        0,
        *accumulate(len(encoded) // 4 for encoded in encoded_docs[:-1]),
    ]


def test_shard_supports_zero_copy_random_access(spark, documents, tmp_path):
    text = generate_text(5000, seed=1)
    write_token_files(documents((1, text)), tmp_path.as_uri(), length=7, pad_id=5)
    ids = [*token_ids(text), 2]
    padding = -len(ids) % 7
    ((file_name,),) = collect_sorted_rows(read_manifest(spark, str(tmp_path)), "file")
    with Shard(str(tmp_path / file_name)) as shard:
        allocated_before = pa.total_allocated_bytes()
        reversed_sequences = [shard[index] for index in reversed(range(len(shard)))]
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and len(shard) > 2 * BATCH_SEQUENCES
            and padding
        )
        tokens, masks = zip(*reversed_sequences[::-1])
        assert np.concatenate(tokens).tolist() == ids + [5] * padding
        assert (
            pa.concat_arrays(masks).to_pylist() == [True] * len(ids) + [False] * padding
        )
        with pytest.raises(IndexError):
            shard[len(shard)]


def test_orphaned_shard_is_ignored_and_committed_output_is_not_overwritten(
    spark, documents, tmp_path
):
    (tmp_path / "shard-000000-lost.arrow").write_bytes(b"ARROW1")
    write_token_files(documents((1, "")), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(documents((2, "")), str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, id_bytes([2]))
    ]


def test_empty_table_writes_empty_dataset(spark, documents, tmp_path):
    write_token_files(documents(), str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []


def test_job_reports_offsets_lengths_and_checksums_for_sample_corpus(
    spark, medium_shop
):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(medium_shop, "documents", "doc_id", "text")
    ):
        ids = [*token_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(id_bytes(ids))))
        start += len(ids)
    assert collect_sorted_rows(export_token_files(spark, medium_shop)) == expected
