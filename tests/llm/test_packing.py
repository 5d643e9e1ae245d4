import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm.jobs import packing_layout
from tablegate.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    assemble_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    id_bytes,
    generate_text,
    read_stored_rows,
    token_ids,
)
from tests.support import assert_same_rows, collect_sorted_rows


def validate_sequence_lengths(chunks_df, capacity: int) -> list[int]:
    """Assert that every sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def expected_chunks(rows, capacity: int) -> list[tuple]:
    encoded = [(doc_id, [*token_ids(text), 1]) for doc_id, text in rows]
    return [
        (doc_id, start, len(ids), id_bytes(ids[start : start + capacity]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


def test_every_token_of_edge_case_rows_is_in_exactly_one_chunk(odd_documents):
    chunks_df = pack_documents(odd_documents, capacity=128, group_pieces=100)
    assert_same_rows(
        collect_sorted_rows(chunks_df, "doc_id", "start", "doc_tokens", "ids"),
        expected_chunks(EDGE_CASE_ROWS, 128),
    )
    validate_sequence_lengths(chunks_df, 128)


def test_job_packs_sample_corpus_with_little_padding(spark, medium_shop):
    layout_df = packing_layout(spark, medium_shop)
    expected = expected_chunks(
        read_stored_rows(medium_shop, "documents", "doc_id", "text"), 2048
    )
    actual = collect_sorted_rows(
        layout_df, "doc_id", "start", "doc_tokens", "ids_crc32"
    )
    assert_same_rows(actual, [(*chunk[:3], zlib.crc32(chunk[3])) for chunk in expected])
    assert np.mean(validate_sequence_lengths(layout_df, 2048)) > 0.99 * 2048


def test_layout_depends_on_seed_but_not_on_partitioning(documents):
    docs_df = documents(
        *((doc_id, generate_text(doc_id % 40, doc_id)) for doc_id in range(200))
    )
    layout = collect_sorted_rows(pack_documents(docs_df, 64, group_pieces=50))
    assert layout == collect_sorted_rows(
        pack_documents(docs_df.repartition(5), 64, group_pieces=50)
    )
    assert layout != collect_sorted_rows(
        pack_documents(docs_df, 64, group_pieces=50, seed=1)
    )


def test_duplicate_rows_do_not_skew_group_sizes(documents):
    chunks_df = pack_documents(documents(*[(None, None)] * 1000), 64, group_pieces=100)
    group_sizes = [
        count
        for _, count in collect_sorted_rows(
            chunks_df.selectExpr("sequence_id >> 32 AS group").groupBy("group").count()
        )
    ]
    assert sum(group_sizes) == 1000 and max(group_sizes) < 200


def test_sequences_contain_ordered_chunks_followed_by_padding(documents):
    chunks_df = pack_documents(documents((1, "one"), (2, "one two three")), capacity=8)
    ids = [*token_ids("one two three"), 1, *token_ids("one"), 1, 9, 9]
    assert collect_sorted_rows(assemble_sequences(chunks_df, capacity=8, pad_id=9)) == [
        (0, id_bytes(ids), [4, 2])
    ]


def test_empty_table_has_no_chunks(documents):
    assert collect_sorted_rows(pack_documents(documents())) == []
