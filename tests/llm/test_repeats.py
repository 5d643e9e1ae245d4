import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm.arrays import to_byte_buffer
from tablegate.llm.jobs import measure_repeats
from tablegate.llm.repeats import remove_repeats, with_repeats
from tablegate.llm.suffix_buckets import bucket_pointers, partition_by_minimizer
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_stored_rows
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_repeated_spans(rows, width: int) -> list[tuple]:
    """Return each row's document ID, repeated spans and the bytes outside those spans."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        raw[offset : offset + width]
        for raw in encoded_texts
        for offset in range(len(raw) - width + 1)
    )
    results = []
    for (doc_id, _), raw in zip(rows, encoded_texts):
        repeat_mask = np.zeros(len(raw), bool)
        for offset in range(len(raw) - width + 1):
            if window_counts[raw[offset : offset + width]] > 1:
                repeat_mask[offset : offset + width] = True
        runs = (
            list(run)
            for is_repeated, run in groupby(range(len(raw)), repeat_mask.__getitem__)
            if is_repeated
        )
        results.append(
            (
                doc_id,
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(raw, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(documents, rows, width: int, **options) -> None:
    actual = collect_sorted_rows(
        with_repeats(documents(*rows), width, **options),
        "doc_id",
        "repeats.spans",
        "repeats.kept",
    )
    assert_same_rows(actual, brute_force_repeated_spans(rows, width))


@settings(max_examples=400)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"a" * 30, b"\xff" * 9]), max_size=40
    ),
    st.integers(1, 100),
)
def test_bucket_pointers_order_suffixes_by_prefix(parts, depth):
    raw = b"".join(parts)
    pointers = bucket_pointers(np.frombuffer(raw, np.uint8), depth)
    ranked = sorted(
        (raw[offset : offset + depth], pointers[offset])
        for offset in range(len(raw) - depth + 1)
    )
    for (prefix, pointer), (next_prefix, next_pointer) in zip(ranked, ranked[1:]):
        assert (
            pointer == next_pointer if prefix == next_prefix else pointer < next_pointer
        )


def test_each_window_is_assigned_once_and_equal_windows_share_a_bucket():
    texts = [
        generate_text(15_000, seed=1),
        "",
        "short",
        generate_text(15_000, seed=1)[999:],
        "ab" * 5000,
    ]
    segments = partition_by_minimizer(
        *to_byte_buffer(pa.array(texts)), width=40, gram=14
    )
    assignments = [
        (text_index, offset, bucket)
        for text_index, start, length, bucket in zip(
            *(segments[name] for name in ("text", "start", "length", "bucket"))
        )
        for offset in range(start, start + length - 39)
    ]
    assert [assignment[:2] for assignment in assignments] == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 39)
    ]
    window_buckets = {
        (texts[text_index][offset : offset + 40], bucket)
        for text_index, offset, bucket in assignments
    }
    assert len(window_buckets) == len(dict(window_buckets))
    assert np.count_nonzero(segments["text"] == 4) < 20


def test_handles_minimum_length_overlaps_and_document_boundaries(documents):
    rows = [
        (1, "<0123456789>"),
        (2, "[0123456789]"),
        (3, "(abcdefghi) {abcdefghi}"),
        (4, "zzzzzzzzzzz"),
        (5, "yyyyyyyyyy"),
        (6, "ABCDE"),
        (7, "FGHIJ"),
        (8, "ABCDEFGHIJ"),
    ]
    actual = collect_sorted_rows(
        with_repeats(documents(*rows), 10).selectExpr("doc_id", "repeats.kept::string")
    )
    assert actual == [(1, "<>"), (2, "[]"), rows[2], (4, ""), *rows[4:]]


def test_edge_case_rows_match_brute_force(documents):
    assert_matches_brute_force(documents, EDGE_CASE_ROWS, 400)


@pytest.mark.parametrize("max_variants", [2, 256])
def test_passage_in_many_contexts_matches_brute_force_regardless_of_rebucketing(
    documents, max_variants
):
    rng = random.Random(0)
    passage = generate_text(60, seed=1)
    excerpts = [
        passage[rng.randrange(150) : rng.randrange(200, 380)] for _ in range(120)
    ]
    rows = [
        (
            doc_id,
            generate_text(20, seed=doc_id)
            + excerpt
            + generate_text(20, seed=doc_id + 1000),
        )
        for doc_id, excerpt in enumerate(excerpts, 10)
    ]
    assert_matches_brute_force(documents, rows, 100, max_variants=max_variants)


def test_removal_respects_utf8_boundaries_and_preserves_columns(documents):
    passage = generate_text(20, seed=1)
    docs_df = documents(
        *enumerate(
            [f"aé{passage}éb", f"c©{passage}èd", f" {passage}\n", None, "", "own"], 1
        )
    )
    deduplicated_df = remove_repeats(docs_df, 50)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "ab"),
        (2, "cd"),
        (4, None),
        (5, ""),
        (6, "own"),
    ]


def test_empty_table_has_no_repeats(documents):
    assert collect_sorted_rows(with_repeats(documents())) == []


def test_job_matches_brute_force_on_sample_corpus(spark, small_shop, as_if_large):
    rows = read_stored_rows(small_shop, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, brute_force_repeated_spans(rows, 400)
        )
    ]
    assert_same_rows(collect_sorted_rows(measure_repeats(spark, small_shop)), expected)
