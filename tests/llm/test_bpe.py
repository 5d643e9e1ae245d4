import base64
from functools import cache
from hashlib import sha256
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablegate.llm import bpe
from tablegate.llm.arrays import lengths_to_offsets
from tablegate.llm.jobs import bpe_round_trip
from tablegate.llm.vocabularies import MULTILINGUAL_RANKS, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, id_bytes, read_stored_rows
from tests.support import assert_same_rows, collect_sorted_rows


@cache
def library() -> tiktoken.Encoding:
    lines = Path(vocabulary_path(MULTILINGUAL_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500)
@given(st.text("al'rse 1\n.é ", max_size=40), st.integers(1, 9), st.integers(0, 6))
def test_merged_chunk_pretokens_match_single_scan(text, chunk_size, overlap):
    chunk_offsets = [
        start
        + lengths_to_offsets(
            bpe.scan_chunk(
                text[start : start + chunk_size + overlap],
                is_last=start + chunk_size >= len(text),
            )
        )
        for start in range(0, len(text), chunk_size)
    ]
    assert bpe.merge_chunk_pretokens(text, chunk_offsets) == regex.findall(
        bpe.SPLIT_PATTERN, text
    )


@settings(max_examples=500)
@given(st.text("aehlnrstéя語", min_size=1, max_size=60))
def test_merges_match_tiktoken(pretoken):
    ranks = bpe.load_ranks(vocabulary_path(MULTILINGUAL_RANKS))
    assert ranks.merge(pretoken.encode()) == library().encode_ordinary(pretoken)


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(32_768, 256), (50, 4)])
def test_chunked_encoding_of_edge_cases_matches_tiktoken_and_round_trips(
    odd_documents, chunk_chars, overlap_chars
):
    encoded_df = bpe.encode(
        odd_documents, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    expected = [
        (doc_id, id_bytes(library().encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_sorted_rows(encoded_df.select("*", bpe.decode(F.col("ids")))), expected
    )


def test_partial_utf8_character_decodes_to_raw_bytes(documents):
    lead_byte_ids = id_bytes([library().encode_single_token(b"\xf0")])
    decoded_df = documents((1, "")).select(
        bpe.decode(F.lit(lead_byte_ids)), bpe.decode(F.lit(None))
    )
    assert collect_sorted_rows(decoded_df) == [(b"\xf0", b"")]


def test_encode_handles_empty_input(documents):
    assert collect_sorted_rows(bpe.encode(documents())) == []


def test_round_trip_job_digests_match_tiktoken(spark, medium_shop):
    expected = []
    for doc_id, text in read_stored_rows(medium_shop, "documents", "doc_id", "text"):
        ids = library().encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(id_bytes(ids)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(collect_sorted_rows(bpe_round_trip(spark, medium_shop)), expected)
