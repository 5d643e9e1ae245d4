import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm.vocabularies import (
    BYTE_BPE,
    WordEncodingCache,
    byte_level_vocabulary,
    serialize_ids,
    vocabulary_path,
)
from tests.llm.corpora import token_ids


@settings(max_examples=500)
@given(
    st.lists(
        st.text("ab's  \n\t.1é  　\x1c\x85語…") | st.text(), min_size=1, max_size=5
    )
)
def test_encoding_word_by_word_equals_encoding_whole_texts(texts):
    ids, offsets = byte_level_vocabulary(vocabulary_path(BYTE_BPE)).encode(
        pa.array(["skipped", *texts])[1:], end_id=7
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*token_ids(text), 7] for text in texts
    ]


def test_rejects_vocabulary_that_normalizes_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        byte_level_vocabulary(vocabulary_path("word_bpe_49k.json"))


def test_full_cache_keeps_earliest_entries_and_still_encodes_all_words():
    cache_misses = []

    def encode(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return serialize_ids([[len(word)] for word in words.to_pylist()])

    cache = WordEncodingCache(encode, max_bytes=50)
    for words in (["a", "bb"], ["c" * 50, "a"], ["bb", "c" * 50], []):
        assert cache.ids(pa.array(words, pa.string()))[0].tolist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "c" * 50, "c" * 50]
