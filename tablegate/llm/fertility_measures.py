"""Text metrics for the quality rules: basic counts and the fertility of public tokenizers.

Words are delimited by ASCII whitespace. Each word is tokenized as if preceded by a space, so whitespace layout does
not affect fertility.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tablegate.llm.arrays import (
    Words,
    factorize_keys,
    offsets_to_parent_indices,
    run_offsets,
    struct_array,
    segment_sums,
)
from tablegate.llm.bags import hash_word_shingles
from tablegate.llm.execution import apply_text_udf
from tablegate.llm.lines import Lines
from tablegate.llm.vocabularies import (
    BYTE_BPE,
    PIECE_BPE,
    ByteLevelVocabulary,
    PieceVocabulary,
    byte_level_vocabulary,
    piece_vocabulary,
    vocabulary_path,
)

COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_METRICS = (
    "chars_per_token",
    "chars_per_piece",
    "fallback_share",
    "token_entropy",
    "relative_entropy",
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
PLAIN_WORD_PATTERN = r"^[\pP\p{Cf}]*\pL[\pL\pM\pP\p{Cf}]*$"
# Unicode script names. A text is assigned to the script in which most of its words begin.
SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Arabic",
        "Hebrew",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Thai",
    ),
    *("Hangul", "Hiragana", "Katakana", "Han"),
)
OTHER_SCRIPT = "Other"
# The entropy of prose grows with token count and roughly plateaus at this many tokens.
_ENTROPY_SATURATION_TOKENS = 256


def _compute_count_metrics(lines: Lines, words: Words) -> dict[str, np.ndarray]:
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.distinct)),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
        ),
        "n_dup_lines": segment_sums(lines.is_repeat, lines.offsets),
        "n_repeat_words": segment_sums(_repeated_trigram_mask(words), words.offsets),
    }


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    codes = words.codes
    text_indices = words.owners
    n_distinct = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigrams = factorize_keys(codes[starts] * n_distinct + codes[starts + 1])
    trigrams = factorize_keys(
        (bigrams * n_distinct + codes[starts + 2]) * len(words.counts)
        + text_indices[starts]
    )
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(codes), bool)
    mask[
        np.concatenate([repeated_starts, repeated_starts + 1, repeated_starts + 2])
    ] = True
    return mask


def _compute_token_entropy(
    ids: np.ndarray, offsets: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Compute the Shannon entropy of each text's token distribution, in bits."""
    keys = np.sort(offsets_to_parent_indices(offsets) * vocabulary_size + ids)
    runs = run_offsets(keys)
    probs = np.diff(runs) / np.diff(offsets)[keys[runs[:-1]] // vocabulary_size]
    return segment_sums(probs * np.log2(1 / probs), np.searchsorted(runs, offsets))


def _compute_fertility_metrics(
    words: Words, byte_vocab: ByteLevelVocabulary, piece_vocab: PieceVocabulary
) -> dict[str, np.ndarray]:
    n_chars = words.totals(pc.utf8_length(words.distinct))
    n_tokens = words.totals(
        np.diff(
            byte_vocab.memory.ids(pc.utf8_replace_slice(words.distinct, 0, 0, " "))[1]
        )
    )
    ids, offsets = words.expand(*piece_vocab.memory.ids(words.distinct))
    n_pieces = np.diff(offsets)
    entropy = _compute_token_entropy(ids, offsets, piece_vocab.size)
    return {
        "chars_per_token": n_chars / np.maximum(n_tokens, 1),
        "chars_per_piece": n_chars / np.maximum(n_pieces, 1),
        "fallback_share": segment_sums(piece_vocab.is_fallback[ids], offsets)
        / np.maximum(n_pieces, 1),
        "token_entropy": entropy,
        "relative_entropy": entropy
        / np.log2(np.clip(n_pieces, 2, _ENTROPY_SATURATION_TOKENS)),
    }


def _detect_scripts(words: Words) -> pa.Array:
    first_chars = pc.utf8_slice_codeunits(words.distinct, 0, 1).dictionary_encode()
    script_ids = np.zeros(len(first_chars.dictionary), np.int64)
    for script_id, script in enumerate(SCRIPTS, 1):
        script_ids[
            np.asarray(
                pc.match_substring_regex(first_chars.dictionary, rf"\p{{{script}}}")
            )
        ] = script_id
    names = [OTHER_SCRIPT, *SCRIPTS]
    flat_indices = (
        words.owners * len(names)
        + script_ids[first_chars.indices.to_numpy()][words.codes]
    )
    script_counts = np.bincount(
        flat_indices, minlength=len(words.counts) * len(names)
    ).reshape(-1, len(names))
    # Ignore words with no listed script, so that numbers and symbols cannot outweigh the surrounding letters.
    script_counts[:, 0] = 0
    return pa.array(names).take(script_counts.argmax(axis=1))


def compute_text_metrics(
    byte_vocab: str = BYTE_BPE, piece_vocab: str = PIECE_BPE
) -> Column:
    """Return a struct column of metrics over the full text. Counts and ratios are 0 if it is null or has no words.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (matches of ``SYMBOL_PATTERN``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    - ``chars_per_token`` for the byte-level vocabulary and ``chars_per_piece`` for the SentencePiece model.
    - ``fallback_share``: fraction of pieces that are byte fallbacks for out-of-vocabulary characters.
    - ``token_entropy`` of the pieces in bits, and ``relative_entropy``, which is normalized for text length.
    - ``plain_share``: fraction of words with at least one letter and otherwise only marks, joiners and punctuation.
    - ``script``: one of ``SCRIPTS`` (ties resolve to the first listed) or ``Other``.
    - ``family``: the minimum word shingle hash, shared by exact duplicates and most near duplicates.
    """
    byte_vocab_path = vocabulary_path(byte_vocab)
    piece_vocab_path = vocabulary_path(piece_vocab)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        words = lines.document_words
        fertility = _compute_fertility_metrics(
            words,
            byte_level_vocabulary(byte_vocab_path),
            piece_vocabulary(piece_vocab_path),
        )
        shingles, offsets = hash_word_shingles(words)
        min_hash = np.minimum.reduceat(shingles, offsets[:-1]).view(np.int64)
        plain_share = words.totals(
            pc.match_substring_regex(words.distinct, PLAIN_WORD_PATTERN)
        ) / np.maximum(words.counts, 1)
        counts = _compute_count_metrics(lines, words)
        return struct_array(
            **counts,
            **fertility,
            plain_share=plain_share,
            script=_detect_scripts(words),
            family=min_hash,
        )

    fields = [
        *(f"{name}: long" for name in COUNT_METRICS),
        *(f"{name}: double" for name in FERTILITY_METRICS),
    ]
    return apply_text_udf(
        compute_batch_metrics,
        f"struct<{', '.join(fields)}, plain_share: double, script: string, family: long>",
    )
