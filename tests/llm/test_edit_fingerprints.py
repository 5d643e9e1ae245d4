import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablegate.llm.buckets import _summarize_bags
from tablegate.llm.edit_buckets import compute_edit_buckets, sample_edit_grams
from tablegate.llm.edit_fingerprints import (
    NUM_SAMPLES,
    NUM_WALKS,
    generate_walk_multipliers,
    edit_distance,
    edit_fingerprint,
    embed,
    edit_distance_similarity,
    fingerprint_similarity,
    code_points_to_symbols,
)
from tablegate.llm.jobs import find_edited_copies
from tablegate.llm.near_duplicates import find_near_duplicate_clusters
from tests.llm.corpora import generate_text, read_stored_rows
from tests.support import collect_sorted_rows


def reference_walk(text: str, walk_index: int, num_steps: int) -> list[int]:
    symbols = code_points_to_symbols(np.array(list(map(ord, text)), np.uint32)).tolist()
    outputs, position = [], 0
    for multiplier in generate_walk_multipliers(0, num_steps, seed=0)[
        :, walk_index, 0
    ].tolist():
        outputs.append(symbols[position] % 255 + 1 if position < len(text) else 0)
        position += position < len(text) and symbols[position] * multiplier >> 15 & 1
    return outputs


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "#", "#" + text[position]])
            + text[position + 1 :]
        )
    return text


def test_embedding_matches_strided_reference_walk_over_full_text():
    texts = [
        "",
        "é",
        generate_text(3, seed=1),
        generate_text(40, seed=2),
        generate_text(700, seed=3),
        "🙂" * 90,
    ]
    for text, samples in zip(texts, embed(pa.array(texts))[1]):
        walks = np.array(
            [
                reference_walk(text, walk_index, NUM_SAMPLES << 8)
                for walk_index in range(NUM_WALKS)
            ]
        )
        strides = [
            1 << level
            for level in range(9)
            if not walks[:, (NUM_SAMPLES << level) - 1].any()
        ]
        assert any(
            (walks[:, stride - 1 :: stride][:, :NUM_SAMPLES] == samples).all()
            for stride in strides
        )


@settings(max_examples=1000)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 15))
def test_bounded_edit_distance_matches_full_levenshtein(left, right, max_distance):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(left, right, max_distance) == (
        row[-1] if row[-1] <= max_distance else None
    )


def test_similarity_decreases_with_more_edits(documents):
    text = generate_text(600, seed=1)
    other_text = generate_text(600, seed=2)
    variants = [
        text,
        add_typos(text, 2, random.Random(1)),
        text[:1800] + other_text[1800:],
        other_text,
        None,
    ]
    similarity_col = fingerprint_similarity(
        edit_fingerprint(F.lit(text)), edit_fingerprint(F.col("text"))
    )
    identical_score, typo_score, half_score, unrelated_score, null_score = (
        score
        for _, score in collect_sorted_rows(
            documents(*enumerate(variants)).select("doc_id", similarity_col)
        )
    )
    assert (
        identical_score == 1
        and typo_score > 0.85
        and 0.4 < half_score < 0.7
        and unrelated_score < 0.2
        and null_score == 0
    )


def test_fingerprints_of_different_lengths_can_be_compared(documents):
    text = generate_text(800, seed=1)
    similarity_col = fingerprint_similarity(
        edit_fingerprint(F.lit(text)), edit_fingerprint(F.col("text"))
    )
    ((prefix_score, null_score),) = collect_sorted_rows(
        documents((1, text[: len(text) // 4])).select(
            similarity_col,
            fingerprint_similarity(F.lit(None), edit_fingerprint(F.col("text"))),
        )
    )
    assert 0.2 < prefix_score < 0.3 and null_score is None


def test_equal_texts_have_equal_fingerprints_and_null_is_treated_as_empty(
    odd_documents,
):
    fingerprint_col = edit_fingerprint(F.col("text"))
    rows = odd_documents.select(
        F.ifnull("text", F.lit("")),
        fingerprint_col,
        fingerprint_similarity(fingerprint_col, fingerprint_col),
    ).collect()
    assert (
        len({text for text, *_ in rows})
        == len({row[:2] for row in rows})
        == len({row[1] for row in rows})
    )
    assert {row[2] for row in rows} == {1}


def test_clusters_lightly_edited_copies_but_not_heavily_edited_ones(documents):
    rng = random.Random(0)
    originals = [generate_text(rng.randint(100, 900), seed) for seed in range(60)]
    rows = [
        *enumerate(originals),
        *(
            (100 + doc_id, add_typos(text, 4, rng))
            for doc_id, text in enumerate(originals)
        ),
        *(
            (200 + doc_id, text[:-25] + "@" * 25)
            for doc_id, text in enumerate(originals)
        ),
    ]
    cluster_ids = dict(
        collect_sorted_rows(
            find_near_duplicate_clusters(documents(*rows), edit_distance_similarity()),
            "doc_id",
            "class_id",
        )
    )
    assert sum(cluster_ids[100 + doc_id] == doc_id for doc_id in range(60)) >= 58
    assert all(
        cluster_ids[doc_id] == doc_id for doc_id in (*range(60), *range(200, 260))
    )


def test_clusters_all_copies_within_edit_limit_and_none_beyond(documents):
    rng = random.Random(0)
    edit_fns = [
        lambda text: "@" * 16 + text,
        lambda text: "2025-03-14 " + text,
        lambda text: text[16:],
        lambda text: add_typos(text, 16, rng),
        lambda text: "@" * 17 + text,
    ]
    cases = [
        (num_chars, edit_fn)
        for num_chars in (320, 500, 1000, 2000) * 3
        for edit_fn in edit_fns
    ]
    rows, expected = [], {}
    for doc_id, (num_chars, edit_fn) in enumerate(cases):
        text = generate_text(600, doc_id)[:num_chars]
        rows += [(doc_id, text), (100 + doc_id, edit_fn(text))]
        expected |= {
            doc_id: doc_id,
            100 + doc_id: 100 + doc_id if edit_fn is edit_fns[-1] else doc_id,
        }
    assert (
        dict(
            collect_sorted_rows(
                find_near_duplicate_clusters(
                    documents(*rows), edit_distance_similarity()
                ),
                "doc_id",
                "class_id",
            )
        )
        == expected
    )


@settings(max_examples=1000)
@given(
    st.integers(0, 500),
    st.integers(0, 20),
    st.sampled_from([0.05, 0.3, 1]),
    st.integers(0, 10**6),
)
def test_texts_within_edit_limit_share_a_bucket(
    num_chars, max_edits, max_edit_ratio, seed
):
    def get_edit_limit(length: int) -> int:
        return min(max_edits, int(max_edit_ratio * length))

    rng = random.Random(seed)
    text = "".join(rng.choices(rng.choice(["a", "ab", "abcdefgh é🙂"]), k=num_chars))
    edited_text = add_typos(text, get_edit_limit(num_chars), rng)
    original_buckets, _, edited_buckets = compute_edit_buckets(
        pa.array([text, "", edited_text]), get_edit_limit, seed
    ).to_pylist()
    assert text == edited_text or set(original_buckets) & set(edited_buckets)


def test_handles_edge_case_rows_and_empty_input(documents, odd_documents):
    clusters_df = find_near_duplicate_clusters(
        odd_documents, edit_distance_similarity()
    ).where("class_size > 1 AND is_representative")
    assert collect_sorted_rows(clusters_df, "doc_id", "class_size") == [
        (-7, 2),
        (1, 3),
        (6, 2),
    ]
    assert (
        collect_sorted_rows(documents().select(edit_fingerprint(F.col("text")))) == []
    )


def test_job_assigns_exact_duplicates_to_same_cluster(spark, small_shop):
    cluster_ids = dict(
        collect_sorted_rows(find_edited_copies(spark, small_shop), "doc_id", "class_id")
    )
    rows = read_stored_rows(small_shop, "documents", "doc_id", "text")
    assert (
        len({(text, cluster_ids[doc_id]) for doc_id, text in rows})
        == len({text for _, text in rows})
        < len(rows)
    )


@settings(max_examples=1000)
@given(st.integers(0, 1500), st.integers(0, 20), st.integers(0, 10**6))
def test_unmatched_ngram_weight_is_bounded_by_edit_count(num_chars, max_edits, seed):
    rng = random.Random(seed)
    text = "".join(rng.choices(rng.choice(["a", "ab", "abcdefgh é🙂"]), k=num_chars))
    num_edits = rng.randint(0, min(max_edits, num_chars))
    edited_text = rng.choice(
        [add_typos(text, num_edits, rng), text[num_edits:], "@" * num_edits + text]
    )
    ngrams = sample_edit_grams(pa.array([text, "", edited_text]), max_edits)
    original_slice, _, edited_slice = map(
        slice, ngrams.offsets[:-1], ngrams.offsets[1:]
    )
    for left, right in ((original_slice, edited_slice), (edited_slice, original_slice)):
        assert (
            ngrams.weights[left][
                ~np.isin(ngrams.elements[left], ngrams.elements[right])
            ].sum()
            <= num_edits
        )


def test_texts_sharing_only_a_header_skip_pairwise_comparison(documents, table):
    texts = [
        f"{generate_text(30, 999)} {generate_text(600, seed)}"[:2000]
        for seed in range(40)
    ]
    candidates_df = table(
        "node long, text string",
        *enumerate([*texts, add_typos(texts[0], 16, random.Random(0))]),
    )
    assert collect_sorted_rows(
        _summarize_bags(candidates_df, edit_distance_similarity()), "node"
    ) == [(0,), (40,)]
