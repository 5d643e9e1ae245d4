import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablegate.llm.arrays import mix64, lengths_to_offsets
from tablegate.llm.bagminhash import compute_signatures
from tablegate.llm.bags import Bags
from tablegate.llm.jobs import find_near_duplicates
from tablegate.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
    weighted_jaccard,
)
from tests.llm.corpora import (
    brute_force_components,
    generate_text,
    replace_words,
    read_stored_rows,
)
from tests.support import collect_sorted_rows


def make_bags(*weights: dict[int, int]) -> Bags:
    elements = mix64(np.array([element for bag in weights for element in bag]))
    return Bags(
        elements,
        np.array([n for bag in weights for n in bag.values()]),
        lengths_to_offsets(list(map(len, weights))),
    )


def shingle_counts(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def alike(left: Counter, right: Counter) -> bool:
    return (
        not left.keys().isdisjoint(right)
        and 5 * (left & right).total() >= 4 * (left | right).total()
    )


def expected_components(rows) -> list[tuple[int, int]]:
    return brute_force_components(
        {doc_id: shingle_counts(text) for doc_id, text in rows}, alike
    )


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 7}, {1: 6, 2: 2, 3: 1}),
        ({1: 700_000, 2: 3}, {1: 1_000_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(left, right):
    similarity = (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()
    matches = [
        np.equal(*compute_signatures(make_bags(left, right), seed))
        for seed in range(60)
    ]
    assert np.mean(matches) == pytest.approx(similarity, abs=0.015)


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [{1: 1}, {1: 9, 2: 3}, dict.fromkeys(range(40_000), 1)]
    batch_signatures = compute_signatures(make_bags(*bags))
    assert np.isfinite(batch_signatures).all()
    assert all(
        (compute_signatures(make_bags(bag))[0] == signature).all()
        for bag, signature in zip(bags, batch_signatures)
    )


def test_sample_corpus_clusters_match_brute_force(spark, medium_shop):
    expected = expected_components(
        read_stored_rows(medium_shop, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(
            find_near_duplicates(spark, medium_shop), "doc_id", "class_id"
        )
        == expected
    )


def test_clusters_are_exact_when_all_documents_share_one_bucket(documents, as_if_large):
    rng = random.Random(0)
    base = generate_text(150, seed=1)
    passage = generate_text(100, seed=2)
    texts = [
        "the shortest text is the pivot and resembles no other",
        *(
            replace_words(
                base, *rng.sample(range(150), rng.randint(1, 4)), word=f"w{i}"
            )
            for i in range(150)
        ),
        *(
            f"{passage} {generate_text(rng.randint(5, 40), seed=100 + i)}"
            for i in range(150)
        ),
    ]
    rows = list(enumerate(texts))
    single_bucket_similarity = replace(
        weighted_jaccard(), buckets=F.array(F.lit(0).cast("long"))
    )
    expected = expected_components(rows)
    assert 20 < len({cluster_id for _, cluster_id in expected}) < 250
    assert (
        collect_sorted_rows(
            find_near_duplicate_clusters(documents(*rows), single_bucket_similarity),
            "doc_id",
            "class_id",
        )
        == expected
    )


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(documents):
    words = generate_text(104, seed=7).split()
    phrase = generate_text(10, seed=8) + " "
    other_words = generate_text(104, seed=9).split()
    rows = [
        (1, words),
        (2, words[:84]),
        (3, other_words),
        (4, other_words[:83]),
        (5, [phrase * 3]),
        (6, [phrase * 9]),
    ]
    clusters_df = find_near_duplicate_clusters(
        documents(*((doc_id, " ".join(parts)) for doc_id, parts in rows))
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]


def test_edge_case_rows_are_clustered_with_one_representative_per_cluster(
    odd_documents,
):
    assert collect_sorted_rows(find_near_duplicate_clusters(odd_documents)) == [
        (-7, -7, 2, True),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (6, 6, 2, False),
        (6, 6, 2, True),
        (9, 9, 1, True),
        (2**62, 2**62, 1, True),
        (None, -7, 2, False),
        (None, 1, 4, False),
        (None, None, 1, True),
    ]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "mine") for doc_id in (-7, 1, 4, 5, 6, 6, 9, 2**62, None)
    ]


def test_empty_table_has_no_clusters(documents):
    assert collect_sorted_rows(find_near_duplicate_clusters(documents())) == []
