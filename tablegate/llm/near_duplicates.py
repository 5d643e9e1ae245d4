"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Each text is lowercased, split on ASCII whitespace and represented as a multiset of five-word shingles. BagMinHash
signatures are split into LSH bands, texts that match in a band share a bucket, and candidate pairs are verified
against the exact overlap of their multisets.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tablegate.llm.arrays import Words, matrix_array
from tablegate.llm.bagminhash import compute_lsh_buckets, compute_signatures
from tablegate.llm.bags import SHINGLE_WORDS, Bags, hash_word_shingles
from tablegate.llm.buckets import (
    Similarity,
    select_representatives,
    cluster_by_similarity,
)
from tablegate.llm.execution import apply_text_udf


def weighted_jaccard(
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    rows_per_band: int = 6,
    seed: int = 0,
) -> Similarity:
    """Build a ``Similarity`` that matches texts with a weighted Jaccard similarity of at least ``threshold``.

    A text with fewer than ``shingle_words`` words, including an empty one, is treated as a single shingle.
    The default 42 bands of 6 rows have a false negative rate of 3e-6 at similarity 0.8 and 1e-14 at 0.9.
    Reduce ``rows_per_band`` when lowering the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def build_bags(texts: pa.Array) -> Bags:
        return Bags.of(
            *hash_word_shingles(Words.of(pc.utf8_lower(texts)), shingle_words)
        )

    def compute_buckets(texts: pa.Array) -> pa.Array:
        return matrix_array(
            compute_lsh_buckets(
                compute_signatures(build_bags(texts), seed), rows_per_band
            )
        )

    def compute_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        left_bags = build_bags(left)
        right_bags = build_bags(right)
        overlap = left_bags.overlaps(right_bags)
        return pa.array(overlap / (left_bags.sizes + right_bags.sizes - overlap))

    def meets_threshold(left: Column, right: Column) -> Column:
        return apply_text_udf(compute_jaccard, "double", left, right) >= threshold

    # Add an epsilon so that floating-point rounding cannot make the bounds prune a pair exactly at the threshold.
    max_distance = 1 - threshold + 1e-9
    return Similarity(
        buckets=apply_text_udf(compute_buckets, "array<long>"),
        holds=meets_threshold,
        bags=build_bags,
        max_missing=lambda size: size * max_distance,
        max_difference=lambda left, right: (left + right)
        * max_distance
        / (1 + threshold),
    )


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``is_representative`` per row.

    Clusters are connected components of matching pairs, so two members may be less similar than the threshold.
    ``class_id`` is the cluster's minimum id. Texts with no words, including nulls, form one cluster. Each cluster has
    exactly one representative, even with duplicate rows: the row with the minimum id, with null ids ordered last.
    """
    clusters = cluster_by_similarity(docs, similarity or weighted_jaccard())
    return clusters.select("key.doc_id", "class_id", "class_size", "is_representative")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Keep only each cluster's representative row, with all its columns. See ``find_near_duplicate_clusters``."""
    return select_representatives(
        docs, cluster_by_similarity(docs, similarity or weighted_jaccard())
    )
