"""Cluster similar documents from hash buckets without enumerating every pair in a bucket.

Two texts are connected by an edge if they share a bucket and pass an exact similarity check. Each cluster is a
connected component of that graph. No match is missed, regardless of bucket size:

1. Deduplicate identical texts into a single node.
2. Compare each node with one pivot: the most central text it shares a bucket with. In a group of near-duplicates this
   is the text closest to the original, so one comparison per text connects the group.
3. A bucket that still spans multiple components is *unresolved*. Prune members with too much content that appears in
   no other unresolved text. This eliminates, in linear time, groups that only share a passage.
4. Join the remaining members outside the bucket's largest component against the other members in blocks. A bitmap
   filter in the join condition rejects almost all false positives, and only the remaining pairs are verified.

Only the last step can be superlinear, which happens when many texts fall just short of the similarity threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.arrays import matrix_array, offsets_to_parent_indices
from tablegate.llm.bags import Bags
from tablegate.llm.execution import (
    digest,
    materialize_with_cleanup,
    wrap_with_key,
    select_keyed_texts,
    map_slices,
    materialize_with_row_count,
)
from tablegate.operators.components import connected_components
from tablegate.operators.joins import HotKeys, lookup
from tablegate.runtime.workspace import materialize

_PARITY_WORDS = 32
_BLOCK_MEMBERS = 128


@dataclass(frozen=True)
class Similarity:
    """A text similarity definition, with bounds on the texts' bags that prune most pairs before verification."""

    # Array of bucket ids computed from the ``text`` column.
    buckets: Column
    # Exact similarity predicate for two texts.
    holds: Callable[[Column, Column], Column]
    bags: Callable[[pa.Array], Bags]
    # Given a bag's size, the maximum number of its elements that can be missing from a similar text.
    max_missing: Callable[[Column], Column]
    # Given the bag sizes of two similar texts, the maximum size of their symmetric difference.
    max_difference: Callable[[Column, Column], Column]
    # More selective elements for step 3, for when the bag elements are too common. If set, ``max_missing`` takes a
    # text's character count and returns the maximum weight of these elements that can be missing from a similar text.
    marks: Callable[[pa.Array], Bags] | None = None


def cluster_by_similarity(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``key``, ``class_id`` (the cluster's minimum id), ``class_size`` and ``is_representative`` for each row.

    Each cluster has one representative: the row with the minimum id. Null ids sort last, and the text hash breaks ties.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _build_clusters(docs, similarity)
    )


def _build_clusters(docs: DataFrame, similarity: Similarity) -> DataFrame:
    derived_cols = {
        "row": F.monotonically_increasing_id(),
        "digest": digest("text"),
        "buckets": similarity.buckets,
    }
    hashed_df = materialize(
        select_keyed_texts(docs).withColumns(derived_cols).drop("text")
    )
    first_row = F.min(F.struct(F.col("row").alias("node"), "key", "buckets"))
    nodes = materialize(
        hashed_df.groupBy("digest")
        .agg(first_row.alias("first"))
        .select("digest", "first.*")
    )

    digest_components = _with_component(
        nodes.select("digest", "node"), _find_components(nodes, docs, similarity)
    ).drop("node")
    labeled_df = materialize(
        lookup(hashed_df.select("key", "row", "digest"), digest_components, ["digest"])
    )
    representative = F.min(F.struct(F.isnull("key.doc_id"), "key", "row")).alias(
        "least"
    )
    clusters = materialize(
        labeled_df.groupBy("component").agg(
            representative, F.count("*").alias("class_size")
        )
    )
    return lookup(labeled_df, clusters, ["component"]).selectExpr(
        "key",
        "least.key.doc_id AS class_id",
        "class_size",
        "row = least.row AS is_representative",
    )


def select_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the representative row of ``docs``, with all columns, for each cluster from ``cluster_by_similarity``."""
    tiebreakers = [
        F.col("row")[name].cast("string") for name in docs.columns if name != "text"
    ]
    deduplicated_df = _deduplicate_by_key(wrap_with_key(docs), tiebreakers)
    return deduplicated_df.join(
        clusters.where("is_representative"), "key", "left_semi"
    ).select("row.*")


def _deduplicate_by_key(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Keep the first row per key. Spark also applies the limit before the shuffle, so hot keys do not cause skew."""
    rank = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    return df.withColumn("rank", rank).where("rank = 1").drop("rank")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_components(
    nodes: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one edge."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    members = materialize(lookup(node_buckets, shared_buckets, ["bucket"], how="inner"))
    # Texts closer to the center of a cluster fall into its largest buckets more often.
    centralities = materialize(
        members.groupBy("node").agg(F.sum("members").alias("centrality"))
    )

    candidate_nodes = materialize(
        lookup(nodes.select("node", "key"), centralities, ["node"], how="left_semi")
    )
    texts = materialize(
        _deduplicate_by_key(select_keyed_texts(docs), [F.col("key")])
        .join(candidate_nodes, "key")
        .select("node", "text")
    )
    components = materialize(
        connected_components(
            _verify_pairs(_with_pivots(members, centralities), texts, similarity)
        )
    )

    labeled_members = materialize(
        _with_component(members.select("bucket", "node"), components)
    )
    unresolved_members, row_count = materialize_with_row_count(
        _filter_unresolved_buckets(labeled_members)
    )
    if row_count:
        pairs, row_count = materialize_with_row_count(
            _generate_candidate_pairs(unresolved_members, texts, similarity)
        )
    if row_count:
        edges, row_count = materialize_with_row_count(
            _verify_pairs(pairs, texts, similarity)
        )
    return connected_components(components.union(edges)) if row_count else components


def _with_pivots(members: DataFrame, centralities: DataFrame) -> DataFrame:
    """Pair each ``node`` with its ``pivot``, excluding self-pairs."""
    most_central = F.max(F.struct("centrality", "node")).alias("pivot")
    bucket_pivots = materialize(
        members.join(centralities, "node").groupBy("bucket").agg(most_central)
    )
    node_pivots = (
        lookup(members, bucket_pivots, ["bucket"], how="inner")
        .groupBy("node")
        .agg(F.max("pivot")["node"].alias("pivot"))
    )
    return materialize(node_pivots.where("node <> pivot").select("pivot", "node"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the node pairs whose texts pass the exact similarity check."""
    pairs = pairs.toDF("a", "b")
    joined_df = pairs
    for side in pairs.columns:
        joined_df = lookup(
            joined_df,
            texts.toDF(side, f"{side}_text"),
            [side],
            how="inner",
            hot=HotKeys(pairs, [side]),
        )
    return joined_df.where(similarity.holds(F.col("a_text"), F.col("b_text"))).select(
        "a", "b"
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the largest component as ``leader``."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest_component = F.max_by("component", "count")
    n_blocks = F.ceil(F.sum("count") / _BLOCK_MEMBERS)
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest_component.alias("leader"),
        n_blocks.alias("blocks"),
        F.count("*").alias("n"),
    )
    return lookup(
        members,
        materialize(bucket_stats.where("n > 1").drop("n")),
        ["bucket"],
        how="inner",
    )


def _generate_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the cross-component pairs in each unresolved bucket that the exact bounds cannot prune."""
    unresolved_texts = materialize(
        texts.join(members.select("node").distinct(), "node", "left_semi")
    )
    candidates = materialize(
        members.join(_summarize_bags(unresolved_texts, similarity), "node")
    )
    non_leader_df = candidates.where("component <> leader").withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    salted_df = candidates.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))

    hamming_sql = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    min_difference = F.expr(
        f"greatest(a.private + b.private, abs(a.size - b.size), {hamming_sql})"
    )
    join_condition = F.expr(
        "a.bucket = b.bucket AND a.block = b.block AND a.component <> b.component"
        " AND (b.component = b.leader OR a.node < b.node)"
    )
    within_bound = min_difference <= similarity.max_difference(
        F.col("a.size"), F.col("b.size")
    )
    pairs = non_leader_df.alias("a").join(
        salted_df.alias("b"), join_condition & within_bound
    )
    return pairs.selectExpr(
        "least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b"
    ).distinct()


def _summarize_bags(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the bag ``size``, ``parity`` and exclusive weight (``private``) of each text that could match another."""
    build_bags = similarity.bags

    def summarize_batch(batch: pa.RecordBatch) -> dict:
        bags = build_bags(batch["text"])
        return {
            "node": batch["node"],
            "size": bags.sizes,
            "parity": matrix_array(bags.parities(_PARITY_WORDS)),
        }

    schema = "node long, size long, parity array<long>"
    if similarity.marks:
        limits = texts.select(
            "node", similarity.max_missing(F.length("text")).alias("most")
        )
        pruned_nodes = materialize(
            _compute_exclusive_weights(texts, similarity.marks)
            .join(limits, "node")
            .where("private > most")
        )
        remaining_texts = texts.join(pruned_nodes.select("node"), "node", "left_anti")
        return map_slices(remaining_texts, summarize_batch, schema).withColumn(
            "private", F.lit(0)
        )
    summaries = (
        map_slices(texts, summarize_batch, schema)
        .join(_compute_exclusive_weights(texts, build_bags), "node", "left")
        .fillna({"private": 0})
    )
    return summaries.where(F.col("private") <= similarity.max_missing(F.col("size")))


def _compute_exclusive_weights(
    texts: DataFrame, build_bags: Callable[[pa.Array], Bags]
) -> DataFrame:
    """For each ``node``, sum the weights of the elements that appear in no other input text."""

    def explode_elements(batch: pa.RecordBatch) -> dict:
        bags = build_bags(batch["text"])
        return {
            "node": batch["node"].take(offsets_to_parent_indices(bags.offsets)),
            "element": bags.elements,
            "weight": bags.weights,
        }

    elements = map_slices(
        texts, explode_elements, "node long, element long, weight long"
    )
    min_aggs = [F.min(name).alias(name) for name in ("node", "weight")]
    element_stats = elements.groupBy("element").agg(F.count("*").alias("n"), *min_aggs)
    return (
        element_stats.where("n = 1")
        .groupBy("node")
        .agg(F.sum("weight").alias("private"))
    )
