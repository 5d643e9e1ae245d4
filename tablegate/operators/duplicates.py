"""Deduplicate rows by key, flag duplicates, and report conflicts between versions of a row.

Null is treated as a regular key value, and NaN is treated as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions.values import holds, concat_matching_names, nan_to_null
from tablegate.operators.components import connected_components
from tablegate.operators.joins import lookup
from tablegate.operators.sieves import mark_candidates, split_candidates
from tablegate.runtime.sizes import is_estimated_small
from tablegate.runtime.workspace import materialize


def keep_first(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str] = ("ingest_seq",),
    sift: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    Spark applies the limit in every input task before the shuffle (a partial ``WindowGroupLimit``), so each
    task shuffles at most one row per key. With ``sift``, a large table is prefiltered by counting its keys,
    and only rows that may be duplicates are shuffled.
    """
    if sift and not is_estimated_small(df):
        unique_df, candidates_df = split_candidates(
            mark_candidates(df, key, find_duplicate_keys(df, key))
        )
        return unique_df.union(keep_first(candidates_df, key, order_by))
    window = Window.partitionBy(*(nan_to_null(df, name) for name in key)).orderBy(
        *order_by
    )
    return (
        df.withColumn("_version", F.row_number().over(window))
        .where("_version = 1")
        .drop("_version")
    )


def get_first_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the earliest ingested row for each non-null key."""
    return keep_first(df.where(nan_to_null(df, key).isNotNull()), [key])


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with the given aggregates.

    The result is materialized so that Spark knows its actual size and can usually broadcast it in joins.
    """
    grouped = df.groupBy(*(nan_to_null(df, name).alias(name) for name in key))
    duplicates_df = (
        grouped.agg(F.count("*").alias("_rows"), *aggregates)
        .where("_rows > 1")
        .drop("_rows")
    )
    return materialize(duplicates_df)


def mark_superseded(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the flags ``repeated`` (another row has the same key) and ``superseded`` (one was ingested earlier)."""
    first_seq_df = find_duplicate_keys(df, key, F.min("ingest_seq").alias("_first"))
    flags = {
        "repeated": F.isnotnull("_first"),
        "superseded": holds(F.col("ingest_seq") > F.col("_first")),
    }
    return (
        lookup(df, first_seq_df, key, null_matches=True)
        .withColumns(flags)
        .drop("_first")
    )


def find_version_conflicts(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count rows, log entries and distinct versions per duplicate non-null key, and list the columns that differ."""
    keyed_df = df.select(
        *(nan_to_null(df, name).alias(name) for name in columns), "ingest_seq"
    ).dropna(subset=key)
    duplicates_df = lookup(
        keyed_df, find_duplicate_keys(keyed_df, [key]), [key], how="left_semi"
    )
    versions_df = duplicates_df.groupBy(*columns).agg(
        F.count("*").alias("_rows"),
        F.count_distinct("ingest_seq").alias("_entries"),
        F.min("ingest_seq").alias("_first"),
    )
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in columns
        if name != key
    }
    return versions_df.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_entries").alias("log_entries"),
        F.count("*").alias("versions"),
        concat_matching_names(conflict_flags).alias("differing_columns"),
        F.min("_first").alias("first_seq"),
    )


def find_duplicate_clusters(
    df: DataFrame, key: str, match_cols: Sequence[str]
) -> DataFrame:
    """Cluster IDs whose rows match on all ``match_cols``, including transitive matches.

    Returns ``key``, ``cluster_id`` (the smallest ID) and ``cluster_size`` for clusters of two or more. Each ID is
    linked to the smallest matching ID, so n duplicates produce n - 1 edges instead of all pairs.
    """
    non_null_df = df.select(key, *match_cols).dropna()
    groups_df = non_null_df.groupBy(*match_cols).agg(
        F.min(key).alias("_lowest"), F.max(key).alias("_highest")
    )
    duplicate_groups_df = materialize(
        groups_df.where("_lowest < _highest").drop("_highest")
    )
    edges_df = lookup(non_null_df, duplicate_groups_df, match_cols, how="inner").select(
        key, "_lowest"
    )
    members_df = connected_components(edges_df).toDF(key, "cluster_id")
    sizes_df = members_df.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return lookup(members_df, sizes_df, ["cluster_id"])
