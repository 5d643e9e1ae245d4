"""Referential operations: dimension lookups, late-arriving parent keys and cascading orphan detection."""

from collections.abc import Mapping, Sequence
from graphlib import CycleError
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.contracts import Contracts, topological_sort_datasets
from tablegate.functions.values import concat_matching_names, nan_to_null
from tablegate.operators.duplicates import get_first_versions
from tablegate.operators.joins import HotKeys, lookup
from tablegate.runtime.frames import Tables, union_all
from tablegate.runtime.workspace import materialize

_NEVER_REMOVED = 2**31 - 2


class Dimension(NamedTuple):
    """A dimension table, its join ``key``, the ``columns`` to add and an optional match flag name, ``found``."""

    rows: DataFrame
    key: str
    columns: Sequence[str]
    found: str | None = None


def add_dimensions(
    df: DataFrame,
    *dimensions: Dimension,
    strict: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join columns from each dimension, using the first version of each key and converting NaN to null.

    The row count is preserved. A null or unmatched key yields nulls or, with ``strict``, raises ``LookupError``
    eagerly. ``source`` is an optional table that is cheaper to scan for hot keys than ``df``.
    """
    source = df if source is None else source
    for dimension_df, key, columns, found_column in dimensions:
        attributes = (nan_to_null(dimension_df, name).alias(name) for name in columns)
        lookup_df = get_first_versions(dimension_df, key).select(
            key, *attributes, F.lit(True).alias("_found")
        )
        df = lookup(df, lookup_df, [key], hot=HotKeys(source, [key]))
        if strict and (unmatched_row := df.where("_found IS NULL").select(key).first()):
            raise LookupError(f"unknown {key}: {unmatched_row[key]}")
        df = (
            df.withColumn(found_column, F.isnotnull("_found")) if found_column else df
        ).drop("_found")
    return df


def find_late_or_missing_keys(
    children: Mapping[str, DataFrame], parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the parent keys that were referenced before being ingested, per ``relationship`` in ``children``.

    ``finding`` is ``absent`` if the key was never ingested and ``late`` if it arrived after a referencing row.
    """
    arrivals_df = parent_df.groupBy(key).agg(
        F.min("ingested_at").alias("parent_arrived_at")
    )
    references_df = union_all(
        child_df.select(F.lit(name).alias("relationship"), key, "ingested_at")
        for name, child_df in children.items()
    )
    unresolved_df = lookup(references_df.dropna(subset=key), arrivals_df, [key]).where(
        "parent_arrived_at IS NULL OR parent_arrived_at > ingested_at"
    )
    arrived_at = F.min("parent_arrived_at")
    return unresolved_df.groupBy("relationship", F.col(key).alias("key_value")).agg(
        F.count("*").alias("waiting_rows"),
        F.min("ingested_at").alias("first_needed_at"),
        arrived_at.alias("parent_arrived_at"),
        F.when(F.isnull(arrived_at), "absent").otherwise("late").alias("finding"),
    )


def find_cascading_orphans(tables: Tables, contracts: Contracts) -> DataFrame:
    """Return the rows that a cascading delete of orphans would remove, following the contracts' foreign keys.

    The output has ``dataset``, ``ingest_seq``, ``key_value``, ``removal_round`` and ``broken_columns``. A row is
    removed one round after any of its parent keys, and a key is removed with its last row. One pass in topological
    order therefore resolves a cascade of any depth. Only cyclic foreign keys require iteration.
    """
    parents = {
        parent for contract in contracts.values() for parent in contract.links.values()
    }
    for parent in parents:
        if parent not in contracts or len(contracts[parent].key) != 1:
            raise ValueError(
                f"{parent} is referred to, so it needs a contract with a one-column key"
            )
    try:
        lifetimes: dict[str, DataFrame] = {}
        for dataset in (
            dataset
            for stage in topological_sort_datasets(contracts)
            for dataset in stage
            if dataset in parents
        ):
            lifetimes[dataset] = _compute_key_lifetimes(
                _compute_row_removals(tables, contracts, dataset, lifetimes)
            )
            if contracts[dataset].links:
                lifetimes[dataset] = materialize(lifetimes[dataset])
    except CycleError:
        lifetimes = _converge_key_lifetimes(tables, contracts, sorted(parents))
    removals_df = union_all(
        _compute_row_removals(tables, contracts, dataset, lifetimes)
        for dataset in contracts
    )
    return removals_df.where(F.col("removal_round") < _NEVER_REMOVED).distinct()


def _compute_row_removals(
    tables: Tables, contracts: Contracts, dataset: str, lifetimes: Tables
) -> DataFrame:
    """Compute each row's removal round and violated foreign keys from the lifetimes of its parent keys."""
    contract = contracts[dataset]
    source_df = tables[dataset]
    df, orphan_rounds = source_df, {}
    for index, (fk_column, parent) in enumerate(contract.links.items()):
        if parent in lifetimes:
            lifetimes_df = lifetimes[parent].withColumnRenamed(
                "lifetime", f"_lifetime{index}"
            )
            df = lookup(
                df,
                lifetimes_df,
                [fk_column],
                ["key_value"],
                hot=HotKeys(source_df, [fk_column]),
            )
            orphan_round = F.coalesce(f"_lifetime{index}", F.lit(0)) + 1
            orphan_rounds[fk_column] = F.when(
                F.isnotnull(nan_to_null(source_df, fk_column)), orphan_round
            )
    removal_round = F.array_min(F.array(F.lit(_NEVER_REMOVED), *orphan_rounds.values()))
    return df.select(
        F.lit(dataset).alias("dataset"),
        "ingest_seq",
        (
            nan_to_null(source_df, contract.key[0]) if contract.key else F.lit(None)
        ).alias("key_value"),
        removal_round.alias("removal_round"),
        concat_matching_names(
            {name: start <= removal_round for name, start in orphan_rounds.items()}
        ).alias("broken_columns"),
    )


def _compute_key_lifetimes(removals_df: DataFrame) -> DataFrame:
    return removals_df.groupBy("key_value").agg(
        F.max("removal_round").alias("lifetime")
    )


def _converge_key_lifetimes(
    tables: Tables, contracts: Contracts, parents: Sequence[str]
) -> dict[str, DataFrame]:
    """Compute key lifetimes by fixed-point iteration, initially assuming that no key is removed."""
    lifetimes = {
        parent: _compute_key_lifetimes(
            _compute_row_removals(tables, contracts, parent, {})
        )
        for parent in parents
    }
    previous_stats = None
    while True:
        for parent in parents:
            lifetimes[parent] = materialize(
                _compute_key_lifetimes(
                    _compute_row_removals(tables, contracts, parent, lifetimes)
                )
            )
        removed_keys_df = union_all(lifetimes.values()).where(
            F.col("lifetime") < _NEVER_REMOVED
        )
        current_stats = removed_keys_df.agg(F.count("*"), F.sum("lifetime")).first()
        if current_stats == previous_stats:
            return lifetimes
        previous_stats = current_stats
