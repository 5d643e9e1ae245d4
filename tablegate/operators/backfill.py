"""Backfill each rule's end-of-day violation counts in a single pass instead of one pass per day.

A rule's counts are running totals of daily deltas. A row is counted from the day it is ingested. An orphan row stops
failing on the day its parent arrives, and a key's first row starts failing on the day a duplicate arrives.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions.times import as_date
from tablegate.functions.values import nan_to_null
from tablegate.operators.conditions import (
    KEYED_KINDS,
    LAYOUT_KINDS,
    violation_condition,
    find_layout_differences,
    scope_condition,
)
from tablegate.operators.counting import RulesByPosition
from tablegate.rules import Kind, Rule
from tablegate.runtime.frames import Tables, union_all

# Rule kinds whose counts cannot be computed as a sum of daily deltas.
NON_ADDITIVE_KINDS = (Kind.RECENT, Kind.OUTLIER_RATE)


def compute_cumulative_counts(
    tables: Tables, rules: RulesByPosition, num_positions: int
) -> DataFrame:
    """Return cumulative counts per ``check_date`` and rule position below ``num_positions``.

    Covers every date on which any table received rows. Counts are null for positions not in ``rules``, which must
    contain only valid rules and none of the ``NON_ADDITIVE_KINDS``.
    """
    calendar_df = union_all(
        df.select(_check_date_column()) for df in tables.values()
    ).distinct()
    all_positions = F.explode(
        F.lit(list(range(num_positions))).cast("array<int>")
    ).alias("position")
    delta_dfs = [
        calendar_df.select(
            "check_date",
            all_positions,
            F.lit(0).alias("arrived"),
            F.lit(0).alias("broke"),
        )
    ]
    rules_by_dataset = defaultdict(dict)
    for position, rule in rules.items():
        if rule.kind in KEYED_KINDS:
            delta_dfs.append(
                _key_count_deltas(tables, rule).withColumn("position", F.lit(position))
            )
        else:
            rules_by_dataset[rule.dataset][position] = rule
    delta_dfs += [
        _row_count_deltas(tables[dataset], dataset_rules)
        for dataset, dataset_rules in rules_by_dataset.items()
    ]

    cumulative_window = Window.partitionBy("position").orderBy("check_date")
    daily_deltas_df = (
        union_all(delta_dfs).groupBy("position", "check_date").sum("arrived", "broke")
    )
    total, failed = (
        F.sum(f"sum({name})").over(cumulative_window) for name in ("arrived", "broke")
    )
    cumulative_df = daily_deltas_df.select(
        "check_date", "position", total.alias("total_rows"), failed.alias("failed_rows")
    )
    table_failures = [
        F.when(F.col("position") == pos, _table_failures(tables, rule))
        for pos, rule in rules.items()
    ]
    counts = {
        "total_rows": F.col("total_rows"),
        "failed_rows": F.coalesce(*table_failures, "failed_rows"),
    }
    return cumulative_df.withColumns(
        {
            name: F.when(F.col("position").isin(*rules), count)
            for name, count in counts.items()
        }
    )


def _check_date_column() -> Column:
    return as_date("ingested_at").alias("check_date")


def _table_failures(tables: Tables, rule: Rule) -> Column | int | None:
    """Return the failure count for a table-level rule, or None for a row-level rule."""
    if rule.kind in LAYOUT_KINDS:
        return sum(map(len, find_layout_differences(rule, tables[rule.dataset])))
    if rule.kind == Kind.ROW_COUNT:
        total = F.col("total_rows")
        return F.when(
            (total < F.lit(rule.min_value)) | (total > F.lit(rule.max_value)), 1
        )
    return None


def _row_count_deltas(df: DataFrame, rules: RulesByPosition) -> DataFrame:
    deltas = []
    for position, rule in rules.items():
        in_scope = scope_condition(rule, df)
        is_violation = (
            F.lit(False)
            if rule.kind in (*LAYOUT_KINDS, Kind.ROW_COUNT)
            else violation_condition(rule, df)
        )
        counts = F.count_if(in_scope).alias("arrived"), F.count_if(
            in_scope & is_violation
        ).alias("broke")
        deltas.append(F.struct(F.lit(position).alias("position"), *counts))
    return (
        df.groupBy(_check_date_column())
        .agg(F.array(*deltas).alias("changes"))
        .select("check_date", F.inline("changes"))
    )


def _key_count_deltas(tables: Tables, rule: Rule) -> DataFrame:
    """Return the daily count deltas for a uniqueness or foreign key rule.

    Rows are pre-aggregated by key and day, so even a hot key's window partition has at most one row per day.
    """
    keys = [f"key_{index}" for index in range(len(rule.columns))]

    def select_keys(
        df: DataFrame, columns: tuple[str, ...], is_source: bool
    ) -> DataFrame:
        key_columns = (
            nan_to_null(df, name).alias(key) for name, key in zip(columns, keys)
        )
        return df.select(
            *key_columns, _check_date_column(), F.lit(is_source).alias("is_own")
        )

    source_df = tables[rule.dataset]
    keys_df = select_keys(
        source_df.where(scope_condition(rule, source_df)), rule.columns, True
    )
    if rule.kind == Kind.FOREIGN_KEY:
        keys_df = keys_df.union(
            select_keys(tables[rule.parent_dataset], rule.parent_columns, False)
        )
    daily_counts_df = keys_df.groupBy(*keys, "check_date").agg(
        F.expr("count_if(is_own) AS arrived"), F.expr("count_if(NOT is_own) AS parents")
    )
    key_window = Window.partitionBy(*keys).orderBy("check_date")
    row_count = F.sum("arrived").over(key_window)
    parent_count = F.sum("parents").over(key_window)

    def count_failures(row_count: Column, parent_count: Column) -> Column:
        return F.when(
            row_count > 1 if rule.kind == Kind.UNIQUE else parent_count == 0, row_count
        ).otherwise(0)

    delta = count_failures(row_count, parent_count) - count_failures(
        row_count - F.col("arrived"), parent_count - F.col("parents")
    )
    return daily_counts_df.select("check_date", "arrived", delta.alias("broke"))
