"""Count the violations of a rule suite in as few passes as possible.

All row-level rules share a single global aggregation per table, so no data rows are shuffled.
Uniqueness and foreign key checks avoid joins: a key is unioned with the columns that reference it and
counted per value in one shuffle. Partial aggregation reduces a hot key to one row per task.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.parsing import as_timestamp_ntz
from tablegate.functions.times import timestamp_ntz_literal, seconds_between
from tablegate.functions.values import is_string_column, nan_to_null
from tablegate.operators.conditions import (
    KEYED_KINDS,
    LAYOUT_KINDS,
    violation_condition,
    find_layout_differences,
    scope_condition,
)
from tablegate.operators.outliers import compute_outlier_rates
from tablegate.operators.profile import rare_categories
from tablegate.rules import Kind, Rule
from tablegate.runtime.frames import Tables, union_all

# Rules keyed by their position in the suite.
RulesByPosition = Mapping[int, Rule]


class RulePass(NamedTuple):
    """A group of rules evaluated in a single pass.

    ``count(tables, rules)`` accepts any subset of the rules. It returns ``position``, ``total_rows`` and ``failed_rows``
    per rule, plus ``distinct_keys`` and ``largest_group`` for ``unique`` and ``age_minutes`` for ``recent``.
    """

    count: Callable[[Tables, RulesByPosition], DataFrame]
    rules: RulesByPosition


def plan_passes(tables: Tables, rules: RulesByPosition) -> list[RulePass]:
    """Group valid rules into as few passes as possible. Passes that shuffle come first, as they take longest."""
    by_key = defaultdict(dict)
    by_table = defaultdict(dict)
    outlier_passes = []
    for position, rule in rules.items():
        if rule.kind in KEYED_KINDS:
            key_types = tuple(
                tables[rule.dataset].schema[name].dataType for name in rule.columns
            )
            by_key[_get_rule_key(rule), key_types][position] = rule
        elif rule.kind == Kind.OUTLIER_RATE:
            outlier_passes.append(RulePass(_count_outliers, {position: rule}))
        else:
            by_table[rule.dataset][position] = rule
    key_passes = [RulePass(_count_keys, group) for group in by_key.values()]
    return (
        outlier_passes
        + key_passes
        + [RulePass(_count_rows, group) for group in by_table.values()]
    )


def _get_rule_key(rule: Rule) -> tuple[str, tuple[str, ...]]:
    """Return the dataset and columns of the rule's key, or of the parent key for a foreign key rule."""
    if rule.kind == Kind.FOREIGN_KEY:
        return rule.parent_dataset, rule.parent_columns
    return rule.dataset, rule.columns


def _count_rows(tables: Tables, rules: RulesByPosition) -> DataFrame:
    df = tables[next(iter(rules.values())).dataset]
    counts = [
        F.array(F.lit(position), *_row_count_aggregates(df, rule))
        for position, rule in rules.items()
    ]
    return df.agg(F.explode(F.array(*counts)).alias("counts")).selectExpr(
        "int(counts[0]) AS position",
        "counts[1] AS total_rows",
        "counts[2] AS failed_rows",
        "get(counts, 3) AS age_minutes",
    )


def _row_count_aggregates(df: DataFrame, rule: Rule) -> tuple[Column, ...]:
    """Build aggregates for the in-scope row count, the violation count and, for ``recent``, the age in minutes."""
    in_scope = scope_condition(rule, df)
    total = F.count_if(in_scope)
    if rule.kind in LAYOUT_KINDS:
        return total, F.lit(sum(map(len, find_layout_differences(rule, df))))
    if rule.kind == Kind.ROW_COUNT:
        return total, F.when(
            (total < F.lit(rule.min_value)) | (total > F.lit(rule.max_value)), 1
        ).otherwise(0)
    if rule.kind == Kind.RECENT:
        timestamp = as_timestamp_ntz(df, rule.columns[0])
        now = timestamp_ntz_literal(rule.not_after)
        age_minutes = F.floor(
            seconds_between(
                F.max(F.when(in_scope & (timestamp <= now), timestamp)), now
            )
            / 60
        )
        return total, F.when(age_minutes <= rule.max_value, 0).otherwise(1), age_minutes
    return total, F.count_if(in_scope & violation_condition(rule, df))


def _count_outliers(tables: Tables, rules: RulesByPosition) -> DataFrame:
    """Count outliers for one rule. They depend on the column's distribution, so they need a separate pass."""
    ((position, rule),) = rules.items()
    df = tables[rule.dataset]
    scoped_tables = {"rows": df.where(scope_condition(rule, df))}
    column_refs = [f"rows.{rule.columns[0]}"]
    if is_string_column(df, rule.columns[0]):
        stats_df = rare_categories(scoped_tables, column_refs).withColumnRenamed(
            "rare_rows", "outlier_rows"
        )
    else:
        stats_df = compute_outlier_rates(scoped_tables, column_refs)
    return stats_df.selectExpr(
        f"{position} AS position",
        "value_count AS total_rows",
        "outlier_rows AS failed_rows",
    )


def _count_keys(tables: Tables, rules: RulesByPosition) -> DataFrame:
    """Count violations of rules that share a key. ``rows_<position>`` counts a rule's in-scope rows per key value."""
    flags_by_source: dict[tuple, dict[str, Column]] = defaultdict(dict)
    for position, rule in rules.items():
        flags_by_source[rule.dataset, rule.columns][f"rows_{position}"] = (
            scope_condition(rule, tables[rule.dataset])
        )
        if rule.kind == Kind.FOREIGN_KEY:
            flags_by_source[_get_rule_key(rule)]["parent_rows"] = F.lit(True)

    keys_df = union_all(
        _select_flagged_keys(tables[dataset], columns, flags)
        for (dataset, columns), flags in flags_by_source.items()
    )
    count_exprs = [
        F.count_if(name).alias(name)
        for flags in flags_by_source.values()
        for name in flags
    ]
    key_counts_df = keys_df.groupBy(
        *(name for name in keys_df.columns if name.startswith("key_"))
    ).agg(*count_exprs)
    counts_sql = ", ".join(
        _key_counts_sql(position, rule) for position, rule in rules.items()
    )
    return key_counts_df.selectExpr(f"inline(array({counts_sql}))")


def _select_flagged_keys(
    df: DataFrame, columns: tuple[str, ...], flags: Mapping[str, Column]
) -> DataFrame:
    keys = [
        nan_to_null(df, name).alias(f"key_{index}")
        for index, name in enumerate(columns)
    ]
    return df.where(reduce(or_, flags.values())).select(
        *keys, *(flag.alias(name) for name, flag in flags.items())
    )


def _key_counts_sql(position: int, rule: Rule) -> str:
    count_col = f"rows_{position}"
    if rule.kind == Kind.UNIQUE:
        violation_sql = f"{count_col} > 1"
        distinct_sql = f"count_if({count_col} > 0)"
        largest_sql = f"coalesce(max({count_col}), 0)"
    else:
        violation_sql = "parent_rows = 0"
        distinct_sql = "bigint(null)"
        largest_sql = "bigint(null)"
    return f"""struct(
        {position} AS position,
        coalesce(sum({count_col}), 0) AS total_rows,
        coalesce(sum({count_col}) FILTER (WHERE {violation_sql}), 0) AS failed_rows,
        {distinct_sql} AS distinct_keys,
        {largest_sql} AS largest_group)"""
