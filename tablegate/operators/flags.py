"""Flag row-level rule violations, for quarantining rows and reporting per-group results."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.ratios import rounded_ratio, status
from tablegate.functions.values import column, holds, concat_matching_names, nan_to_null
from tablegate.operators.conditions import (
    LAYOUT_KINDS,
    violation_condition,
    get_rule_error,
    scope_condition,
)
from tablegate.operators.duplicates import find_duplicate_keys
from tablegate.operators.joins import HotKeys, lookup, mark_orphans, sparse_lookup
from tablegate.rules import SEVERITIES, Kind, Rule
from tablegate.runtime.frames import Tables
from tablegate.runtime.sizes import is_estimated_small
from tablegate.runtime.workspace import materialize

_TABLE_KINDS = (*LAYOUT_KINDS, Kind.ROW_COUNT, Kind.RECENT, Kind.OUTLIER_RATE)


def get_row_level_rules(
    rules: Iterable[Rule], dataset: str, *excluded_kinds: Kind
) -> list[Rule]:
    """Return the dataset's rules, omitting table-level rules and any ``excluded_kinds``."""
    return [
        rule
        for rule in rules
        if rule.dataset == dataset and rule.kind not in (*_TABLE_KINDS, *excluded_kinds)
    ]


def flag_name(rule: Rule) -> str:
    return f"breaks_{rule.name}"


def flag_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    parent_tables: Tables,
    on_arrival: bool = False,
) -> DataFrame:
    """Add one Boolean column per rule, named by ``flag_name``, that is true where the row violates the rule.

    All rules must be row-level rules of the input dataset (see ``get_row_level_rules``). Rows are never dropped or
    duplicated. An invalid rule raises ``ValueError``, since no row could be validated against it. With ``on_arrival``,
    parent rows ingested after the child row are ignored.
    """
    if rules and get_row_level_rules(rules, rules[0].dataset) != list(rules):
        raise ValueError("rows can be flagged only by the row rules of one dataset")
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("rules that flag rows need distinct names")
    flagged_df, flags = df, {}
    for rule in rules:
        tables = {rule.dataset: df, **parent_tables}
        if error := get_rule_error(rule, tables):
            raise ValueError(f"rule {rule.name}: {error}")
        flag_col = flag_name(rule)
        in_scope = scope_condition(rule, df)
        if rule.kind == Kind.FOREIGN_KEY and on_arrival:
            flagged_df = _flag_early_arrivals(
                flagged_df, df, rule, tables[rule.parent_dataset]
            )
            flags[flag_col] = in_scope & column(flag_col)
        elif rule.kind == Kind.FOREIGN_KEY:
            parent_df = tables[rule.parent_dataset]
            flagged_df = mark_orphans(
                flagged_df,
                rule.columns,
                parent_df,
                rule.parent_columns,
                flag=flag_col,
                source=df,
            )
            flags[flag_col] = in_scope & column(flag_col)
        elif rule.kind == Kind.UNIQUE:
            duplicates_df = find_duplicate_keys(
                df.where(in_scope), rule.columns
            ).withColumn(flag_col, F.lit(True))
            flagged_df = lookup(
                flagged_df,
                duplicates_df,
                rule.columns,
                null_matches=True,
                hot=HotKeys(df, rule.columns),
            )
            flags[flag_col] = in_scope & F.isnotnull(column(flag_col))
        else:
            flags[flag_col] = in_scope & violation_condition(rule, df)
    return flagged_df.withColumns(flags)


def _flag_early_arrivals(
    flagged_df: DataFrame, df: DataFrame, rule: Rule, parent_df: DataFrame
) -> DataFrame:
    """Add the rule's flag, which for an in-scope row is true if it had no parent at ingestion time.

    For a large table, the affected keys are found using only keys and timestamps, and only those keys are joined back.
    """
    key = rule.columns
    flag_col = flag_name(rule)
    hot_keys = HotKeys(df, rule.columns)
    parent_key = (
        nan_to_null(parent_df, parent_col).alias(child_col)
        for child_col, parent_col in zip(key, rule.parent_columns)
    )
    parent_times_df = parent_df.select(
        *parent_key, F.col("ingested_at").alias("_loaded")
    )
    first_loaded_at = F.min("_loaded").alias("_loaded")
    is_early = ~holds(F.col("_loaded") <= F.col("ingested_at"))
    if is_estimated_small(df):
        joined_df = lookup(
            flagged_df,
            parent_times_df.groupBy(*map(column, key)).agg(first_loaded_at),
            key,
            null_matches=True,
            hot=hot_keys,
        )
        return joined_df.withColumn(flag_col, is_early).drop("_loaded")

    child_times_df = df.where(scope_condition(rule, df)).select(
        *(nan_to_null(df, child_col).alias(child_col) for child_col in key),
        F.col("ingested_at").alias("_used"),
        F.isnull("ingested_at").alias("_undated"),
    )
    grouped = child_times_df.unionByName(
        parent_times_df, allowMissingColumns=True
    ).groupBy(*map(column, key))
    key_times_df = grouped.agg(
        first_loaded_at,
        F.min("_used").alias("_used"),
        F.max("_undated").alias("_undated"),
    )
    early_keys_df = key_times_df.where(
        "_undated OR (_used IS NOT NULL AND (_loaded IS NULL OR _loaded > _used))"
    )
    lookup_df = materialize(early_keys_df.drop("_used", "_undated")).withColumn(
        "_listed", F.lit(True)
    )
    joined_df = sparse_lookup(
        flagged_df, lookup_df, key, null_matches=True, hot=hot_keys
    )
    return joined_df.withColumn(flag_col, F.isnotnull("_listed") & is_early).drop(
        "_loaded", "_listed"
    )


def violates_any(rules: Iterable[Rule]) -> Column:
    """Build a condition over flagged rows that is true if the row violates any of the rules."""
    has_violation = F.lit(False)
    for rule in rules:
        has_violation |= column(flag_name(rule))
    return has_violation


def with_failure_reasons(
    df: DataFrame,
    rules: Sequence[Rule],
    parent_tables: Tables,
    on_arrival: bool = False,
) -> DataFrame:
    """Add ``failed_rules`` (sorted, comma-separated names), ``failed_count`` and ``worst_severity`` to each row."""
    flags = {rule.name: column(flag_name(rule)) for rule in rules}
    severity_exprs = [
        F.when(
            violates_any(rule for rule in rules if rule.severity == severity), severity
        )
        for severity in SEVERITIES
    ]
    return flag_rows(df, rules, parent_tables, on_arrival).select(
        *map(column, df.columns),
        concat_matching_names(flags).alias("failed_rules"),
        sum((flag.cast("int") for flag in flags.values()), F.lit(0)).alias(
            "failed_count"
        ),
        F.coalesce(*severity_exprs).alias("worst_severity"),
    )


def flag_counts(rules: Iterable[Rule]) -> list[Column]:
    """Build aggregates over flagged rows: ``total_rows`` and each rule's violation count, named after its flag."""
    counts = [
        F.count_if(column(flag_name(rule))).alias(flag_name(rule)) for rule in rules
    ]
    return [F.count("*").alias("total_rows"), *counts]


def unpivot_flag_counts(counts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Unpivot ``flag_counts`` into ``rule``, ``severity``, ``failed_rows`` and ``status`` per group and rule."""
    total_rows = F.col("total_rows")
    result_structs = []
    for rule in rules:
        failed_rows = column(flag_name(rule))
        has_threshold = rule.kind == Kind.COMPLETENESS
        passed = (
            rounded_ratio(total_rows - failed_rows, total_rows, 6) >= rule.min_value
            if has_threshold
            else failed_rows == 0
        )
        result_structs.append(
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.severity).alias("severity"),
                failed_rows.alias("failed_rows"),
                status(passed).alias("status"),
            )
        )
    return counts_df.select("*", F.inline(F.array(*result_structs))).drop(
        *map(flag_name, rules)
    )
