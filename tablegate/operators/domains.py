"""Sample the values that violate ``domain`` rules and suggest corrections.

Rules are keyed by ``position``, their index in the suite, so the output can be joined to the suite's results.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions.values import nan_to_null
from tablegate.operators.conditions import (
    violation_condition,
    get_rule_error,
    scope_condition,
)
from tablegate.rules import Kind, Rule
from tablegate.runtime.frames import (
    Tables,
    get_tables_session,
    create_small_df,
    union_all,
)


def invalid_values(tables: Tables, rules: Mapping[int, Rule]) -> DataFrame:
    """Return each distinct ``invalid_value`` per valid domain rule, with its ``value_rows`` and ``first_seq``.

    Each row includes the rule's ``position``, ``rule_id``, ``dataset``, ``column_name`` and ``allowed`` values.
    """
    spark = get_tables_session(tables)
    exprs_by_dataset = defaultdict(list)
    rule_metadata = []
    for position, rule in rules.items():
        if rule.kind == Kind.DOMAIN and get_rule_error(rule, tables) is None:
            df = tables[rule.dataset]
            value_struct = F.struct(
                F.lit(position),
                nan_to_null(df, rule.columns[0]).cast("string").alias("value"),
            )
            exprs_by_dataset[rule.dataset].append(
                F.when(
                    scope_condition(rule, df) & violation_condition(rule, df),
                    value_struct,
                )
            )
            rule_metadata.append(
                (
                    position,
                    rule.rule_id,
                    rule.dataset,
                    rule.columns[0],
                    list(map(str, rule.allowed)),
                )
            )

    violation_dfs = [
        create_small_df(
            spark, [], "position int, invalid_value string, ingest_seq bigint"
        )
    ]
    for dataset, exprs in exprs_by_dataset.items():
        df = tables[dataset].where(F.isnotnull(F.coalesce(*exprs)))
        seq_cols = [name for name in df.columns if name == "ingest_seq"]
        violation_dfs.append(
            df.select(
                *seq_cols, F.inline(F.array(*exprs)).alias("position", "invalid_value")
            )
        )
    grouped = (
        union_all(violation_dfs)
        .dropna(subset="position")
        .groupBy("position", "invalid_value")
    )
    counts_df = grouped.agg(
        F.min("ingest_seq").alias("first_seq"), F.count("*").alias("value_rows")
    )
    schema = "position int, rule_id bigint, dataset string, column_name string, allowed array<string>"
    # The metadata has one row per rule, so it is safe to broadcast.
    return counts_df.join(
        F.broadcast(create_small_df(spark, rule_metadata, schema)), "position"
    )


def first_invalid_values(
    tables: Tables, rules: Mapping[int, Rule], limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` invalid values per rule, ordered by ``ingest_seq`` if present, otherwise by value.

    The limit is applied in each task before the shuffle, regardless of the number of distinct values.
    """
    window = Window.partitionBy("position").orderBy("first_seq", "invalid_value")
    ranked_df = invalid_values(tables, rules).withColumn(
        "sample_rank", F.row_number().over(window)
    )
    return ranked_df.where(F.col("sample_rank") <= limit)


def suggest_corrections(invalid_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Add the closest allowed value (``suggestion``) and its Levenshtein distance (``edits``) to ``invalid_values``.

    Case and surrounding spaces are ignored. No suggestion is made if the distance exceeds ``max_distance`` or is
    at least half the length of the allowed value.
    """
    normalized_value = F.lower(F.trim("invalid_value"))

    def score_candidate(allowed_value: Column) -> Column:
        distance = F.levenshtein(normalized_value, F.lower(allowed_value), max_distance)
        is_match = (distance >= 0) & (2 * distance < F.length(allowed_value))
        return F.when(
            is_match,
            F.struct(distance.alias("edits"), allowed_value.alias("suggestion")),
        )

    nearest_df = invalid_df.withColumn(
        "nearest", F.array_min(F.transform("allowed", score_candidate))
    )
    return nearest_df.select(*invalid_df.columns, "nearest.suggestion", "nearest.edits")
