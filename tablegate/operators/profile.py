"""Column profiling: completeness, uniqueness, skew, range and rare categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from tablegate.functions.ratios import status, total
from tablegate.operators.stacking import (
    fill_missing_refs,
    list_columns,
    stack_columns,
    value_counts,
)
from tablegate.runtime.frames import (
    Tables,
    get_tables_session,
    create_small_df,
    union_all,
)

_PROFILE_SCHEMA = """column_ref string, total_rows bigint, missing_rows bigint, distinct_values bigint, top_value_rows bigint,
    min_number double, max_number double, min_time timestamp_ntz, max_time timestamp_ntz, max_length int"""


def profile_columns(tables: Tables) -> DataFrame:
    """Compute an exact profile of each business column in the tables.

    ``distinct_values`` and ``top_value_rows`` exclude nulls. The range is reported as ``min_number`` and
    ``max_number``, as ``min_time`` and ``max_time``, or as ``max_length``, depending on the column's type.
    """
    profiles = union_all(
        [
            create_small_df(get_tables_session(tables), [], _PROFILE_SCHEMA),
            *map(_aggregate_profiles, value_counts(tables)),
        ]
    )
    named_profiles = (
        list_columns(tables)
        .join(profiles, "column_ref", "left")
        .drop("column_ref", "position", "stored_type")
    )
    return named_profiles.fillna(
        0, ["total_rows", "missing_rows", "distinct_values", "top_value_rows"]
    )


def _aggregate_profiles(counts: DataFrame) -> DataFrame:
    bounds = {"min": F.min("value"), "max": F.max("value")}
    match counts.schema["value"].dataType:
        case NumericType():
            range_aggregations = [
                bound.cast("double").alias(f"{prefix}_number")
                for prefix, bound in bounds.items()
            ]
        case TimestampNTZType() | TimestampType():
            range_aggregations = [
                bound.cast("timestamp_ntz").alias(f"{prefix}_time")
                for prefix, bound in bounds.items()
            ]
        case StringType():
            range_aggregations = [F.max(F.length("value")).alias("max_length")]
        case _:
            range_aggregations = []
    row_count = F.col("rows")
    is_null = F.isnull("value")
    return counts.groupBy("column_ref").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(F.when(is_null, row_count)).alias("missing_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(~is_null, row_count)).alias("top_value_rows"),
        *range_aggregations,
    )


def rare_categories(
    tables: Tables,
    refs: Sequence[str],
    rare_threshold: float = 0.01,
    max_rate: float = 0.01,
) -> DataFrame:
    """Count each column's values in categories with a relative frequency below ``rare_threshold``, and add a status.

    Categories with the same row count are aggregated before the window to keep it small: a column of n values
    has fewer than sqrt(2n) distinct category sizes, regardless of its cardinality.
    """
    category_counts = (
        stack_columns(tables, refs)
        .dropna()
        .groupBy("column_ref", "value")
        .agg(F.count("*").alias("size"))
    )
    histogram_df = category_counts.groupBy("column_ref", "size").agg(
        F.count("*").alias("categories"), F.sum("size").alias("rows")
    )
    shares_df = histogram_df.withColumn(
        "share", F.col("size") / F.sum("rows").over(Window.partitionBy("column_ref"))
    )
    is_rare = F.col("share") < rare_threshold
    stats_df = shares_df.groupBy("column_ref").agg(
        F.sum("rows").alias("value_count"),
        F.sum("categories").alias("categories"),
        F.sum(F.when(is_rare, F.col("categories"))).alias("rare_categories"),
        F.sum(F.when(is_rare, F.col("rows"))).alias("rare_rows"),
        (total(F.when(is_rare, F.col("rows"))) / F.sum("rows")).alias("rare_rate"),
    )
    return fill_missing_refs(stats_df, refs, stats_df.columns[1:]).withColumn(
        "status", status(F.col("rare_rate") <= max_rate)
    )
