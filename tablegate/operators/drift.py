"""Measure month-over-month drift in a column's distribution.

Both operators expect ``month_start`` (the first day of the month) and ``value`` columns. A month is reported
only if both it and the previous calendar month have rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.operators.ordering import add_running_totals


def _with_previous_month_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows per month and value, for that month (``now``) and the previous month (``before``)."""
    counts_df = df.groupBy(*group_cols, "month_start", "value").count()
    expand_months_sql = """inline(array(
        struct(month_start, count AS now, 0L AS before),
        struct(add_months(month_start, 1) AS month_start, 0L AS now, count AS before)))"""
    grouped = counts_df.select(*group_cols, "value", F.expr(expand_months_sql)).groupBy(
        *group_cols, "month_start", "value"
    )
    return grouped.agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def compute_categorical_drift(df: DataFrame) -> DataFrame:
    """Compute the total variation ``distance`` from the previous month's distribution, per ``column_ref`` and month."""
    counts_df = _with_previous_month_counts(df, ["column_ref"]).withColumn(
        "month", F.struct("column_ref", "month_start")
    )
    # Safe to broadcast: one row per column and calendar month, regardless of table size.
    totals_df = F.broadcast(
        counts_df.groupBy("month").agg(
            F.sum("now").alias("row_count"), F.sum("before").alias("earlier")
        )
    )
    comparable_df = counts_df.join(totals_df, "month").where(
        "row_count > 0 AND earlier > 0"
    )
    return comparable_df.groupBy("column_ref", "month_start", "row_count").agg(
        F.count_if(F.col("before") == 0).alias("new_categories"),
        F.expr("least(sum(abs(now / row_count - before / earlier)) / 2, 1)").alias(
            "distance"
        ),
    )


def compute_numeric_drift(df: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov ``distance`` between consecutive months, ignoring nulls."""
    counts_df = _with_previous_month_counts(df.where("value IS NOT NULL"), [])
    cumulative_df = add_running_totals(
        counts_df, ["month_start"], ["value"], ["now", "before"]
    )
    by_month = cumulative_df.where("now_total > 0 AND before_total > 0").groupBy(
        "month_start",
        F.col("now_total").alias("value_count"),
        F.col("before_total").alias("previous_count"),
    )
    return by_month.agg(
        F.expr("max(abs(now_so_far / now_total - before_so_far / before_total))").alias(
            "distance"
        )
    )
