"""Outlier detection: interquartile range (IQR) outlier rates and iterative per-group trimming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.ratios import status, total
from tablegate.functions.values import column, finite_or_null
from tablegate.operators.joins import HotKeys, lookup
from tablegate.operators.quantiles import compute_distribution, compute_quantiles
from tablegate.operators.stacking import fill_missing_refs, stack_columns
from tablegate.runtime.frames import Tables, union_all
from tablegate.runtime.workspace import materialize_counting

# Tolerance that keeps floating-point error from turning a value exactly on a bound into an outlier.
MARGIN = 1e-9


def compute_outlier_rates(
    tables: Tables,
    refs: Sequence[str],
    iqr_multiplier: float = 1.5,
    max_rate: float = 0.01,
) -> DataFrame:
    """Compute each column's fraction of finite values more than ``iqr_multiplier`` IQRs outside the exact quartiles."""
    distribution_df = compute_distribution(
        stack_columns(tables, refs), finite_or_null(F.col("value")), ["column_ref"]
    )
    # Safe to broadcast: one row per column, regardless of table size.
    quartiles_df = F.broadcast(
        compute_quantiles(distribution_df, {"q1": 0.25, "q3": 0.75}, ["column_ref"])
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_outlier = (value < q1 - iqr_multiplier * (q3 - q1) - MARGIN) | (
        value > q3 + iqr_multiplier * (q3 - q1) + MARGIN
    )
    outlier_count = total(F.when(is_outlier, F.col("frequency")))
    joined_df = distribution_df.join(quartiles_df, "column_ref")
    stats_df = joined_df.groupBy("column_ref").agg(
        F.sum("frequency").alias("value_count"),
        F.max(q1).alias("q1"),
        F.max(q3).alias("q3"),
        outlier_count.alias("outlier_rows"),
        (outlier_count / F.sum("frequency")).alias("outlier_rate"),
    )
    rates_df = fill_missing_refs(
        stats_df, refs, ["value_count", "outlier_rows", "outlier_rate"]
    )
    return rates_df.withColumn("status", status(F.col("outlier_rate") <= max_rate))


def trim_log_outliers(
    df: DataFrame,
    group_column: str,
    value_column: str,
    max_stddevs: float = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Iteratively trim log-scale outliers and return the range of positive values remaining in each non-null group.

    Each pass removes values more than ``max_stddevs`` population standard deviations from the mean of those remaining.
    Returns ``start_rows``, ``kept_rows``, ``passes``, ``lowest_kept``, ``highest_kept`` and ``geometric_mean``.

    A group's remaining values always form an interval, so each pass stores one row per group and never rewrites
    the values. A group converges, and skips later passes, once its minimum and maximum are both within bounds.
    """
    values_df = (
        df.select(group_column, finite_or_null(column(value_column)).alias("value"))
        .dropna()
        .where("value > 0")
    )
    hot_keys = HotKeys(values_df, [group_column])

    def is_outlier(column_name: str) -> Column:
        return (
            F.abs(F.ln(column_name) - F.col("mean"))
            > max_stddevs * F.col("deviation") + MARGIN
        )

    has_outliers = is_outlier("lowest_kept") | is_outlier("highest_kept")
    aggregations = [
        F.count("*").alias("kept_rows"),
        F.min("value").alias("lowest_kept"),
        F.max("value").alias("highest_kept"),
        F.avg(F.ln("value")).alias("mean"),
        F.stddev_pop(F.ln("value")).alias("deviation"),
    ]
    stats_df = values_df.groupBy(group_column).agg(
        F.count("*").alias("start_rows"), *aggregations
    )
    converged_dfs = []
    for num_passes in range(max_passes + 1):
        stats_df, unconverged_count = materialize_counting(
            stats_df.withColumn("passes", F.lit(num_passes)), has_outliers
        )
        if not unconverged_count or num_passes == max_passes:
            break
        converged_dfs.append(stats_df.where(~has_outliers))
        candidates_df = lookup(
            values_df,
            stats_df.where(has_outliers),
            [group_column],
            how="inner",
            hot=hot_keys,
        )
        inliers_df = candidates_df.where(
            F.expr("value BETWEEN lowest_kept AND highest_kept") & ~is_outlier("value")
        )
        stats_df = inliers_df.groupBy(group_column, "start_rows").agg(*aggregations)
    return (
        union_all([*converged_dfs, stats_df])
        .withColumn("geometric_mean", F.exp("mean"))
        .drop("mean", "deviation")
    )
