"""Running totals over groups of any size.

A window function processes an entire group in one task. To avoid that, rows are first range-partitioned
by group and sort order. A window then runs within each partition, offset by the totals of the group's
preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.runtime.workspace import materialize

RANGE_PARTITION_COLUMN = "order_slice"
# Struct of the grouping columns and partition ID. Joining on a struct lets null group keys match.
SORT_KEY_COLUMN = "order_place"


def assign_range_partitions(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add their partition ID.

    The result is materialized because range boundaries are resampled on each execution. Rows that tie on
    ``order_by`` share a partition, so it should be unique within a group.
    """
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            RANGE_PARTITION_COLUMN, F.spark_partition_id()
        )
    )


def compute_partition_totals(
    partitioned_df: DataFrame, group_by: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Compute per group the cumulative sums ``_before`` each partition and at its ``_end``, plus the group ``_total``.

    The window processes one row per group and partition, so it stays small even if one group spans the whole table.
    """
    subtotals_df = partitioned_df.groupBy(*group_by, RANGE_PARTITION_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    group_window = Window.partitionBy(*group_by)
    total_columns = []
    for name in sum_columns:
        cumulative_sum = F.sum(name).over(group_window.orderBy(RANGE_PARTITION_COLUMN))
        total_columns += [
            (cumulative_sum - F.col(name)).alias(f"{name}_before"),
            cumulative_sum.alias(f"{name}_end"),
            F.sum(name).over(group_window).alias(f"{name}_total"),
        ]
    return subtotals_df.select(
        F.struct(*group_by, RANGE_PARTITION_COLUMN).alias(SORT_KEY_COLUMN),
        *total_columns,
    )


def accumulate_partitions(
    partitioned_df: DataFrame,
    totals_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Compute running totals as in ``add_running_totals``, but only for the partitions in ``totals_df``."""
    running_window = (
        Window.partitionBy(SORT_KEY_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_before") + F.sum(name).over(running_window)
        for name in sum_columns
    }
    temp_columns = [
        f"{name}_{suffix}" for name in sum_columns for suffix in ("before", "end")
    ]
    keyed_df = partitioned_df.withColumn(
        SORT_KEY_COLUMN, F.struct(*group_by, RANGE_PARTITION_COLUMN)
    )
    return (
        keyed_df.join(totals_df, SORT_KEY_COLUMN)
        .withColumns(running_totals)
        .drop(SORT_KEY_COLUMN, RANGE_PARTITION_COLUMN, *temp_columns)
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add the group's running total (``_so_far``) and overall total (``_total``) for each of ``sum_columns``."""
    partitioned_df = assign_range_partitions(df, group_by, order_by)
    return accumulate_partitions(
        partitioned_df,
        compute_partition_totals(partitioned_df, group_by, sum_columns),
        group_by,
        order_by,
        sum_columns,
    )
