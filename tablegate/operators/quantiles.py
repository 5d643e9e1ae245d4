"""Exact distributed quantiles. Unlike the built-in ``percentile``, these do not collect a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.operators.ordering import (
    SORT_KEY_COLUMN,
    RANGE_PARTITION_COLUMN,
    accumulate_partitions,
    compute_partition_totals,
    assign_range_partitions,
)


def compute_distribution(
    df: DataFrame,
    value: Column,
    group_by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Return the ``frequency`` of each distinct non-null ``value`` per group, range-partitioned and materialized.

    This is the only pass over ``df``. Quantiles, means and counts beyond a threshold can all be derived from the result.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*group_by, value.cast("double").alias("value")).agg(
        frequency.alias("frequency")
    )
    return assign_range_partitions(
        counts.where("value IS NOT NULL"), group_by, ["value"]
    )


def compute_quantiles(
    distribution_df: DataFrame,
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute per-group quantiles from ``compute_distribution`` output, one column per named probability in [0, 1].

    Quantile p is at zero-based position p(n - 1) of the sorted values, with linear interpolation.
    Only the partitions that contain one of these positions are shuffled and sorted.
    """
    positions = {
        name: f"double({probability!r}) * (frequency_total - 1)"
        for name, probability in probabilities.items()
    }
    contains_quantile = " OR ".join(
        f"(frequency_before <= ceil({position}) AND floor({position}) < frequency_end)"
        for position in positions.values()
    )
    totals_df = compute_partition_totals(
        distribution_df, group_by, ["frequency"]
    ).where(contains_quantile)
    # Safe to broadcast: there are never more IDs than shuffle partitions, regardless of the number of groups.
    partition_ids = F.broadcast(
        totals_df.select(
            F.col(SORT_KEY_COLUMN)[RANGE_PARTITION_COLUMN].alias(RANGE_PARTITION_COLUMN)
        ).distinct()
    )
    cumulative_df = accumulate_partitions(
        distribution_df.join(partition_ids, RANGE_PARTITION_COLUMN, "left_semi"),
        totals_df,
        group_by,
        ["value"],
        ["frequency"],
    )
    return cumulative_df.groupBy(*group_by).agg(
        *(
            _interpolate_quantile(position).alias(name)
            for name, position in positions.items()
        )
    )


def _interpolate_quantile(position: str) -> Column:
    low, high = (
        f"min(value) FILTER (WHERE frequency_so_far > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"if({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"
    )


def median(df: DataFrame, value: Column) -> float | None:
    """Return the exact median of the non-null values, or None if there are none."""
    return compute_quantiles(compute_distribution(df, value), {"median": 0.5}).first()[
        "median"
    ]
