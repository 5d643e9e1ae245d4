"""Lightweight statistical models for cases that fixed rules miss.

Fitting is distributed, and scoring is a plain column expression. Only a few parameters are collected to the
driver. They are either exact order statistics or rounded, so the fitted model does not depend on row order.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.values import finite_or_null
from tablegate.operators.joins import HotKeys, lookup
from tablegate.runtime.sizes import coalesce_for_sketching
from tablegate.runtime.workspace import materialize


def safe_log(value: Column) -> Column:
    """Return the natural logarithm of finite, positive values, and null otherwise."""
    return F.ln(finite_or_null(value))


def signed_log(value: Column) -> Column:
    """Apply a signed log transform that supports zero and negative values. NaN and infinity become null."""
    return F.signum(value) * F.log1p(F.abs(finite_or_null(value).cast("double")))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given bounds, preserving nulls."""
    return F.when(
        F.isnotnull(value),
        F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound)),
    )


def log_quantiles(log_value: Column, probabilities: float | Sequence[float]) -> Column:
    """Aggregate a log-scale column into quantiles, accurate to about 1% on the original scale.

    Rounding the logarithms to two decimal places limits their cardinality, which bounds the
    aggregation buffer regardless of group size.
    """
    return F.percentile(F.rint(log_value * 100) / 100, probabilities)


def fit_logistic(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    reg_param: float = 0.001,
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as an expression over the features' inputs.

    Features must be finite. If either class is absent from the training data, every row gets the smoothed base rate.
    """
    feature_vector = array_to_vector(F.array(*features).cast("array<double>"))
    assembled_df = materialize(
        training_df.select(
            feature_vector.alias("features"), label.cast("double").alias("label")
        )
    )
    row_count, positive_count = assembled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 3))
    model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(assembled_df)
    terms = (
        feature * round(float(weight), 5)
        for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 5)))))


def fit_anomaly_score(
    df: DataFrame,
    features: Sequence[Column],
    min_scale: float = 0.05,
    null_deviation: float = 2.0,
) -> Column:
    """Fit an unsupervised anomaly score on log-scale features. The score is finite and non-negative.

    Each feature is centered on its median and scaled by the distance to its 5th or 95th percentile, whichever is
    on the same side. Per-feature scores are summed, using heavy tails so that no single feature dominates. A null
    feature is assigned a scaled deviation of ``null_deviation``.
    """
    feature_quantiles = (
        coalesce_for_sketching(df)
        .agg(*(log_quantiles(feature, [0.05, 0.5, 0.95]) for feature in features))
        .first()
    )
    score = F.lit(0.0)
    for feature, quantiles in zip(features, feature_quantiles):
        if quantiles is not None:
            p05, median, p95 = quantiles
            scale = F.when(feature < median, max(median - p05, min_scale)).otherwise(
                max(p95 - median, min_scale)
            )
            score += F.log1p(
                F.coalesce((feature - median) / scale, F.lit(null_deviation)) ** 4
            )
    return score


def with_group_medians(
    df: DataFrame,
    training_df: DataFrame,
    group_by: Sequence[str],
    targets: Mapping[str, Column],
    prior_weight: int = 3,
) -> DataFrame:
    """Add each log-scale target's smoothed group median, computed from ``training_df`` and named as in ``targets``.

    ``group_by`` is ordered from coarse to fine. Each group's median is shrunk toward its parent group's estimate,
    which counts as ``prior_weight`` rows, so small or unseen groups fall back on the parent.
    """
    aggregations = [
        F.struct(
            F.count(target).alias("rows"), log_quantiles(target, 0.5).alias("median")
        ).alias(f"_{name}")
        for name, target in targets.items()
    ]
    rollup_df = materialize(
        training_df.rollup(*group_by).agg(
            F.grouping_id().alias("_left_out"), *aggregations
        )
    )
    stats_columns = [f"_{name}" for name in targets]

    def get_level_stats(depth: int) -> DataFrame:
        return rollup_df.where(
            F.col("_left_out") == 2 ** (len(group_by) - depth) - 1
        ).select(*group_by[:depth], *stats_columns)

    global_stats = get_level_stats(0).first()
    estimates_df = df.withColumns(
        {
            name: F.lit(global_stats and global_stats[stats_column]["median"]).cast(
                "double"
            )
            for name, stats_column in zip(targets, stats_columns)
        }
    )
    smoothed_medians = {}
    for name, stats_column in zip(targets, stats_columns):
        group_size = F.col(stats_column)["rows"]
        median = F.col(stats_column)["median"]
        smoothed_medians[name] = F.coalesce(
            (group_size * median + prior_weight * F.col(name))
            / (group_size + prior_weight),
            name,
        )
    for depth in range(1, len(group_by) + 1):
        joined_df = lookup(
            estimates_df,
            get_level_stats(depth),
            group_by[:depth],
            null_matches=True,
            hot=HotKeys(df, group_by[:depth]),
        )
        estimates_df = joined_df.withColumns(smoothed_medians).drop(*stats_columns)
    return estimates_df
