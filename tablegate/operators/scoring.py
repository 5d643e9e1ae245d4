"""Data quality scores: the percentage of checks that passed, weighted by severity, with no partial credit."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.ratios import (
    FAIL,
    HALF_EVEN,
    PASS,
    Rounding,
    percentage,
    total,
)
from tablegate.rules import CRITICAL

Weights = Mapping[str, float]

# Check weights by severity.
DEFAULT_WEIGHTS: Weights = {"critical": 5, "error": 3, "warning": 1}


def passed() -> Column:
    return F.col("status") == PASS


def failed() -> Column:
    return F.col("status") == FAIL


def failed_critically() -> Column:
    return failed() & (F.col("severity") == CRITICAL)


def weight(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return a check result's weight, defaulting to 1 for severities not in ``weights``."""
    severity = F.col("severity")
    return F.coalesce(
        *(F.when(severity == name, value) for name, value in weights.items()), F.lit(1)
    )


def score(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return the aggregate score from 0 to 100, rounded to two decimal places, or 0 if there are no checks."""
    return percentage(F.sum(F.when(passed(), weight(weights))), F.sum(weight(weights)))


def pass_rate(rounding: Rounding = HALF_EVEN) -> Column:
    """Return the aggregate percentage of checks that passed, unweighted and rounded to two decimal places."""
    return percentage(F.count_if(passed()), F.count("*"), rounding)


def status_counts() -> list[Column]:
    """Return the aggregate expressions ``checks``, ``passed``, ``failed`` and ``critical_failures``."""
    return [
        F.count("*").alias("checks"),
        F.count_if(passed()).alias("passed"),
        F.count_if(failed()).alias("failed"),
        F.count_if(failed_critically()).alias("critical_failures"),
    ]


def score_results(
    results_df: DataFrame,
    by: Sequence[str] = ("dataset",),
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute the ``score`` and ``status_counts`` per group of results. An empty ``by`` gives the global score."""
    return results_df.groupBy(*by).agg(score(weights).alias("score"), *status_counts())


def summarize(
    results_df: DataFrame, by: Sequence[str] = (), weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute summary metrics for each group of results.

    ``global_score`` is weighted across all checks, while ``mean_dataset_score`` weights each dataset equally.
    """
    dataset_stats_df = results_df.groupBy(*by, "dataset").agg(
        *status_counts(),
        F.sum(F.when(passed(), weight(weights))).alias("earned"),
        F.sum(weight(weights)).alias("possible"),
    )
    dataset_score = percentage(F.col("earned"), F.col("possible"))
    return dataset_stats_df.groupBy(*by).agg(
        total("checks").alias("checks"),
        total("failed").alias("failures"),
        total("critical_failures").alias("critical_failures"),
        (total("critical_failures") == 0).alias("gate_passed"),
        percentage(F.sum("earned"), F.sum("possible")).alias("global_score"),
        F.coalesce(F.avg(dataset_score), F.lit(0.0)).alias("mean_dataset_score"),
    )


class CriticalFailures(Exception):
    """Raised when critical checks fail. ``rules`` lists them as ``dataset.rule``."""

    def __init__(self, rules: Sequence[str]):
        super().__init__(f"{len(rules)} critical checks failed: {', '.join(rules)}")
        self.rules = list(rules)


def enforce_quality_gate(results_df: DataFrame) -> None:
    """Raise ``CriticalFailures`` if any critical check in the run failed."""
    critical_failures = (
        results_df.where(failed_critically())
        .select(F.concat_ws(".", "dataset", "rule"))
        .collect()
    )
    if critical_failures:
        raise CriticalFailures(sorted(name for (name,) in critical_failures))
