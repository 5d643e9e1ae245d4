"""Quality scores for the stored standard runs. Runs stored more than once are deduplicated."""

from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators import scoring
from tablegate.operators.duplicates import keep_first
from tablegate.operators.timeline import deduplicate_results, get_results_with_run_time
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.history import RunHistory
from tablegate.sources.tables import store_with_csv

# Weights for teams that care mostly about critical rules.
STRICT_WEIGHTS = MappingProxyType({"critical": 10, "error": 2})


def score_history(
    spark: SparkSession, data_dir: str, weights: scoring.Weights = STRICT_WEIGHTS
) -> DataFrame:
    """Return the default ``score`` and a ``custom_score`` based on ``weights`` for each run and dataset.

    Use this to backtest new weights against past runs before adopting them.
    """
    results = deduplicate_results(RunHistory(spark, data_dir).read())
    return results.groupBy("run_id", "dataset").agg(
        scoring.score().alias("score"),
        scoring.score(weights).alias("custom_score"),
        *scoring.status_counts()
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its check and failure counts, quality gate result and two overall scores."""
    return scoring.summarize(
        deduplicate_results(RunHistory(spark, data_dir).read()), by=["run_id"]
    )


def publish_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``latest_scores`` dashboard table with the metrics from each dataset's most recent run."""
    results = get_results_with_run_time(RunHistory(spark, data_dir).read())
    scores = results.groupBy("dataset", "run_id", "run_time").agg(
        F.count("*").alias("checks"),
        scoring.pass_rate().alias("pass_rate"),
        scoring.score().alias("score"),
    )
    latest_scores = keep_first(
        scores, ["dataset"], [F.desc("run_time"), F.desc("run_id")]
    )
    return store_with_csv(
        latest_scores, resolve_output_dir(spark, output_dir), "latest_scores"
    )
