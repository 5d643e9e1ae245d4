"""Check result history: run timestamps and failure incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.parsing import parse_utc_time
from tablegate.operators.joins import HotKeys, lookup
from tablegate.operators.ordering import add_running_totals
from tablegate.operators.scoring import failed

RESULT_KEY = ("run_id", "dataset", "rule")


def deduplicate_results(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct results with their status, severity and ``columns``, so a run stored twice counts once."""
    return history_df.select(*RESULT_KEY, "status", "severity", *columns).distinct()


def get_results_with_run_time(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated results with ``run_time``, the run's earliest parseable ``executed_at`` in UTC.

    Runs without a parseable timestamp cannot be ordered and are dropped.
    """
    run_times_df = (
        history_df.groupBy("run_id")
        .agg(F.min(parse_utc_time(F.col("executed_at"))).alias("run_time"))
        .dropna()
    )
    results_df = deduplicate_results(history_df, *columns)
    return lookup(
        results_df,
        run_times_df,
        ["run_id"],
        how="inner",
        hot=HotKeys(history_df, ["run_id"]),
    )


def incidents(results_df: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive failures of a rule.

    Expects the output of ``get_results_with_run_time``, including ``failed_rows``. The ``start`` and ``recovery``
    structs hold the ``run_time``, ``run_id`` and ``severity`` of the first failure and of the result that ended the
    incident, if any.

    This is a gaps-and-islands problem: an incident's failures share their count of prior successes only with its
    recovery, so a running count and one aggregation find all incidents.
    """
    rule_key = ["dataset", "rule"]
    flagged_df = results_df.withColumn("successes", (~failed()).cast("int"))
    running_totals_df = add_running_totals(
        flagged_df, rule_key, ["run_time", "run_id"], ["successes"]
    )
    run_info = F.struct("run_time", "run_id", "severity")
    islands_df = running_totals_df.groupBy(
        *rule_key, F.expr("successes_so_far - successes AS series")
    ).agg(
        F.min(F.when(failed(), run_info)).alias("start"),
        F.count_if(failed()).alias("failed_runs"),
        F.max(F.when(failed(), F.col("failed_rows"))).alias("peak_failed_rows"),
        F.min(F.when(~failed(), run_info)).alias("recovery"),
    )
    return islands_df.where("failed_runs > 0").drop("series")
