"""The combined history of standard and audit runs. Runs stored more than once are not deduplicated here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.ratios import HALF_UP
from tablegate.operators import scoring
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.history import RunHistory, open_history
from tablegate.sources.tables import read_table


def append_run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the audit runs and the newer standard runs to one history table and return it.

    The standard runs are appended twice to simulate a retry after an interruption; the replay must be a no-op.
    """
    history = RunHistory(spark, resolve_output_dir(spark, output_dir), "run_history")
    audit_runs, standard_runs = (
        read_table(spark, data_dir, name) for name in ("audit_runs", "quality_runs")
    )
    for results in (audit_runs, standard_runs, standard_runs):
        history.append(results)
    return history.read().select(
        *dict.fromkeys(audit_runs.columns + standard_runs.columns)
    )


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, passed and failed check results per dataset across the full history."""
    counts = (
        open_history(spark, data_dir).groupBy("dataset").agg(*scoring.status_counts())
    )
    return counts.drop("critical_failures").orderBy("dataset")


def history_failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recorded failures with their details, ordered by severity (critical first), dataset and rule."""
    failures = open_history(spark, data_dir).where(scoring.failed())
    # Severities sort alphabetically from critical to warning. The partition id spreads a rule's failures across tasks.
    sorted_failures = failures.orderBy(
        "severity", "dataset", "rule", F.spark_partition_id()
    )
    return sorted_failures.select(
        "run_id", "dataset", "rule", "severity", "failed_rows", "detail"
    )


def history_pass_rate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of passed checks per run and dataset, regardless of severity and rounded half up."""
    grouped_results = open_history(spark, data_dir).groupBy("run_id", "dataset")
    return grouped_results.agg(scoring.pass_rate(HALF_UP).alias("pass_rate")).orderBy(
        F.desc("run_id"), "dataset"
    )
