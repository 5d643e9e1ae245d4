"""Quality trends across standard runs. Every check is attributed to the start time of its run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.functions.parsing import full_match_or_null
from tablegate.functions.ratios import total
from tablegate.functions.times import as_date, seconds_between
from tablegate.operators import scoring
from tablegate.operators.timeline import incidents, get_results_with_run_time
from tablegate.rules import CRITICAL, WARNING
from tablegate.runtime.frames import union_all
from tablegate.sources.history import RunHistory


def quality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series of run count, check count, pass rate and critical failures per dataset."""
    results = get_results_with_run_time(RunHistory(spark, data_dir).read())
    return results.groupBy(as_date("run_time").alias("run_date"), "dataset").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("checks"),
        (100 * F.count_if(scoring.passed()) / F.count("*")).alias("pass_rate"),
        F.count_if(scoring.failed_critically()).alias("critical_failures"),
    )


def warning_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean observed value of each warning rule week over week.

    Warnings are non-blocking, so gradual degradation would otherwise go unnoticed. Values that are not unsigned
    decimal numbers are ignored.
    """
    results = get_results_with_run_time(
        RunHistory(spark, data_dir).read(), "observed_value"
    ).where(F.col("severity") == WARNING)
    observed_value = full_match_or_null(
        F.col("observed_value"), r"[0-9]+(\.[0-9]+)?"
    ).cast("double")
    weekly_stats = results.groupBy(
        "dataset", "rule", F.trunc(as_date("run_time"), "week").alias("week_start")
    ).agg(
        F.count("*").alias("checks"),
        F.count_if(scoring.failed()).alias("failures"),
        F.avg(observed_value).alias("mean_observed"),
    )
    previous_week = (
        Window.partitionBy("dataset", "rule")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.withColumn(
        "previous_mean", F.max("mean_observed").over(previous_week)
    )


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rule's consecutive failures into incidents, so a root cause is reported once instead of per run.

    A run that omits the rule does not close an incident. ``recovered_at`` is null while the incident is open.
    """
    return incidents(
        get_results_with_run_time(RunHistory(spark, data_dir).read(), "failed_rows")
    ).selectExpr(
        "dataset",
        "rule",
        "start.run_id AS first_run_id",
        "start.run_time AS started_at",
        "failed_runs",
        "peak_failed_rows",
        "recovery.run_time AS recovered_at",
    )


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new failures, ongoing failures and recoveries per run, relative to each rule's previous result.

    A new failure opens an incident, and a recovery closes it.
    """
    results = get_results_with_run_time(
        RunHistory(spark, data_dir).read(), "failed_rows"
    )
    boundaries = incidents(results).select(
        F.posexplode(F.array("start", "recovery")).alias("recovered", "moment")
    )
    transitions = boundaries.dropna().selectExpr(
        "moment.*", "recovered", "1 - recovered AS started"
    )
    failures = results.select(
        "run_id", "run_time", scoring.failed().cast("int").alias("failed")
    )
    return (
        union_all([failures, transitions])
        .groupBy("run_id", "run_time")
        .agg(
            total("started").alias("new_failures"),
            total(F.when(F.col("severity") == CRITICAL, F.col("started"))).alias(
                "new_critical_failures"
            ),
            (total("failed") - total("started")).alias("ongoing_failures"),
            total("recovered").alias("recoveries"),
        )
    )


def rule_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability metrics per rule across all runs to find rules that crash, flap or are slow to recover."""
    rule_keys = ["dataset", "rule"]
    history = (
        RunHistory(spark, data_dir)
        .read()
        .withColumn("crashed", F.col("observed_value") == "exception")
    )
    results = get_results_with_run_time(
        history, "failed_rows", "crashed", "duration_ms"
    )
    check_stats = results.groupBy(*rule_keys).agg(
        F.count("*").alias("checks"),
        F.avg(scoring.failed().cast("int")).alias("failure_rate"),
        F.count_if("crashed").alias("crashes"),
        F.avg("duration_ms").alias("mean_duration_ms"),
    )
    seconds_to_recovery = seconds_between(
        F.col("start.run_time"), F.col("recovery.run_time")
    )
    incidents_by_rule = incidents(results).groupBy(*rule_keys)
    incident_stats = incidents_by_rule.agg(
        F.count("*").alias("incidents"),
        F.max("failed_runs").alias("longest_incident"),
        (F.avg(seconds_to_recovery) / 3600).alias("mean_hours_to_recovery"),
    )
    return check_stats.join(incident_stats, rule_keys, "left").fillna(
        0, ["incidents", "longest_incident"]
    )
