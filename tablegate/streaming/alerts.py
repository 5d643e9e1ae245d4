"""Track the current state of each rule from check results that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.parsing import parse_utc_time
from tablegate.functions.times import year_month_number
from tablegate.functions.values import holds
from tablegate.operators.duplicates import keep_first
from tablegate.operators.joins import lookup
from tablegate.operators.records import RUN_SCHEMA
from tablegate.operators.scoring import failed
from tablegate.rules import CRITICAL, ERROR
from tablegate.runtime.frames import union_all
from tablegate.runtime.workspace import materialize, resolve_output_dir
from tablegate.sources.history import RunHistory
from tablegate.sources.merged import MergedTable
from tablegate.streaming.feeds import (
    FILES_PER_BATCH,
    append_batch,
    drain,
    read_batches,
    read_parquet_stream,
)

_RULE_KEY = ("dataset", "rule")
_RESULT_COLUMNS = ("checked_at", "run_id", "status", "severity")
_LOG_SCHEMA = """dataset string, rule string, checked_at timestamp_ntz, run_id string, status string, severity string,
    month int"""
_STATE_SCHEMA = """dataset string, rule string, results_seen bigint, consecutive_failures bigint,
    last struct<checked_at: timestamp_ntz, run_id: string, status: string, severity: string>"""


def _compute_state_changes(recent_entries: DataFrame, batch_id: int) -> DataFrame:
    """Compute a batch's state change for each rule, using log entries from the batch's earliest month onward.

    If those entries include a success, the failures after it form the entire streak and ``recounted`` is true.
    Otherwise the streak began earlier, and only the batch's new failures should be added to it.
    """
    is_new = (F.min("batch_id") == batch_id).alias("is_new")
    results = materialize(
        recent_entries.groupBy(*_RULE_KEY, *_RESULT_COLUMNS).agg(is_new)
    )
    result_struct = F.struct(*_RESULT_COLUMNS)
    last_successes = (
        results.where(~failed())
        .groupBy(*_RULE_KEY)
        .agg(F.max(result_struct).alias("last_success"))
    )
    in_failure_streak = F.coalesce(result_struct > F.col("last_success"), "is_new")
    return (
        lookup(results, last_successes, _RULE_KEY)
        .groupBy(*_RULE_KEY)
        .agg(
            F.count_if("is_new").alias("results_seen"),
            F.count_if(in_failure_streak).alias("consecutive_failures"),
            F.max(result_struct).alias("last"),
            F.max(F.isnotnull("last_success")).alias("recounted"),
        )
    )


def _apply_changes(rows: DataFrame) -> DataFrame:
    recounted_failures = F.max(
        F.when(holds(F.col("recounted")), F.col("consecutive_failures"))
    )
    return rows.groupBy(*_RULE_KEY).agg(
        F.sum("results_seen").alias("results_seen"),
        F.coalesce(recounted_failures, F.sum("consecutive_failures")).alias(
            "consecutive_failures"
        ),
        F.max("last").alias("last"),
    )


def _latest_states(rows: DataFrame) -> DataFrame:
    return keep_first(rows, _RULE_KEY, [F.desc("results_seen")])


def stream_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the ``rule_states`` table and return each rule's state with a next action based on its severity.

    Late results are applied in event-time order. Only log partitions from the late result's month onward are read.
    """
    output_root = resolve_output_dir(spark, output_dir)
    log_path = f"{output_root}/rule_results"
    states = MergedTable(
        spark, f"{output_root}/rule_states", _STATE_SCHEMA, _latest_states
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = batch_df.withColumn(
            "checked_at", parse_utc_time(F.col("executed_at"))
        ).dropna(subset="checked_at")
        month = year_month_number("checked_at").alias("month")
        append_batch(
            parsed_df.select(*_RULE_KEY, *_RESULT_COLUMNS, month),
            log_path,
            batch_id,
            "month",
        )
        entries = read_batches(spark, log_path, _LOG_SCHEMA)
        (first_month,) = (
            entries.where(F.col("batch_id") == batch_id).agg(F.min("month")).first()
        )
        if first_month is not None:
            changes = _compute_state_changes(
                entries.where(F.col("month") >= first_month), batch_id
            )
            states.merge(_apply_changes(union_all([states.read(), changes])), batch_id)

    results = read_parquet_stream(
        spark, RunHistory(spark, data_dir).pattern(), RUN_SCHEMA, files_per_batch
    )
    drain(results, f"{output_root}/checkpoints/rule_states", process_batch)

    severity = F.col("last.severity")
    action = (
        F.when(F.col("consecutive_failures") == 0, "none")
        .when(severity == CRITICAL, "block")
        .when(severity == ERROR, "fix")
        .otherwise("watch")
    )
    return states.read().select(
        *_RULE_KEY,
        "results_seen",
        *(
            F.col("last")[name].alias(f"last_{name}")
            for name in ("run_id", "status", "checked_at")
        ),
        "consecutive_failures",
        action.alias("next_action"),
    )
