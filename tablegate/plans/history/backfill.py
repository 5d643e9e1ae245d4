"""Backfill a suite's run history for the days before it was first run."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.checks import build_daily_check_results
from tablegate.operators.records import to_multi_run_records
from tablegate.plans.validation.runs import layer_and_rules
from tablegate.runtime.workspace import materialize, resolve_output_dir
from tablegate.sources.history import RunHistory


def backfill_run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the standard suite against the bronze layer as of the end of each day's loads.

    Each day is appended to the history as one run. The run id contains the date and a hash of the rules, so the
    backfill is idempotent, while a changed suite produces new runs.
    """
    tables, rules = layer_and_rules(spark, data_dir, "standard")
    results = materialize(build_daily_check_results(tables, rules))
    suite_hash = hashlib.sha256(repr(rules).encode()).hexdigest()[:8]
    run_id = F.date_format("check_date", f"'backfill_'yyyyMMdd'_{suite_hash}'")
    records = to_multi_run_records(
        results, run_id, F.date_format("check_date", "yyyy-MM-dd'T23:59:59+00:00'")
    )
    RunHistory(spark, resolve_output_dir(spark, output_dir)).append(
        records.withColumn("layer", F.lit("bronze"))
    )
    return results.select(
        "check_date",
        "rule_id",
        "dataset",
        "rule",
        "severity",
        "status",
        "total_rows",
        "failed_rows",
    )
