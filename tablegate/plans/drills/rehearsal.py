"""End-to-end test run of the build on a corrupted copy of the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators import scoring
from tablegate.operators.fingerprint import fingerprint_tables
from tablegate.plans.drills.planting import corrupt_layer
from tablegate.plans.gold.metrics import compute_key_metrics, store_summary
from tablegate.plans.gold.repair import build_gold
from tablegate.plans.validation.runs import audit_tables, layer_and_rules
from tablegate.runtime.frames import held
from tablegate.runtime.session import parallel_map, run_in_parallel
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.tables import write_csv


def full_build_rehearsal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Run the full build on a corrupted copy of the bronze layer to validate a change before release.

    Both layers, the defect log and the audit are written under ``rehearsal/``. The result has one row per dataset:
    the repair ledger, the injected defect count, the audit results, and a gold table digest that is identical
    across runs with the same seed. The JSON summary contains those rows and the key business metrics.
    """
    target_dir = f"{resolve_output_dir(spark, output_dir)}/rehearsal"
    source_tables, audit_rules = layer_and_rules(spark, data_dir, "audit")
    bronze, log_df = corrupt_layer(spark, source_tables, target_dir, seed)

    def export_csv(dataset: str) -> None:
        write_csv(bronze[dataset], f"{target_dir}/csv/bronze_{dataset}", gzip=True)

    (gold, ledger_df), audit_df, _ = run_in_parallel(
        spark,
        lambda: build_gold(spark, bronze, target_dir),
        lambda: audit_tables(spark, bronze, audit_rules, target_dir),
        lambda: parallel_map(spark, bronze, export_csv),
    )

    defect_counts_df = log_df.groupBy("dataset").agg(
        F.count("*").alias("planted_defects")
    )
    audit_summary_df = audit_df.groupBy("dataset").agg(
        F.count("*").alias("audit_checks"),
        F.count_if(scoring.failed()).alias("audit_failures"),
        F.count_if(scoring.failed_critically()).alias("critical_failures"),
        scoring.pass_rate().alias("audit_pass_rate"),
    )
    digests_df = fingerprint_tables(gold, "dataset").selectExpr(
        "dataset", "digest AS gold_digest"
    )
    report_df = ledger_df
    for stats_df in (defect_counts_df, audit_summary_df, digests_df):
        report_df = report_df.join(stats_df, "dataset", "left")
    summary_df, metrics_df = run_in_parallel(
        spark,
        lambda: held(report_df.fillna(0)),
        lambda: held(compute_key_metrics(bronze, gold["orders"], gold["payments"])),
    )
    dataset_summaries = summary_df.agg(
        F.array_sort(F.collect_list(F.struct("*")))
    ).scalar()
    store_summary(
        metrics_df.select(
            F.lit(seed).alias("seed"), "*", dataset_summaries.alias("datasets")
        ),
        target_dir,
    )
    return summary_df
