"""Writes to a small number of partitions stream rows without sorting, so they cannot spill."""

from dataclasses import replace

from tablegate.contracts import ColumnContract, Contract
from tablegate.plans.layers.migration import migrate, store_version
from tablegate.plans.layers.publish import apply_retention
from tests.support import assert_matches_sql
from tests.traffic import finished_stages


def get_write_stage_peak_memory(stages: list) -> set[int]:
    return {stage.peakExecutionMemory() for stage in stages if stage.outputRecords()}


def test_migration_avoids_sorting_and_restores_spark_conf(spark, tmp_path):
    old_contract = Contract(
        "numbers",
        columns=(
            ColumnContract("id", "int64", nullable=False, value_bounds=("value > 9",)),
        ),
    )
    new_contract = replace(
        old_contract,
        version="2.0.0",
        columns=(replace(old_contract.columns[0], value_bounds=("value > 19",)),),
    )
    with finished_stages(spark) as stages:
        report = migrate(
            store_version(spark.range(100), old_contract, str(tmp_path)),
            old_contract,
            new_contract,
            str(tmp_path),
        )
    assert (
        report["accepted_rows"],
        report["expelled_rows"],
        report["still_rejected_rows"],
    ) == (80, 10, 10)
    assert get_write_stage_peak_memory(stages) == {0}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_retention_writes_use_no_execution_memory(spark, awkward_shop):
    with finished_stages(spark) as stages:
        counts_df = apply_retention(spark, awkward_shop)
    assert_matches_sql(counts_df, apply_retention, awkward_shop)
    assert get_write_stage_peak_memory(stages) == {0}
