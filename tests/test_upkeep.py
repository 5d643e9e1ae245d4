"""Tests for quarantine replay, history backfill, contract migration and file compaction."""

from dataclasses import replace
from datetime import datetime

import pytest

from tablegate import rules, shop
from tablegate.contracts import ColumnContract, Contract, get_min_required_version
from tablegate.operators.checks import build_daily_check_results
from tablegate.plans.layers import replay
from tablegate.plans.layers.migration import migrate, store_version
from tablegate.plans.layers.upkeep import compact_bronze_table
from tablegate.runtime.files import StoragePath
from tablegate.sources.tables import append_table, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    stopping_at,
)

INGEST_LOG_SCHEMA = "ingest_seq bigint, ingested_at timestamp_ntz"
DAYS = [datetime(2025, 1, day) for day in (1, 2, 3)]


def test_repeated_quarantine_replay_preserves_all_input_rows(
    spark, awkward_shop, tmp_path
):
    job = replay.replay_quarantine
    for replay_only in (False, False, True):
        assert_matches_sql(
            job(spark, awkward_shop, str(tmp_path), replay_only), job, awkward_shop
        )
    for dataset, df in shop.read_bronze_layer(spark, awkward_shop, *shop.FACTS).items():
        assert_same_rows(
            collect_sorted_rows(
                read_table(spark, str(tmp_path), f"admitted_{dataset}"), *df.columns
            ),
            collect_sorted_rows(df),
        )


def test_replay_interrupted_after_releasing_rows_creates_no_duplicates(
    spark, table, tmp_path
):
    child_rows = [(1, 1, DAYS[1]), (2, 2, DAYS[1]), (2, 2, DAYS[1]), (3, 3, DAYS[1])]
    parent_rows = [(1, 1, DAYS[1]), (2, 2, DAYS[2])]
    tables = {
        "child": table(f"id int, {INGEST_LOG_SCHEMA}", *child_rows),
        "parent": table(f"id int, {INGEST_LOG_SCHEMA}", *parent_rows),
    }
    suite = [
        rules.foreign_key("child", "id", "parent").named("link"),
        rules.positive("child", "absent"),
    ]
    row_store = replay.ValidatedRowStore(spark, str(tmp_path), "child", tables, suite)
    row_store.screen()
    with stopping_at(replay, "write_table"):
        row_store.replay()
    row_store.replay()
    assert collect_sorted_rows(
        row_store.read(), "id", "rules_before", "rules_after", "destination"
    ) == [
        (1, "", "", "accepted"),
        (2, "link", "", "accepted"),
        (2, "link", "", "accepted"),
        (3, "link", "link", "quarantine"),
    ]


def test_daily_check_results_reflect_late_arriving_parents_and_duplicates(table):
    tables = {
        "child": table(
            f"id int, {INGEST_LOG_SCHEMA}", (7, 1, DAYS[0]), (7, 2, DAYS[2])
        ),
        "parent": table(f"id int, {INGEST_LOG_SCHEMA}", (7, 1, DAYS[1])),
    }
    suite = [
        rules.foreign_key("child", "id", "parent"),
        rules.unique("child", "id"),
        rules.row_count("parent", 1),
        rules.positive("child", "absent"),
        rules.foreign_key("parent", "id", "child", optional=True),
    ]
    daily_results = collect_sorted_rows(
        build_daily_check_results(tables, suite),
        "position",
        "check_date",
        "total_rows",
        "failed_rows",
    )
    assert [
        [row[2:] for row in daily_results if row[0] == position]
        for position in range(5)
    ] == [
        [(1, 1), (1, 0), (2, 0)],
        [(1, 0), (1, 0), (2, 2)],
        [(0, 1), (1, 0), (1, 0)],
        [(None, 0)] * 3,
        [(1, 0)] * 2,
    ]


STATUS_COLUMN = ColumnContract(
    "status", "string", nullable=False, accepted_values=("new", "old")
)
THINGS_CONTRACT = Contract("things", (STATUS_COLUMN,), version="1.2.3")


@pytest.mark.parametrize(
    "columns, version",
    [
        (
            (
                replace(
                    STATUS_COLUMN,
                    description="How it is.",
                    accepted_values=("old", "new"),
                ),
            ),
            "1.2.4",
        ),
        ((ColumnContract("note", "string"), STATUS_COLUMN), "1.3.0"),
        ((STATUS_COLUMN, ColumnContract("note", "string", nullable=False)), "2.0.0"),
        ((replace(STATUS_COLUMN, nullable=True),), "2.0.0"),
        ((), "2.0.0"),
    ],
)
def test_min_required_version_for_contract_change(columns, version):
    assert (
        get_min_required_version(
            THINGS_CONTRACT, replace(THINGS_CONTRACT, columns=columns)
        )
        == version
    )


def test_migration_revalidates_rows_and_preserves_previous_version(
    spark, table, tmp_path
):
    output_dir = str(tmp_path)
    stored_df = store_version(
        table("status string", "new", "new", "old", "used", None, "New"),
        THINGS_CONTRACT,
        output_dir,
    )
    original_rows = collect_sorted_rows(stored_df)
    new_contract = Contract(
        "things",
        (
            replace(STATUS_COLUMN, accepted_values=("new", "used")),
            ColumnContract("size", "int32"),
        ),
    )
    with pytest.raises(ValueError, match="demand version 2.0.0"):
        migrate(
            stored_df,
            THINGS_CONTRACT,
            replace(new_contract, version="1.10.0"),
            output_dir,
        )
    report = migrate(
        stored_df, THINGS_CONTRACT, replace(new_contract, version="2.0.0"), output_dir
    )
    assert (
        list(report.values()) == ["2.0.0", 2, 1, 1, 2, 3]
        and collect_sorted_rows(stored_df) == original_rows
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/contracted_things/2.0.0/accepted=false")
    ) == [
        ("New", "status", None),
        ("old", "status", None),
        (None, "status", None),
    ]


@pytest.fixture
def fragmented(spark, tmp_path):
    """Append three batches to each of four daily partitions. The first partition is large."""
    ingest_date_expr = (
        "date_add(DATE '2025-01-01', if(id < 90, 1 + id div 30, 0)::int) AS ingest_date"
    )
    df = spark.range(6000).selectExpr("id", "sha(id::string) AS text", ingest_date_expr)
    for batch_index in range(3):
        append_table(
            df.where(f"id % 3 = {batch_index}"), str(tmp_path), ["ingest_date"]
        )
    return df


def test_closed_partitions_are_compacted_to_target_size_once(
    spark, fragmented, tmp_path
):
    report_df = compact_bronze_table(spark, str(tmp_path), target_bytes=200_000)
    assert [row[1:] for row in collect_sorted_rows(report_df)] == [
        (True, 5910, 5910, 3, 2),
        (True, 30, 30, 3, 1),
        (True, 30, 30, 3, 1),
        (False, 30, 30, 3, 3),
    ]
    compacted_files = list_data_files(tmp_path)
    compact_bronze_table(spark, str(tmp_path), target_bytes=200_000)
    assert list_data_files(tmp_path) == compacted_files and collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(fragmented)


@pytest.mark.parametrize("call", [1, 2, 4])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, tmp_path, call
):
    with stopping_at(StoragePath, "rename", call):
        compact_bronze_table(spark, str(tmp_path))
    assert collect_sorted_rows(
        compact_bronze_table(spark, str(tmp_path)), "files_after"
    ) == [(1,), (1,), (1,), (3,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(fragmented)
