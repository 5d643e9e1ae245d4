"""Tests that the number of aggregation tasks scales with the row count of large batches."""

import pytest
from pyspark.sql import functions as F

from tablegate.operators import grouping
from tablegate.streaming.events import stream_event_dedup
from tablegate.streaming.payments import stream_payment_matching
from tests.support import (
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    count_parquet_rows,
)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 20)


def test_reduce_by_key_scales_partitions_and_fully_aggregates_hot_keys(
    spark, small_tasks
):
    skewed_df = spark.range(0, 600, 1, 2).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k"
    )
    counts_df = grouping.reduce_by_key(
        skewed_df, ["k"], lambda df: df.groupBy("k").count()
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        skewed_df.groupBy("k").count()
    )
    partition_ids = collect_sorted_rows(counts_df.select(F.spark_partition_id()))
    assert max(map(partition_ids.count, partition_ids)) <= 20


def test_payment_matching_splits_large_batch_into_small_tasks(
    spark, small_tasks, awkward_shop, tmp_path
):
    matched_df = stream_payment_matching(spark, awkward_shop, str(tmp_path))
    assert_matches_sql(matched_df, stream_payment_matching, awkward_shop)
    for table_name in ("payment_matches", "order_arrivals"):
        assert (
            20
            < count_parquet_rows(tmp_path / table_name)
            <= 20 * len(list_data_files(tmp_path / table_name))
        )


def test_event_dedup_splits_large_batch_into_small_tasks(
    spark, small_tasks, awkward_shop, tmp_path
):
    assert_matches_sql(
        stream_event_dedup(spark, awkward_shop, str(tmp_path)),
        stream_event_dedup,
        awkward_shop,
    )
    assert (
        20
        < count_parquet_rows(tmp_path / "unique_events")
        <= 20 * len(list_data_files(tmp_path / "unique_events"))
    )
