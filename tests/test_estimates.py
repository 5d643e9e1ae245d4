"""Tests that approximate aggregates match exact results within their documented error bounds."""

import math
from collections import Counter
from datetime import datetime

import pytest

from tablegate import shop
from tablegate.plans.profiling import estimates
from tests.awkward_shop import generate_edge_case_rows
from tests.support import duck, count_parquet_rows


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_column_values(data_dir: str, column_ref: str, month: str = "ALL") -> list:
    dataset, column_name = column_ref.split(".")
    query = f"SELECT {column_name} FROM bronze_{dataset} WHERE '{month}' IN ('ALL', strftime(ingested_at, '%Y-%m'))"
    return [value for (value,) in duck(data_dir).sql(query).fetchall()]


def drop_missing(values: list) -> list:
    return [value for value in values if value is not None and value == value]


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    percentiles = estimates.approx_percentiles(spark, folder).collect()
    assert len(percentiles) == 9
    for column_ref, percentile, count, estimate in percentiles:
        values = drop_missing(read_column_values(folder, column_ref))
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    heavy_hitters = estimates.approx_heavy_keys(spark, folder).collect()
    for foreign_key in shop.FOREIGN_KEYS:
        exact_counts = Counter(
            drop_missing(read_column_values(folder, foreign_key.name))
        )
        estimates_by_key = {
            row.key_value: row
            for row in heavy_hitters
            if row.column_ref == foreign_key.name
        }
        assert {
            key
            for key, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        } <= set(estimates_by_key)
        for key, row in estimates_by_key.items():
            assert (
                row.value_count == exact_counts.total()
                and exact_counts[key] >= 0.005 * exact_counts.total()
            )
            assert (
                abs(row.estimated_rows - exact_counts[key])
                <= 0.005 * exact_counts.total()
            )


def assert_cardinalities(cardinality_rows, data_dir):
    assert {
        row.column_ref for row in cardinality_rows if row.load_month == "ALL"
    } == set(estimates.CARDINALITY_KEYS)
    for row in cardinality_rows:
        values = read_column_values(data_dir, row.column_ref, row.load_month)
        distinct_count = len(set(drop_missing(values)))
        assert (row.total_rows, row.null_rows) == (len(values), values.count(None))
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_cardinalities_are_within_five_percent(spark, folder):
    assert_cardinalities(
        estimates.approx_key_cardinality(spark, folder).collect(), folder
    )


def test_incremental_cardinality_reuses_stored_daily_summaries(
    spark, make_shop, awkward_shop, tmp_path
):
    facts = {
        name: rows
        for name, rows in generate_edge_case_rows(seed=1).items()
        if name.removeprefix("bronze_") in shop.FACTS
    }
    initial_load = {
        name: [row for row in rows if row[-1] < datetime(2025, 11, 28, 12)]
        for name, rows in facts.items()
    }
    incremental_load = {
        name: [row for row in rows if row[-1] >= datetime(2025, 11, 28)]
        for name, rows in facts.items()
    }
    estimates.approx_key_cardinality(spark, make_shop(**initial_load), str(tmp_path))
    updated_df = estimates.approx_key_cardinality(
        spark, make_shop(**incremental_load), str(tmp_path)
    )
    assert_cardinalities(updated_df.collect(), awkward_shop)


def test_row_counts_are_exact_after_lagging_feed_catches_up(
    spark, make_shop, awkward_shop, tmp_path
):
    rows_by_table = generate_edge_case_rows(seed=1)
    rows_by_table["bronze_orders"] = [
        row for row in rows_by_table["bronze_orders"] if row[-1] < datetime(2025, 12, 1)
    ]
    rows_by_table["bronze_events"] = rows_by_table["bronze_events"][10:]
    estimates.approx_key_cardinality(spark, make_shop(**rows_by_table), str(tmp_path))
    assert_cardinalities(
        estimates.approx_key_cardinality(spark, awkward_shop, str(tmp_path)).collect(),
        awkward_shop,
    )
    summary_count = count_parquet_rows(tmp_path)
    estimates.approx_key_cardinality(spark, awkward_shop, str(tmp_path))
    assert count_parquet_rows(tmp_path) == summary_count
