"""Tests for ingesting single-file and multi-file deliveries that have no ingestion metadata columns."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablegate import shop
from tablegate.plans.gold.repair import repair_orders
from tablegate.plans.layers.ingest import Delivery, land_and_repair, land_delivery
from tests.support import collect_sorted_rows


def write_delivery_files(source_dir: str, output_dir, num_files: int) -> str:
    """Write each bronze table as ``num_files`` Parquet files, omitting the ingestion metadata columns."""
    for dataset, columns in shop.COLUMNS.items():
        arrow_table = pq.read_table(
            f"{source_dir}/bronze_{dataset}.parquet", columns=list(columns)
        )
        rows_per_file = len(arrow_table) // num_files + 1
        for file_index in range(num_files):
            path = output_dir / f"bronze_{dataset}.parquet"
            path = path if num_files == 1 else path / f"{file_index}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table.slice(file_index * rows_per_file, rows_per_file), path
            )
    return str(output_dir)


def test_land_and_repair_matches_direct_repair(spark, awkward_shop, tmp_path):
    delivery_dir = write_delivery_files(awkward_shop, tmp_path / "plain", 3)
    deliveries = {
        dataset: [Delivery(f"{delivery_dir}/bronze_{dataset}.parquet", "2026-01-06")]
        for dataset in shop.DATASETS
    }
    gold_orders_df = land_and_repair(spark, deliveries, str(tmp_path / "lake")).where(
        "dataset = 'orders' AND in_gold"
    )
    expected = [
        (seq + 1, key)
        for seq, key in collect_sorted_rows(
            repair_orders(spark, delivery_dir), "ingest_seq", "order_id"
        )
    ]
    assert collect_sorted_rows(gold_orders_df, "ingest_seq", "key_value") == expected


def test_land_delivery_continues_ingest_seq_and_skips_duplicate_deliveries(
    spark, tmp_path
):
    def ingest_values(day: int, *values: str | None):
        pq.write_table(
            pa.table({"x": pa.array(values, pa.string())}), tmp_path / "daily.parquet"
        )
        bronze_df = land_delivery(
            spark,
            f"{tmp_path}/daily.parquet",
            f"{tmp_path}/bronze_things",
            datetime(2025, 1, day),
        )
        return collect_sorted_rows(
            bronze_df, "ingest_seq", "x", "ingest_date", "source_row"
        )

    assert ingest_values(1) == []
    first_batch = [(1, "a", date(2025, 1, 2), 0), (2, "a", date(2025, 1, 2), 1)]
    assert (
        ingest_values(2, "a", "a")
        == ingest_values(3, "a", "a")
        == ingest_values(4)
        == first_batch
    )
    assert ingest_values(5, "a", None) == [
        *first_batch,
        (3, "a", date(2025, 1, 5), 0),
        (4, None, date(2025, 1, 5), 1),
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        land_delivery(
            spark, f"{tmp_path}/absent", f"{tmp_path}/bronze_things", "2025-01-06"
        )
