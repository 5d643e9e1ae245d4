"""Tests for the output, idempotency and failure recovery of the bronze, silver and gold layer jobs."""

import shutil
from datetime import date, datetime

import pytest

from tablegate import shop
from tablegate.contracts import CatalogEntry
from tablegate.plans.gold.metrics import build_summary
from tablegate.plans.gold.repair import build_gold_layer
from tablegate.plans.layers import refresh
from tablegate.plans.layers.incremental import (
    customer_dimension,
    merge_customers,
    refresh_daily_partitions,
)
from tablegate.plans.layers.ingest import conform_silver_orders, ingest_bronze
from tablegate.plans.layers.publish import (
    STAR_TABLES,
    apply_retention,
    publish_star_schema,
)
from tablegate.plans.validation.orders import quarantine_orders
from tablegate.sources.tables import read_csv, read_like, read_table, write_table
from tests.awkward_shop import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "job", [build_gold_layer, build_summary, apply_retention, quarantine_orders]
)
def test_rerun_overwrites_previous_output(
    spark, job, small_shop, awkward_shop, tmp_path
):
    job(spark, small_shop, str(tmp_path))
    assert_matches_sql(job(spark, awkward_shop, str(tmp_path)), job, awkward_shop)


def test_gold_layer_is_exported_to_csv(spark, small_shop, tmp_path):
    for dataset, row_count in collect_sorted_rows(
        build_gold_layer(spark, small_shop, str(tmp_path)), "dataset", "gold_rows"
    ):
        assert (
            read_csv(
                spark, f"{tmp_path}/csv/gold_{dataset}", shop.bronze_schema(dataset)
            ).count()
            == row_count
        )


def test_ingest_bronze_is_idempotent_and_appends_new_uploads(
    spark, awkward_shop, make_shop, tmp_path
):
    upload_df = shop.read_uploads(spark, awkward_shop, "orders")
    bronze_df = ingest_bronze(spark, awkward_shop, str(tmp_path))
    assert collect_sorted_rows(bronze_df, *upload_df.columns) == collect_sorted_rows(
        upload_df
    )
    assert collect_sorted_rows(bronze_df, "source_row") == [
        (row_index,) for row_index in range(upload_df.count())
    ]
    assert bronze_df.where("ingest_date <> date(ingested_at)").isEmpty()

    files = list_data_files(tmp_path)
    ingest_bronze(spark, awkward_shop, str(tmp_path))
    assert list_data_files(tmp_path) == files and all(
        "/ingest_date=" in name for name in files
    )
    overlapping_shop = make_shop(
        landing_orders=generate_edge_case_rows(seed=1)["landing_orders"][:5]
    )
    assert (
        ingest_bronze(spark, overlapping_shop, str(tmp_path)).count()
        == upload_df.count() + 5
    )


def test_ingest_bronze_appends_new_content_with_same_filename(
    spark, make_shop, tmp_path
):
    first_batch, second_batch = (
        [
            (str(n), *[None] * 11, n, datetime(2025, 1, 1))
            for n in range(start, start + 20)
        ]
        for start in (0, 20)
    )
    landing_dir = make_shop()
    for rows, expected_count in [
        (first_batch, 20),
        (second_batch, 40),
        (second_batch, 40),
        (first_batch, 40),
    ]:
        shutil.copyfile(
            f"{make_shop(landing_orders=rows)}/landing_orders.parquet",
            f"{landing_dir}/landing_orders.parquet",
        )
        assert collect_sorted_rows(
            ingest_bronze(spark, landing_dir, str(tmp_path)), "ingest_seq"
        ) == [(n,) for n in range(expected_count)]


def test_upload_is_split_into_silver_and_quarantine_without_data_loss(
    spark, awkward_shop, tmp_path
):
    validated_df = conform_silver_orders(spark, awkward_shop, str(tmp_path))
    upload_df = shop.read_uploads(spark, awkward_shop, "orders")
    silver_df = read_table(spark, str(tmp_path), "silver_uploaded_orders")
    quarantine_df = read_table(spark, str(tmp_path), "quarantine_uploaded_orders")
    silver_columns = ["ingest_seq", *shop.COLUMNS["orders"]]
    assert collect_sorted_rows(silver_df, *silver_columns) == collect_sorted_rows(
        validated_df.where("accepted"), *silver_columns
    )
    unmatched_df = upload_df.join(silver_df, "ingest_seq", "left_anti")
    assert collect_sorted_rows(
        quarantine_df, *upload_df.columns
    ) == collect_sorted_rows(unmatched_df, *upload_df.columns)
    assert (tmp_path / "silver_uploaded_orders/order_date=2025-05-05").is_dir()


def test_quarantine_orders_preserves_all_input_rows(spark, awkward_shop, tmp_path):
    quarantine_orders(spark, awkward_shop, str(tmp_path))
    orders_df = shop.bronze(spark, awkward_shop, "orders")
    assert_same_rows(
        collect_sorted_rows(
            read_table(spark, str(tmp_path), "screened_orders"), *orders_df.columns
        ),
        collect_sorted_rows(orders_df),
    )


def test_publish_star_schema_overwrites_tables_and_keeps_referential_integrity(
    spark, awkward_shop, make_shop, tmp_path
):
    publish_star_schema(
        spark, make_shop(**generate_edge_case_rows(seed=2)), str(tmp_path)
    )
    assert_matches_sql(
        publish_star_schema(spark, awkward_shop, str(tmp_path)),
        publish_star_schema,
        awkward_shop,
    )
    star_tables = {
        dataset: read_table(spark, str(tmp_path), name)
        for dataset, (name, _) in STAR_TABLES.items()
    }
    primary_keys = {
        dataset: collect_sorted_rows(df, shop.KEYS[dataset])
        for dataset, df in star_tables.items()
    }
    assert all(
        len(set(keys)) == len(keys) > 0 and (None,) not in keys
        for keys in primary_keys.values()
    )
    for foreign_key in shop.FOREIGN_KEYS:
        orphan_keys = set(
            collect_sorted_rows(star_tables[foreign_key.child], foreign_key.column)
        ) - set(primary_keys[foreign_key.parent])
        assert orphan_keys == ({(None,)} if foreign_key.optional else set())
    assert all(
        name.startswith("event_date=")
        for name in list_data_files(tmp_path / "fact_event")
    )


def test_refresh_resumes_after_failure_and_restarts_on_new_input(
    spark, awkward_shop, make_shop, tmp_path, monkeypatch
):
    job = refresh.refresh_all_layers

    def fail_on_fact_order_write(df, path, partition_by):
        write_table(
            df.limit(1) if path.endswith("fact_order") else df, path, partition_by
        )
        if path.endswith("fact_order"):
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "write_table", fail_on_fact_order_write)
        job(spark, awkward_shop, str(tmp_path))
    completed_files = {
        name for name in list_data_files(tmp_path) if not name.startswith("fact_order")
    }
    assert_matches_sql(job(spark, awkward_shop, str(tmp_path)), job, awkward_shop)
    assert completed_files < list_data_files(tmp_path)
    for name, partition_column in [
        ("silver_orders", "order_date"),
        ("fact_payment", "payment_date"),
        ("fact_event", "event_date"),
    ]:
        assert {
            file.partition("=")[0] for file in list_data_files(tmp_path / name)
        } == {partition_column}
    other_shop = make_shop(**generate_edge_case_rows(seed=2))
    assert_matches_sql(job(spark, other_shop, str(tmp_path)), job, other_shop)


@pytest.mark.parametrize(
    "gold_name", ["", "..", "a/../..", "bronze", "bronze_orders", "quality_runs"]
)
def test_catalog_entry_rejects_unsafe_or_reserved_gold_names(gold_name):
    with pytest.raises(ValueError):
        CatalogEntry("orders", gold_name, "order_date", 60, 30, 730)


def test_late_arriving_rows_overwrite_only_affected_partitions(table, tmp_path):
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    source_df = table(
        "n int, day date", (1, monday), (2, tuesday), (3, None), (4, tuesday), (5, None)
    )
    write_table(source_df.where("n <= 3"), str(tmp_path), ["day"])
    unaffected_files = list_data_files(tmp_path / f"day={monday}")
    for _ in range(2):
        assert set(
            refresh_daily_partitions(
                source_df, source_df.where("n > 3"), str(tmp_path), "day"
            )
        ) == {tuesday, None}
    assert (
        refresh_daily_partitions(source_df, source_df.limit(0), str(tmp_path), "day")
        == []
    )
    assert collect_sorted_rows(
        read_like(source_df, str(tmp_path))
    ) == collect_sorted_rows(source_df)
    assert list_data_files(tmp_path / f"day={monday}") == unaffected_files


def test_merge_customers_ignores_stale_and_duplicate_versions(spark, table, tmp_path):
    def upsert_and_collect(*versions):
        ingested_at = datetime(2025, 1, 1)
        rows = [
            (key, "mass", None, city, None, True, "active", seq, ingested_at)
            for key, city, seq in versions
        ]
        merge_customers(
            spark, table(shop.bronze_schema("customers"), *rows), str(tmp_path)
        )
        dimension_df = customer_dimension(spark, str(tmp_path)).read()
        return collect_sorted_rows(
            dimension_df, "customer_id", "state", "city", "changed_by_load"
        )

    upsert_and_collect((1, "Old Town", 5), (2, "Old Town", 6), (None, "Nowhere", 7))
    second_batch = [(1, "Older Town", 2), (2, None, 9), (None, "Nowhere", 7)]
    assert (
        upsert_and_collect(*second_batch)
        == upsert_and_collect(*second_batch)
        == [(1, "NA", "Old Town", 0), (2, "NA", None, 1)]
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "quarantine_current_customers"), "city"
    ) == [("Nowhere",)]
