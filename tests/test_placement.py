"""Large tables are written to the next layer with the same results but without a full shuffle."""

import pytest
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.operators.duplicates import keep_first
from tablegate.operators.joins import drop_orphans
from tablegate.plans.layers.placement import Reference, carried_over
from tablegate.plans.layers.publish import write_star
from tablegate.plans.layers.refresh import partition_all_layers, refresh_all_layers
from tablegate.sources.tables import read_like, store, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    list_data_files,
    collect_sorted_rows,
)
from tests.traffic import (
    LOW_BROADCAST_THRESHOLD_CONF,
    finished_stages,
    sum_shuffle_write_bytes,
)


@pytest.mark.parametrize("in_order", [True, False])
def test_shuffles_only_duplicate_orphan_and_out_of_partition_rows(
    spark, tmp_path, in_order
):
    spark.range(0, 8000, 1, 8).selectExpr(
        "id AS ingest_seq",
        "CASE id % 500 WHEN 1 THEN null WHEN 2 THEN 7999 - id ELSE id END AS k",
        "int(CASE WHEN id % 700 = 0 THEN 99 WHEN id % 2 = 0 THEN id % 50 END) AS link",
        f"nullif(if({in_order} AND id % 300 > 0, id div 2000, id % 5), 4) AS day",
        "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS payload",
    ).write.parquet(f"{tmp_path}/source")
    source_df = spark.read.parquet(f"{tmp_path}/source")
    parent_df = spark.range(50)

    def drop_invalid_rows(df):
        return drop_orphans(
            keep_first(df, ["k"]), ["link"], parent_df, ["id"], optional=True
        )

    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), finished_stages(spark) as stages:
        result_df = carried_over(
            source_df,
            ["day"],
            drop_invalid_rows,
            ["k"],
            [Reference("link", parent_df, ["id"], True)],
        )
        write_table(result_df, f"{tmp_path}/next", ["day"])
    assert collect_sorted_rows(
        read_like(source_df, f"{tmp_path}/next")
    ) == collect_sorted_rows(drop_invalid_rows(source_df))
    assert set(spark.read.parquet(f"{tmp_path}/next").columns) == set(source_df.columns)
    assert len(list_data_files(tmp_path / "next")) <= 8 + 5
    assert (sum_shuffle_write_bytes(stages) < 8000 * 256 / 5) == in_order


def test_large_layer_partitioning_matches_sql(spark, awkward_shop):
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_matches_sql(
            partition_all_layers(spark, awkward_shop),
            partition_all_layers,
            awkward_shop,
        )


def test_large_refresh_matches_sql_and_cleans_up_scratch_files(
    spark, awkward_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tablegate.runtime.workspace.shared_folder", lambda spark: f"{tmp_path}/scratch"
    )
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_matches_sql(
            refresh_all_layers(spark, awkward_shop, f"{tmp_path}/out"),
            refresh_all_layers,
            awkward_shop,
        )
    assert (tmp_path / "scratch").is_dir() and not list_data_files(tmp_path / "scratch")


def test_large_star_schema_matches_baseline_without_shuffling_valid_events(
    spark, awkward_shop, tmp_path
):
    bronze = dict(shop.read_bronze_layer(spark, awkward_shop))
    customer_id = bronze["customers"].agg(F.max("customer_id")).first()[0]
    valid_events_df = spark.range(10**6, 10**6 + 8000, 1, 2).selectExpr(
        "id AS event_id",
        "id AS ingest_seq",
        f"{customer_id}L AS customer_id",
        "timestamp_ntz '2025-05-05 12:00:00' AS event_timestamp",
        "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS device_type",
    )
    bronze["events"] = store(
        bronze["events"].unionByName(valid_events_df, allowMissingColumns=True),
        f"{tmp_path}/events",
    )
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF), finished_stages(
        spark
    ) as stages:
        prefiltered_tables = write_star(spark, bronze, f"{tmp_path}/sifted")
    for dataset, baseline_df in write_star(spark, bronze, f"{tmp_path}/plain").items():
        assert prefiltered_tables[dataset].schema == baseline_df.schema
        assert_same_rows(
            collect_sorted_rows(prefiltered_tables[dataset]),
            collect_sorted_rows(baseline_df),
        )
    assert sum_shuffle_write_bytes(stages) < 8000 * 256 / 2
