"""Prefiltering reduces the rows that are shuffled without changing the results."""

import pytest

from tablegate import rules
from tablegate.operators.duplicates import keep_first
from tablegate.operators.flags import flag_name, flag_rows
from tablegate.operators.joins import mark_orphans
from tablegate.plans.gold.repair import build_gold_layer
from tests.support import assert_matches_sql, configured, collect_sorted_rows
from tests.traffic import (
    LOW_BROADCAST_THRESHOLD_CONF,
    finished_stages,
    sum_shuffle_write_bytes,
)

ROWS, PAYLOAD_BYTES = 6000, 256
PAYLOAD_EXPR = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS payload"


@pytest.mark.parametrize("kind", ["int", "string", "double"])
def test_prefiltering_preserves_deduplication_and_orphan_flags(spark, kind):
    key_expr = (
        f"{kind}(CASE id % 200 WHEN 1 THEN null WHEN 2 THEN id + 1 ELSE id END) AS k"
    )
    df = spark.range(ROWS, numPartitions=2).selectExpr(
        "id AS ingest_seq", key_expr, PAYLOAD_EXPR
    )
    parent_df = spark.range(100, ROWS, numPartitions=2).selectExpr(f"{kind}(id) AS k")
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF), finished_stages(
        spark
    ) as stages:
        actual = collect_sorted_rows(
            mark_orphans(
                keep_first(df, ["k"], sift=True), ["k"], parent_df, source=df, sift=True
            )
        )
    assert actual == collect_sorted_rows(
        mark_orphans(keep_first(df, ["k"]), ["k"], parent_df)
    )
    assert (
        kind == "double" or sum_shuffle_write_bytes(stages) < ROWS * PAYLOAD_BYTES / 3
    )


def test_large_gold_layer_report_matches_sql(spark, awkward_shop):
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_matches_sql(
            build_gold_layer(spark, awkward_shop), build_gold_layer, awkward_shop
        )


def test_shuffles_only_rows_that_may_have_arrived_before_their_parent(spark):
    def build_ingested_at_expr(day_expr: str) -> str:
        return f"make_timestamp_ntz(2025, 1, {day_expr}, 0, 0, 0) AS ingested_at"

    ids_df = spark.range(ROWS, numPartitions=2)
    rule = rules.foreign_key("payments", "order_id", "orders")
    payments_df = ids_df.selectExpr(
        "id",
        "nullif(id div 2, 5) AS order_id",
        build_ingested_at_expr("if(id = 7, null, 2 + id % 2)"),
        PAYLOAD_EXPR,
    )
    orders_df = ids_df.where("id > 0").selectExpr(
        "id AS order_id", build_ingested_at_expr("if(id % 50 = 1, 3, 2)")
    )
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF), finished_stages(
        spark
    ) as stages:
        flagged_rows = flag_rows(
            payments_df, [rule], {"orders": orders_df}, on_arrival=True
        ).collect()
    assert sorted(row.id for row in flagged_rows) == list(range(ROWS))
    assert {row.id for row in flagged_rows if row[flag_name(rule)]} == {
        0,
        1,
        7,
        10,
        11,
        *range(2, ROWS, 100),
    }
    assert sum_shuffle_write_bytes(stages) < ROWS * PAYLOAD_BYTES / 3
