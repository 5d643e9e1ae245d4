"""Tests that IDs and timestamps are profiled in their native types and still match equivalent string values."""

from tablegate.operators import inference
from tests.support import collect_sorted_rows


def test_ids_and_timestamps_are_not_cast_to_strings(spark):
    visits_df = spark.range(5).selectExpr(
        "id", "make_timestamp_ntz(2025, 1, 1, 0, 0, id) AS seen_at"
    )
    assert (
        collect_sorted_rows(
            inference._parse_distinct_values({"visits": visits_df}), "text", "spelling"
        )
        == [(None, None)] * 10
    )


def test_string_to_integer_foreign_key_requires_equivalent_values(spark):
    child_df = spark.range(200).selectExpr(
        "id % 20 AS shop_id",
        "concat(' ', id % 20, '.0') AS text_shop_id",
        "concat('0', id % 20) AS padded_shop_id",
        "concat('c', id % 20) AS town_code",
    )
    shops_df, towns_df = (
        spark.range(20).selectExpr(key_expr)
        for key_expr in ("id AS shop_id", "concat('c', id) AS town_code")
    )
    inferred_df = inference.infer_contracts(
        {"uses": child_df, "shops": shops_df, "towns": towns_df}
    ).where("dataset = 'uses'")
    assert collect_sorted_rows(
        inferred_df, "column_name", "parent_dataset", "linked_share"
    ) == [
        ("padded_shop_id", None, None),
        ("shop_id", "shops", 1.0),
        ("text_shop_id", "shops", 1.0),
        ("town_code", "towns", 1.0),
    ]
