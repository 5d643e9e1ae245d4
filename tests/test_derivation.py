"""Tests for derived columns, using hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

from tablegate import shop
from tablegate.plans.derivation.fields import (
    derive_codes,
    derive_order_amount,
    derive_order_dates,
)
from tests.support import collect_sorted_rows


def logged(dataset: str, *records: dict) -> list[tuple]:
    """Build bronze rows from partial records, with nulls for omitted columns and ``ingest_seq`` starting at 0."""
    return [
        (*map(record.get, shop.COLUMNS[dataset]), seq, datetime(2025, 1, 1))
        for seq, record in enumerate(records)
    ]


def test_amounts_use_exact_decimals_and_round_half_even_once(spark, make_shop):
    discounted_order = {
        "quantity": 1,
        "discount_rate": 0.5,
        "shipping_amount": 0.0,
        "order_amount": 1.0,
    }
    orders = logged(
        "orders",
        discounted_order | {"unit_price_at_order": 0.25},
        discounted_order | {"unit_price_at_order": 0.27},
        discounted_order
        | {"unit_price_at_order": 2.675, "shipping_amount": None, "channel": "store"},
        discounted_order | {"unit_price_at_order": 9e15, "quantity": 2**31 - 1},
    )
    derived_df = derive_order_amount(spark, make_shop(bronze_orders=orders))
    assert collect_sorted_rows(
        derived_df, "ingest_seq", "net_amount", "amount_gap"
    ) == [
        (0, Decimal("0.12"), Decimal("0.88")),
        (1, Decimal("0.14"), Decimal("0.86")),
        (2, Decimal("1.34"), Decimal("-0.34")),
        (3, None, None),
    ]


def test_codes_are_zero_padded_without_truncation(spark, make_shop):
    products = [
        {"product_id": key, "department": "Garden", "sku": "SKU-000006"}
        for key in (6, -7, 1234568, None)
    ]
    derived_df = derive_codes(
        spark, make_shop(bronze_products=logged("products", *products))
    )
    assert collect_sorted_rows(
        derived_df, "ingest_seq", "sku_code", "category_code", "sku_matches"
    ) == [
        (0, "SKU-000006", "garden_cat_2", True),
        (1, "SKU--00007", "garden_cat_1", False),
        (2, "SKU-1234568", "garden_cat_4", False),
        (3, None, None, False),
    ]


def test_delivery_date_is_null_for_fractional_or_out_of_range_days(spark, make_shop):
    orders = [
        {"order_date": date(2024, 3, 1), "delivery_days": days}
        for days in (-1.0, 2.5, 1e7)
    ]
    derived_df = derive_order_dates(
        spark, make_shop(bronze_orders=logged("orders", *orders))
    )
    assert collect_sorted_rows(derived_df, "delivery_date", "day_of_year") == [
        (date(2024, 2, 29), 61),
        (None, 61),
        (None, 61),
    ]
