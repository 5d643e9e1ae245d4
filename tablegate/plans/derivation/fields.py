"""Derived fields. Every job here returns exactly one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import add_days, add_seconds
from tablegate.functions.values import format_or_null, holds, to_money
from tablegate.operators import repair
from tablegate.operators.references import Dimension, add_dimensions

SESSION_FIXES = (
    repair.clip_lower("session_duration_seconds", 5),
    repair.clip_upper("session_duration_seconds", 3600),
)
CATEGORIES_PER_DEPARTMENT = 4


def standardize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare events for session analysis: clip durations to 5-3600 seconds and derive ``session_end``.

    ``order_id`` is kept only for order-related event types.
    """
    events_df = repair.apply_fixes(
        shop.bronze(spark, data_dir, "events"), SESSION_FIXES, flag="clipped"
    )
    return events_df.select(
        "ingest_seq",
        "event_id",
        "session_duration_seconds",
        "clipped",
        add_seconds(F.col("event_timestamp"), F.col("session_duration_seconds")).alias(
            "session_end"
        ),
        F.when(
            F.col("event_type").isin(*shop.ORDER_EVENT_TYPES), F.col("order_id")
        ).alias("order_id"),
    )


def derive_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's expected amount in exact decimals, and ``amount_gap`` (charged minus expected).

    The expected amount is quantity times price, less the discount, plus shipping for non-store orders. It is rounded
    once, half to even.
    """
    shipping_due = to_money(
        F.when(F.col("channel") == "store", 0).otherwise(F.col("shipping_amount"))
    )
    # These precisions keep the product within 38 digits, beyond which Spark would reduce the scale.
    discount_factor = 1 - F.col("discount_rate").try_cast("decimal(8,6)")
    billable_units = (F.col("quantity").cast("decimal(10,0)") * discount_factor).cast(
        "decimal(18,6)"
    )
    net_amount = to_money(
        F.bround(
            billable_units * to_money(F.col("unit_price_at_order"))
            + F.col("shipping_due"),
            2,
        )
    )
    amount_gap = to_money(to_money(F.col("order_amount")) - F.col("net_amount"))
    orders_df = shop.bronze(spark, data_dir, "orders").withColumn(
        "shipping_due", shipping_due
    )
    priced_df = orders_df.withColumn("net_amount", net_amount)
    return priced_df.select(
        "ingest_seq",
        "order_id",
        "shipping_due",
        "net_amount",
        amount_gap.alias("amount_gap"),
    )


def derive_conditional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's expected amount, installments and delivery days, using the first version of its order.

    The amount applies only to charged payments, installments to credit cards and delivery days to completed orders.
    """
    tables = shop.read_bronze_layer(spark, data_dir, "payments", "orders")
    order_dim = Dimension(
        tables["orders"], "order_id", ["order_amount", "order_status", "delivery_days"]
    )
    is_charged = F.col("payment_status").isin(*shop.CHARGED_STATUSES)
    is_credit_card = F.col("payment_method") == "credit_card"
    return add_dimensions(tables["payments"], order_dim).select(
        "ingest_seq",
        "payment_id",
        "order_id",
        F.when(is_charged, F.col("order_amount")).otherwise(0).alias("expected_amount"),
        F.when(is_credit_card, F.col("installments"))
        .otherwise(1)
        .alias("expected_installments"),
        F.when(F.col("order_status") == "completed", F.col("delivery_days")).alias(
            "expected_delivery_days"
        ),
    )


def derive_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the SKU and category code from each product's ID and department, and check that the stored SKU matches."""
    product_id = F.col("product_id")
    remainder = F.pmod(product_id, F.lit(CATEGORIES_PER_DEPARTMENT))
    category_number = F.when(remainder == 0, CATEGORIES_PER_DEPARTMENT).otherwise(
        remainder
    )
    products_df = shop.bronze(spark, data_dir, "products").withColumn(
        "sku_code", format_or_null("SKU-%06d", product_id)
    )
    return products_df.select(
        "ingest_seq",
        "product_id",
        "sku_code",
        format_or_null("%s_cat_%d", F.lower("department"), category_number).alias(
            "category_code"
        ),
        holds(F.col("sku") == F.col("sku_code")).alias("sku_matches"),
    )


def derive_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's delivery date and payment deadline, plus its month and day of year for seasonal reports."""
    return shop.bronze(spark, data_dir, "orders").select(
        "ingest_seq",
        "order_id",
        add_days(F.col("order_date"), F.col("delivery_days")).alias("delivery_date"),
        F.date_add("order_date", shop.PAYMENT_TERM_DAYS).alias("payment_deadline"),
        F.month("order_date").alias("order_month"),
        F.dayofyear("order_date").alias("day_of_year"),
    )


def lookup_dimensions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Enrich each bronze order with the customer segment, the catalog price and a match flag for each lookup.

    With ``strict``, a null or unmatched key raises ``LookupError``.
    """
    tables = shop.read_bronze_layer(spark, data_dir, "orders", "customers", "products")
    customer_dim = Dimension(
        tables["customers"], "customer_id", ["customer_segment"], found="customer_found"
    )
    product_dim = Dimension(
        tables["products"], "product_id", ["unit_price"], found="product_found"
    )
    return add_dimensions(
        tables["orders"], customer_dim, product_dim, strict=strict
    ).selectExpr(
        "ingest_seq",
        "order_id",
        "customer_segment",
        "unit_price AS catalog_price",
        "customer_found",
        "product_found",
    )
