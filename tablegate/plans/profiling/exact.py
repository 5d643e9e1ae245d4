"""Exact profiling of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from tablegate import shop
from tablegate.operators.outliers import compute_outlier_rates, trim_log_outliers
from tablegate.operators.profile import profile_columns, rare_categories

MEASURES = (
    "orders.order_amount",
    "orders.quantity",
    "orders.discount_rate",
    "payments.amount_paid",
    "events.session_duration_seconds",
)
CATEGORICAL_COLUMNS = (
    "customers.customer_status",
    "customers.state",
    "customers.city",
    "orders.channel",
    "events.device_type",
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of exact statistics per bronze business column, as a starting point for writing rules."""
    return profile_columns(shop.read_bronze_layer(spark, data_dir))


def check_outlier_rate(
    spark: SparkSession, data_dir: str, max_rate: float = 0.01
) -> DataFrame:
    """Compute exact quartiles for each column in ``MEASURES`` and check that its outlier rate is at most ``max_rate``."""
    return compute_outlier_rates(
        shop.read_bronze_for_refs(spark, data_dir, MEASURES),
        MEASURES,
        max_rate=max_rate,
    )


def check_rare_categories(
    spark: SparkSession, data_dir: str, max_rate: float = 0.01
) -> DataFrame:
    """Check that rare values (under 1% each) make up at most ``max_rate`` of each column in ``CATEGORICAL_COLUMNS``.

    Many rare values suggest typos or free text, even for columns with no list of accepted values.
    """
    return rare_categories(
        shop.read_bronze_for_refs(spark, data_dir, CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
        max_rate=max_rate,
    )


def trim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and geometric mean of each product's order amounts after removing outliers.

    Extreme outliers inflate the deviation and mask smaller ones, so trimming is repeated for up to ten
    iterations.
    """
    return trim_log_outliers(
        shop.bronze(spark, data_dir, "orders"), "product_id", "order_amount"
    ).selectExpr(
        "product_id",
        "start_rows AS order_rows",
        "start_rows - kept_rows AS outlier_rows",
        "passes AS trim_rounds",
        "lowest_kept",
        "highest_kept",
        "geometric_mean AS typical_amount",
    )
