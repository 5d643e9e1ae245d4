"""Impute missing prices with a model instead of a single catalog-wide median."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.values import nan_to_null
from tablegate.operators.models import clamp, safe_log, with_group_medians

# Log values in this range can be exponentiated without overflowing or underflowing a double.
_LOG_RANGE = (-700, 700)


def learned_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's price as its cost times the median markup for its category and department.

    Products without a valid cost fall back to the median price for their category.
    """
    products_df = shop.bronze(spark, data_dir, "products")
    log_price = safe_log(F.col("unit_price"))
    log_cost = safe_log(F.col("cost_price"))
    targets = {"usual_markup": log_price - log_cost, "usual_price": log_price}
    with_medians_df = with_group_medians(
        products_df, products_df, ["department", "category"], targets
    )
    predicted_price = F.exp(
        clamp(F.coalesce(log_cost + F.col("usual_markup"), "usual_price"), *_LOG_RANGE)
    )
    observed_price = nan_to_null(products_df, "unit_price")
    return with_medians_df.withColumn("predicted_price", predicted_price).select(
        "ingest_seq",
        "product_id",
        "predicted_price",
        F.coalesce(observed_price, "predicted_price").alias("filled_price"),
        F.isnull(observed_price).alias("price_filled"),
    )
