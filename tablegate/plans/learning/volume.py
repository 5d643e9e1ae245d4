"""Forecast-based thresholds for daily volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.ratios import status
from tablegate.operators.arrivals import compute_daily_volumes, forecast_daily_volumes


def learned_volume_bounds(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2025-10-01",
    last_day: str = "2025-12-31",
) -> DataFrame:
    """Forecast each fact table's daily row count and check the actual count against the forecast bounds.

    Each forecast uses only earlier days, so it matches what the job would have predicted at the start of that day.
    """
    date_range = date.fromisoformat(first_day), date.fromisoformat(last_day)
    forecast_df = forecast_daily_volumes(
        compute_daily_volumes(
            shop.read_bronze_layer(spark, data_dir, *shop.FACTS), *date_range
        )
    )
    return forecast_df.where(F.col("load_date").between(*date_range)).select(
        "dataset",
        "load_date",
        F.col("row_count").alias("actual_rows"),
        "expected_rows",
        "lower_bound",
        "upper_bound",
        status(F.expr("row_count BETWEEN lower_bound AND upper_bound")).alias("status"),
    )
