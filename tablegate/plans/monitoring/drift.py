"""Detect month-over-month distribution drift that row-level rules cannot catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import as_date
from tablegate.operators.drift import compute_categorical_drift, compute_numeric_drift
from tablegate.operators.stacking import stack_columns

CODED_COLUMNS = (
    "orders.channel",
    "orders.order_status",
    "payments.payment_method",
    "events.event_type",
    "events.device_type",
)


def _load_month() -> Column:
    return F.trunc(as_date("ingested_at"), "month").alias("month_start")


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the month-over-month distribution drift of each categorical column, from 0 to 1.

    A faulty client can shift the distribution even when every individual value is valid. New categories are also counted.
    """
    return compute_categorical_drift(
        stack_columns(
            shop.read_bronze_for_refs(spark, data_dir, CODED_COLUMNS),
            CODED_COLUMNS,
            _load_month(),
        )
    )


def amount_drift(
    spark: SparkSession, data_dir: str, column_ref: str = "orders.order_amount"
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic (0 to 1) between each month's amounts and the previous month's.

    This detects changes in unit or price level without having to choose bins.
    """
    return compute_numeric_drift(
        stack_columns(
            shop.read_bronze_for_refs(spark, data_dir, [column_ref]),
            [column_ref],
            _load_month(),
        )
    )
