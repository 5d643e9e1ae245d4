"""Order validation jobs that report invalid orders by row, by day and by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import format_year_month
from tablegate.functions.values import holds, allowed_or_default, outside
from tablegate.operators.flags import (
    violates_any,
    flag_counts,
    flag_rows,
    unpivot_flag_counts,
    get_row_level_rules,
    with_failure_reasons,
)
from tablegate.operators.references import Dimension, add_dimensions
from tablegate.operators.scoring import score_results
from tablegate.rules import Kind
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.tables import store

ORDER_ROW_RULES = get_row_level_rules(shop.STANDARD_RULES["orders"], "orders")
# Completeness rules tolerate some missing values, so they do not invalidate individual rows.
STRICT_ORDER_RULES = get_row_level_rules(ORDER_ROW_RULES, "orders", Kind.COMPLETENESS)


def quarantine_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine bronze orders that violate a standard rule and return them with their failure reasons.

    All rows with a duplicate id are quarantined, including the first. Valid and invalid rows are written in one pass
    to the partitions ``screened_orders/destination=clean`` and ``destination=quarantine``.
    """
    tables = shop.read_bronze_layer(spark, data_dir, "orders", "customers", "products")
    validated_df = with_failure_reasons(tables["orders"], STRICT_ORDER_RULES, tables)
    routed_df = validated_df.withColumn(
        "destination",
        F.when(F.col("failed_count") == 0, "clean").otherwise("quarantine"),
    )
    stored_df = store(
        routed_df,
        f"{resolve_output_dir(spark, output_dir)}/screened_orders",
        ["destination"],
        cluster=False,
    )
    quarantine_df = stored_df.where("destination = 'quarantine'")
    return quarantine_df.select(
        "ingest_seq", "order_id", "failed_rules", "failed_count", "worst_severity"
    )


def daily_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score per order date. At table level nearly every rule fails, which masks low-quality days.

    Id uniqueness is checked across all dates. Orders with a null date are excluded from the result.
    """
    tables = shop.read_bronze_layer(spark, data_dir, "orders", "customers", "products")
    flagged_df = flag_rows(tables["orders"], ORDER_ROW_RULES, tables).where(
        "order_date IS NOT NULL"
    )
    invalid_count = F.count_if(violates_any(STRICT_ORDER_RULES)).alias("bad_rows")
    daily_counts_df = flagged_df.groupBy("order_date").agg(
        *flag_counts(ORDER_ROW_RULES), invalid_count
    )
    group_columns = ["order_date", "total_rows", "bad_rows"]
    scores_df = score_results(
        unpivot_flag_counts(daily_counts_df, ORDER_ROW_RULES), by=group_columns
    )
    return scores_df.select(
        *group_columns,
        F.col("failed").alias("failed_checks"),
        "critical_failures",
        "score",
    )


def defect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of invalid orders for every combination of load month, channel and customer segment.

    An order is invalid if it has an invalid status, quantity or customer. Rolled-up dimensions show ``ALL``. ``lift``
    is the group's rate divided by the overall rate, so a high value indicates a likely source of defects.
    """
    tables = shop.read_bronze_layer(spark, data_dir, "orders", "customers")
    customer_dim = Dimension(
        tables["customers"], "customer_id", ["customer_segment"], found="known"
    )
    orders_df = add_dimensions(tables["orders"], customer_dim)
    is_invalid = (
        outside(F.col("order_status"), shop.ORDER_STATUSES)
        | ~holds(F.col("quantity") >= 1)
        | ~F.col("known")
    )
    dimensions = {
        "load_month": format_year_month("ingested_at"),
        "channel": allowed_or_default(F.col("channel"), shop.SALES_CHANNELS, "other"),
        "customer_segment": allowed_or_default(
            F.col("customer_segment"), shop.CUSTOMER_SEGMENTS, "other"
        ),
    }
    # The cube expands each input row into eight, so pre-aggregate the orders to the finest grain first.
    counts_df = orders_df.groupBy(
        *(expr.alias(name) for name, expr in dimensions.items())
    ).agg(F.count("*").alias("rows"), F.count_if(is_invalid).alias("bad"))
    defect_rate = F.sum("bad") / F.sum("rows")
    cube_df = counts_df.cube(*dimensions).agg(
        F.sum("rows").alias("total_rows"),
        F.sum("bad").alias("bad_rows"),
        defect_rate.alias("bad_rate"),
    )
    return cube_df.fillna("ALL").withColumn(
        "lift", F.try_divide("bad_rate", counts_df.agg(defect_rate).scalar())
    )
