"""Business metrics computed from the repaired orders and payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.ratios import total
from tablegate.functions.values import finite_or_null, nan_to_null
from tablegate.operators.quantiles import compute_distribution, compute_quantiles
from tablegate.operators.references import Dimension, add_dimensions
from tablegate.operators.stacking import fill_missing_refs
from tablegate.plans.gold.repair import build_gold_table
from tablegate.runtime.frames import Tables, union_all
from tablegate.runtime.workspace import materialize, resolve_output_dir
from tablegate.sources.swaps import replace_folder


def _value_share(column_name: str, value: str) -> Column:
    return F.try_divide(F.count_if(F.col(column_name) == value), F.count("*"))


def compute_key_metrics(
    bronze: Tables, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row of row counts and business metrics from the bronze tables and the gold orders and payments."""
    metrics = union_all(
        [
            orders.agg(
                F.count("*").alias("gold_orders"),
                _value_share("order_status", "completed").alias("completed_order_rate"),
            ),
            payments.agg(
                F.count("*").alias("gold_payments"),
                _value_share("payment_status", "approved").alias(
                    "approved_payment_rate"
                ),
            ),
            bronze["orders"].agg(
                total(nan_to_null(bronze["orders"], "order_amount")).alias(
                    "gross_order_amount_bronze"
                )
            ),
            compute_quantiles(
                compute_distribution(orders, nan_to_null(orders, "order_amount")),
                {"median_order_amount": 0.5},
            ),
            bronze["events"].agg(
                _value_share("event_type", "purchase").alias("event_purchase_share")
            ),
        ]
    )
    metric_names = [
        "gold_orders",
        "gold_payments",
        "gross_order_amount_bronze",
        "median_order_amount",
    ]
    metric_names += [
        "completed_order_rate",
        "approved_payment_rate",
        "event_purchase_share",
    ]
    return metrics.agg(*(F.max(name).alias(name) for name in metric_names))


def store_summary(summary: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the JSON table ``build_summary`` and read it back."""
    path = f"{output_dir}/build_summary"
    replace_folder(
        summary.sparkSession, path, summary.write.option("ignoreNullFields", False).json
    )
    return summary.sparkSession.read.schema(summary.schema).json(path, mode="FAILFAST")


def build_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row of key metrics for a build and write it to the JSON table ``build_summary``.

    The gross amount and purchase share are computed on bronze; the counts, exact median and other rates are
    computed on gold. Missing amounts are ignored.
    """
    bronze = shop.read_bronze_layer(
        spark, data_dir, "customers", "orders", "payments", "events"
    )
    orders = materialize(
        build_gold_table("orders", bronze).select(
            "order_id", "order_status", "order_amount"
        )
    )
    metrics = compute_key_metrics(
        bronze, orders, build_gold_table("payments", bronze, orders)
    )
    return store_summary(metrics, resolve_output_dir(spark, output_dir))


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean, median, p95 and p99 of the finite amounts and quantities in gold orders."""
    columns = ["order_amount", "quantity"]
    orders = build_gold_table(
        "orders", shop.read_bronze_layer(spark, data_dir, "orders", "customers")
    )
    distribution = compute_distribution(
        orders.unpivot([], columns, "column_ref", "value"),
        finite_or_null(F.col("value")),
        ["column_ref"],
    )
    means = distribution.groupBy("column_ref").agg(
        F.sum("frequency").alias("value_count"),
        F.expr("sum(value * frequency) / sum(frequency) AS mean_value"),
    )
    quantiles = compute_quantiles(
        distribution, {"median_value": 0.5, "p95": 0.95, "p99": 0.99}, ["column_ref"]
    )
    profile = fill_missing_refs(
        means.join(quantiles, "column_ref"), columns, ["value_count"]
    )
    return profile.withColumnRenamed("column_ref", "column_name")


def period_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of gold orders per quarter to show seasonality. Null dates are labeled ``undated``."""
    orders = build_gold_table(
        "orders", shop.read_bronze_layer(spark, data_dir, "orders", "customers")
    )
    label = F.coalesce(F.date_format("quarter", "yyyy-'Q'Q"), F.lit("undated")).alias(
        "order_quarter"
    )
    quarterly_counts = orders.groupBy(
        F.trunc("order_date", "quarter").alias("quarter")
    ).count()
    share = F.col("count") / quarterly_counts.agg(F.sum("count")).scalar()
    return quarterly_counts.select(
        label, F.col("count").alias("order_count"), share.alias("order_share")
    )


def gold_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, amounts, and completion and approval rates by customer segment and product department.

    Attributes come from the first version of each customer or product and default to ``unknown``. Payments are
    pre-aggregated per order to avoid join fan-out.
    """
    bronze = shop.read_bronze_layer(
        spark, data_dir, "orders", "customers", "products", "payments"
    )
    group_cols = ["customer_segment", "department"]
    approved_count = F.count_if(F.col("payment_status") == "approved").alias("approved")
    payment_counts = (
        bronze["payments"]
        .groupBy("order_id")
        .agg(F.count("*").alias("payments"), approved_count)
    )
    orders = add_dimensions(
        build_gold_table("orders", bronze).join(payment_counts, "order_id", "left"),
        Dimension(bronze["customers"], "customer_id", ["customer_segment"]),
        Dimension(bronze["products"], "product_id", ["department"]),
        source=bronze["orders"],
    ).fillna("unknown", group_cols)
    amount = nan_to_null(orders, "order_amount").alias("amount")
    facts = materialize(
        orders.select(
            *group_cols, "customer_id", "order_status", amount, "payments", "approved"
        )
    )
    metrics = facts.groupBy(*group_cols).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        total("amount").alias("total_amount"),
        _value_share("order_status", "completed").alias("completed_rate"),
        (F.sum("approved") / F.sum("payments")).alias("approved_rate"),
    )
    medians = compute_quantiles(
        compute_distribution(facts, F.col("amount"), group_cols),
        {"median_amount": 0.5},
        group_cols,
    )
    return metrics.join(medians, group_cols, "left").select(
        *group_cols,
        "order_count",
        "customer_count",
        "total_amount",
        "median_amount",
        "completed_rate",
        "approved_rate",
    )
