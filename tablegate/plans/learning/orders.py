"""Supervised and unsupervised detection of data entry errors in orders that pass all validation rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import timestamp_ntz_literal
from tablegate.functions.values import finite_or_null
from tablegate.operators import models
from tablegate.operators.duplicates import get_first_versions
from tablegate.operators.joins import lookup
from tablegate.operators.models import safe_log, signed_log
from tablegate.operators.ordering import add_running_totals
from tablegate.operators.references import Dimension, add_dimensions
from tablegate.runtime.workspace import materialize
from tablegate.sources.tables import read_table

_ENTERED_COLUMNS = (
    "product_id",
    "quantity",
    "unit_price_at_order",
    "discount_rate",
    "shipping_amount",
    "order_amount",
)


def _entry_features(baseline_log_price: Column) -> dict[str, Column]:
    """Return log-scale features that are sensitive to data entry errors. Each is null when its inputs are missing."""
    expected_amount = F.expr(
        "quantity * unit_price_at_order * (1 - discount_rate) + shipping_amount"
    )
    return {
        "price_gap": safe_log(F.col("unit_price_at_order")) - baseline_log_price,
        "amount_gap": signed_log(F.col("order_amount")) - signed_log(expected_amount),
        "quantity": signed_log(F.col("quantity")),
        "discount": signed_log(F.col("discount_rate")),
        "shipping": signed_log(F.col("shipping_amount")),
    }


def _risk_features() -> list[Column]:
    """Return absolute feature values, each capped where larger values add no signal. Missing values become 0."""
    features = _entry_features(safe_log(F.col("unit_price")))
    feature_caps = [
        (features["price_gap"], 0.7),
        (features["amount_gap"], 0.7),
        (features["discount"], 0.7),
        (features["quantity"], 5),
        (features["shipping"], 5),
        (finite_or_null(F.col("quantity")).cast("double"), 30),
        (finite_or_null(F.col("shipping_amount")), 100),
    ]
    return [
        F.least(F.coalesce(F.abs(feature), F.lit(0)), F.lit(cap))
        for feature, cap in feature_caps
    ]


def learned_defect_classifier(
    spark: SparkSession, data_dir: str, train_until: str = "2025-10-01"
) -> DataFrame:
    """Score each order's risk of a data entry error with a model trained on manual reviews before ``train_until``."""
    bronze = shop.read_bronze_layer(spark, data_dir, "orders", "products")
    deduplicated_df = get_first_versions(bronze["orders"], "order_id").select(
        "order_id", "ingest_seq", *_ENTERED_COLUMNS
    )
    product_dim = Dimension(bronze["products"], "product_id", ["unit_price"])
    orders_df = materialize(
        add_dimensions(deduplicated_df, product_dim, source=bronze["orders"])
    )
    reviews_df = read_table(spark, data_dir, "order_reviews").where(
        F.col("reviewed_at") < timestamp_ntz_literal(train_until)
    )
    training_df = lookup(reviews_df, orders_df, ["order_id"], how="inner")
    risk = models.fit_logistic(training_df, _risk_features(), F.col("is_defective"))
    return orders_df.select("order_id", "ingest_seq", risk.alias("risk")).withColumn(
        "flagged", F.col("risk") >= 0.5
    )


def learned_order_anomalies(
    spark: SparkSession, data_dir: str, flagged_percent: int = 1
) -> DataFrame:
    """Compute an anomaly score from each order's numeric columns and flag the top ``flagged_percent`` for review.

    Scoring is unsupervised. Manual review labels are included in the result only for evaluation.
    """
    raw_df = shop.bronze(spark, data_dir, "orders")
    orders_df = materialize(
        get_first_versions(raw_df, "order_id").select("order_id", *_ENTERED_COLUMNS)
    )
    median_log_price = models.log_quantiles(
        safe_log(F.col("unit_price_at_order")), 0.5
    ).alias("usual_price")
    enriched_df = lookup(
        orders_df,
        materialize(orders_df.groupBy("product_id").agg(median_log_price)),
        ["product_id"],
    )
    anomaly_score = models.fit_anomaly_score(
        enriched_df, list(_entry_features(F.col("usual_price")).values())
    )

    scored_df = enriched_df.select(
        "order_id", anomaly_score.alias("anomaly_score"), F.lit(1).alias("orders")
    )
    ranked_df = add_running_totals(
        scored_df, [], [F.desc("anomaly_score"), "order_id"], ["orders"]
    )
    is_flagged = (F.col("orders_so_far") - 1) * 100 < F.col(
        "orders_total"
    ) * flagged_percent
    reviews_df = read_table(spark, data_dir, "order_reviews")
    labels_df = reviews_df.groupBy("order_id").agg(
        F.max("is_defective").alias("reviewed_defective")
    )
    return ranked_df.select(
        "order_id", "anomaly_score", is_flagged.alias("flagged")
    ).join(labels_df, "order_id", "left")
