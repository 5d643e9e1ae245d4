"""Referential integrity checks for missing, late-arriving and inconsistent references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.values import holds, nan_to_null
from tablegate.operators.duplicates import get_first_versions, keep_first
from tablegate.operators.joins import mark_orphans
from tablegate.operators.references import (
    find_late_or_missing_keys,
    find_cascading_orphans,
)
from tablegate.plans.validation.contracts import load_bronze_and_contracts
from tablegate.runtime.frames import union_all

# Allow a one-cent rounding difference, plus half a cent for floating-point error.
AMOUNT_TOLERANCE = 0.015


def check_composite_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose order is missing (``unknown_order``) or belongs to another customer (``other_customer``).

    The two foreign keys can be valid individually but inconsistent together. Any version of an order may match.
    """
    tables = shop.read_bronze_layer(spark, data_dir, "events", "orders")
    order_events = (
        tables["events"]
        .where("order_id IS NOT NULL")
        .select("ingest_seq", "event_id", "order_id", "customer_id")
    )
    unmatched_df = mark_orphans(
        order_events, ["order_id", "customer_id"], tables["orders"]
    ).where("orphan")
    flagged_df = mark_orphans(
        unmatched_df,
        ["order_id"],
        tables["orders"],
        flag="unknown",
        source=order_events,
    )
    return flagged_df.select(
        *order_events.columns,
        F.when(F.col("unknown"), "unknown_order")
        .otherwise("other_customer")
        .alias("reason")
    )


def missing_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, return the referenced parent keys that are still ``absent`` or arrived ``late``.

    The report is intended for the team that owns the parent table's feed.
    """
    tables = shop.read_bronze_layer(spark, data_dir)
    return union_all(
        find_late_or_missing_keys(
            {
                fk.name: tables[fk.child]
                for fk in shop.FOREIGN_KEYS
                if fk.parent == parent
            },
            tables[parent],
            shop.KEYS[parent],
        )
        for parent in sorted({fk.parent for fk in shop.FOREIGN_KEYS})
    )


def cascade_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a cascading delete along the contracts' foreign keys would remove, with the round and reason.

    Removing an order orphans its payments and events in the next ``removal_round``, which starts at 1. A null
    foreign key never causes a removal.
    """
    return find_cascading_orphans(*load_bronze_and_contracts(spark, data_dir))


def reconcile_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ids where orders and payments do not reconcile, each with its highest-priority ``finding``.

    An order should have exactly one payment, made within the payment term and, if charged, for the full amount.
    Both sides are deduplicated to their first versions before the comparison.
    """
    tables = shop.read_bronze_layer(spark, data_dir, "orders", "payments")
    first_versions = get_first_versions(tables["orders"], "order_id")
    orders = first_versions.withColumn(
        "order_amount", nan_to_null(first_versions, "order_amount")
    )
    payments = keep_first(tables["payments"], ["payment_id"]).where(
        "order_id IS NOT NULL"
    )
    # Date and status are only used for orders with a single payment, so the choice of aggregate is arbitrary.
    payments_by_order = payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        F.sum(nan_to_null(payments, "amount_paid")).alias("total_paid"),
        F.max("payment_date").alias("payment_date"),
        F.max(F.col("payment_status").isin(*shop.CHARGED_STATUSES)).alias("charged"),
    )
    paid_on_time = F.datediff("payment_date", "order_date").between(
        0, shop.PAYMENT_TERM_DAYS
    )
    paid_in_full = (
        F.abs(F.col("total_paid") - F.col("order_amount")) <= AMOUNT_TOLERANCE
    )
    finding = (
        F.when(F.isnull("ingest_seq"), "no_order")
        .when(F.isnull("payment_count"), "no_payment")
        .when(F.col("payment_count") > 1, "several_payments")
        .when(~holds(paid_on_time), "date_out_of_range")
        .when(F.col("charged") & ~holds(paid_in_full), "amount_differs")
    )
    findings = (
        orders.join(payments_by_order, "order_id", "full")
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
    report = findings.select(
        "order_id", "finding", "payment_count", "order_amount", "total_paid"
    )
    return report.fillna(0, ["payment_count", "total_paid"])
