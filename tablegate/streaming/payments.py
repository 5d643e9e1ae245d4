"""Streaming jobs for the payment feed: row-level validation and matching against the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import add_seconds
from tablegate.operators.flags import get_row_level_rules, with_failure_reasons
from tablegate.operators.grouping import reduce_by_key
from tablegate.operators.joins import distinct_keys, lookup
from tablegate.rules import Kind
from tablegate.runtime.frames import union_all
from tablegate.runtime.session import run_in_parallel
from tablegate.runtime.workspace import materialize, resolve_output_dir
from tablegate.sources.merged import MergedTable
from tablegate.streaming.feeds import (
    FILES_PER_BATCH,
    append_batch,
    read_bronze_stream,
    drain,
    read_batches,
)

PAYMENT_ROW_RULES = get_row_level_rules(
    shop.STANDARD_RULES["payments"], "payments", Kind.UNIQUE
)

_PAYMENT_COLUMNS = ("ingest_seq", "payment_id", "order_id", "ingested_at")
_ARRIVALS_SCHEMA = "order_id bigint, order_arrived_at timestamp_ntz"
_MATCHES_SCHEMA = """ingest_seq bigint, payment_id bigint, order_id bigint, ingested_at timestamp_ntz,
    order_arrived_at timestamp_ntz"""


def stream_payment_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append valid payments to silver, and quarantine invalid ones along with the rules they failed.

    The outputs are the ``destination=silver`` and ``destination=quarantine`` partitions of ``screened_payments``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/screened_payments"
    parent_tables = shop.read_bronze_layer(spark, data_dir, "orders")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        destination = (
            F.when(F.col("failed_count") == 0, "silver")
            .otherwise("quarantine")
            .alias("destination")
        )
        routed_df = with_failure_reasons(
            batch_df, PAYMENT_ROW_RULES, parent_tables
        ).select(*batch_df.columns, "failed_rules", destination)
        append_batch(routed_df, path, batch_id, "destination")

    drain(
        read_bronze_stream(spark, data_dir, "payments", files_per_batch),
        f"{output_root}/checkpoints/screened_payments",
        process_batch,
    )
    screened_df = read_batches(
        spark,
        path,
        f"{shop.bronze_schema('payments')}, failed_rules string, destination string",
    )
    return screened_df.select("ingest_seq", "payment_id", "failed_rules", "destination")


def _earliest_arrivals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(
        F.min("order_arrived_at").alias("order_arrived_at")
    )


def _earliest_matches(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*_PAYMENT_COLUMNS).agg(
        F.min("order_arrived_at").alias("order_arrived_at")
    )


def _filter_to_batch_orders(stored: MergedTable, batch_df: DataFrame) -> DataFrame:
    """Return stored rows for the batch's order IDs, using Parquet statistics to skip files outside the ID range."""
    if stored.next_number() == 0:
        return stored.versions()
    order_ids = materialize(
        reduce_by_key(
            batch_df, ["order_id"], lambda df: distinct_keys(df, ["order_id"])
        )
    )
    min_id, max_id = order_ids.agg(F.min("order_id"), F.max("order_id")).first()
    in_range_df = stored.versions().where(F.col("order_id").between(min_id, max_id))
    return materialize(lookup(in_range_df, order_ids, ["order_id"], how="left_semi"))


def _with_match_status(matches: DataFrame, grace_hours: int) -> DataFrame:
    """Add the match status as ``verdict``, treating orders that arrive after the grace period as missing."""
    payment_arrived_at = F.col("ingested_at")
    order_arrived_at = F.col("order_arrived_at")
    within_grace = order_arrived_at <= add_seconds(
        payment_arrived_at, grace_hours * 3600
    )
    status = (
        F.when(order_arrived_at <= payment_arrived_at, "matched")
        .when(within_grace, "order_late")
        .otherwise("orphan")
    )
    return matches.withColumns(
        {"order_arrived_at": F.when(within_grace, order_arrived_at), "verdict": status}
    )


def stream_payment_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    grace_hours: int = 24,
) -> DataFrame:
    """Join the payment and order streams, classifying each payment as ``matched``, ``order_late`` or ``orphan``.

    An order is late if it arrives after its payment but within the grace period. Each batch writes its own orders and
    payments, plus any earlier payments for those orders. Results depend only on ingestion times, not on file read order.
    """
    output_root = resolve_output_dir(spark, output_dir)
    arrivals = MergedTable(
        spark,
        f"{output_root}/order_arrivals",
        _ARRIVALS_SCHEMA,
        _earliest_arrivals,
        key=["order_id"],
    )
    matches = MergedTable(
        spark,
        f"{output_root}/payment_matches",
        _MATCHES_SCHEMA,
        _earliest_matches,
        key=_PAYMENT_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = batch_df.select("order_id", "order_arrived_at").dropna()
        new_payments = batch_df.where("order_arrived_at IS NULL")
        existing_orders, existing_payments = run_in_parallel(
            spark,
            lambda: _filter_to_batch_orders(arrivals, new_payments),
            lambda: _filter_to_batch_orders(matches, new_orders),
        )
        affected_payments = union_all([new_payments, existing_payments]).select(
            *_PAYMENT_COLUMNS
        )
        first_arrivals = reduce_by_key(
            union_all([new_orders, existing_orders]), ["order_id"], _earliest_arrivals
        )
        matches.merge(
            materialize(lookup(affected_payments, first_arrivals, ["order_id"])),
            batch_id,
        )
        arrivals.merge(new_orders, batch_id)

    payments = read_bronze_stream(spark, data_dir, "payments", files_per_batch).select(
        *_PAYMENT_COLUMNS
    )
    orders = read_bronze_stream(spark, data_dir, "orders", files_per_batch)
    combined_stream = union_all(
        [payments, orders.selectExpr("order_id", "ingested_at AS order_arrived_at")]
    )
    drain(combined_stream, f"{output_root}/checkpoints/payment_matches", process_batch)
    return _with_match_status(matches.read(), grace_hours).drop("ingested_at")
