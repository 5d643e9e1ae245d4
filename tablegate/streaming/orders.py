"""Streaming jobs for the order feed: validation per ingestion date and incremental repair into gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.ratios import total
from tablegate.functions.times import as_date, year_month_number
from tablegate.operators.duplicates import keep_first
from tablegate.operators.flags import flag_name, flag_rows, unpivot_flag_counts
from tablegate.operators.joins import mark_orphans
from tablegate.operators.repair import apply_fixes
from tablegate.plans.gold.repair import FIXES
from tablegate.plans.validation.orders import ORDER_ROW_RULES
from tablegate.rules import Kind
from tablegate.runtime.frames import union_all
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.history import daily_order_runs
from tablegate.sources.merged import MergedTable
from tablegate.streaming.feeds import (
    FILES_PER_BATCH,
    append_batch,
    read_bronze_stream,
    drain,
    read_batches,
)

# Uniqueness is stateful: later files can add duplicate IDs for a day. The other rules are evaluated once, on arrival.
_STATELESS_RULES = [rule for rule in ORDER_ROW_RULES if rule.kind != Kind.UNIQUE]
_STATELESS_FLAGS = [flag_name(rule) for rule in _STATELESS_RULES]
(_UNIQUE_FLAG,) = (
    flag_name(rule) for rule in ORDER_ROW_RULES if rule.kind == Kind.UNIQUE
)

_FLAGS_SCHEMA = ", ".join(
    [
        "ingest_date date, order_id bigint",
        *(f"{flag} boolean" for flag in _STATELESS_FLAGS),
    ]
)


def _daily_results(flags: DataFrame) -> DataFrame:
    """Aggregate flags into one suite run per ingestion date, timestamped at the end of that day."""
    counts_by_order = flags.groupBy("ingest_date", "order_id").agg(
        F.count("*").alias("rows"),
        *(F.count_if(flag).alias(flag) for flag in _STATELESS_FLAGS),
    )
    counts_by_day = counts_by_order.groupBy("ingest_date").agg(
        F.sum("rows").alias("total_rows"),
        total(F.when(F.col("rows") > 1, F.col("rows"))).alias(_UNIQUE_FLAG),
        *(F.sum(flag).alias(flag) for flag in _STATELESS_FLAGS),
    )
    run_metadata = {
        "run_id": F.date_format("ingest_date", "'orders_'yyyyMMdd"),
        "dataset": F.lit("orders"),
        "executed_at": F.date_format("ingest_date", "yyyy-MM-dd'T23:59:59+00:00'"),
    }
    return unpivot_flag_counts(counts_by_day, ORDER_ROW_RULES).withColumns(run_metadata)


def stream_incremental_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the ``daily_order_runs`` history with one run of the order rules per ingestion date.

    Order IDs must be unique within an ingestion date. Each order's ID and flags are logged, so a later file can
    update that date's run without rereading its earlier orders.
    """
    output_root = resolve_output_dir(spark, output_dir)
    parent_tables = shop.read_bronze_layer(spark, data_dir, "customers", "products")
    log_path = f"{output_root}/daily_order_flags"
    runs = daily_order_runs(spark, output_root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = batch_df.withColumns(
            {
                "ingest_date": as_date("ingested_at"),
                "month": year_month_number("ingested_at"),
            }
        )
        flagged_df = flag_rows(orders, _STATELESS_RULES, parent_tables)
        append_batch(
            flagged_df.select("ingest_date", "order_id", *_STATELESS_FLAGS, "month"),
            log_path,
            batch_id,
            "month",
        )
        months, ingest_dates = orders.agg(
            F.collect_set("month"), F.collect_set("ingest_date")
        ).first()
        if months:
            # List only this batch's month partitions, so file listing cost does not grow with the full log.
            flags = union_all(
                read_batches(spark, f"{log_path}/month={month}", _FLAGS_SCHEMA)
                for month in months
            )
            runs.merge(
                _daily_results(flags.where(F.col("ingest_date").isin(ingest_dates))),
                batch_id,
            )

    drain(
        read_bronze_stream(spark, data_dir, "orders", files_per_batch),
        f"{output_root}/checkpoints/daily_order_runs",
        process_batch,
    )
    return runs.read().select(
        "ingest_date", "rule", "total_rows", "failed_rows", "status"
    )


def stream_gold_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Repair incoming orders and merge them into ``current_gold_orders``, matching the result of a batch repair.

    If an order's first version has an unknown customer, it stays in the table flagged as ``withheld``. This
    suppresses later versions of the order, and consumers filter the row out.
    """
    output_root = resolve_output_dir(spark, output_dir)
    customers = shop.bronze(spark, data_dir, "customers")
    orders = MergedTable(
        spark,
        f"{output_root}/current_gold_orders",
        f"{shop.business_schema('orders')}, ingest_seq bigint, withheld boolean",
        lambda df: keep_first(df, ["order_id"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = mark_orphans(
            batch_df.drop("ingested_at"), ["customer_id"], customers, flag="withheld"
        )
        orders.merge(apply_fixes(flagged_df, FIXES["orders"]), batch_id)

    drain(
        read_bronze_stream(spark, data_dir, "orders", files_per_batch),
        f"{output_root}/checkpoints/current_gold_orders",
        process_batch,
    )
    return orders.read().where("NOT withheld").drop("withheld")
