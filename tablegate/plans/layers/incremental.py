"""Incrementally update stored tables with new loads, without rewriting unaffected data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import timestamp_ntz_literal
from tablegate.functions.values import holds
from tablegate.operators.joins import distinct_keys, lookup
from tablegate.operators.repair import apply_fixes
from tablegate.plans.gold.repair import FIXES
from tablegate.runtime.files import StoragePath
from tablegate.runtime.workspace import materialize, resolve_output_dir
from tablegate.sources.merged import MergedTable
from tablegate.sources.tables import (
    rebalance_by_partition,
    read_like,
    replace_partitions,
    store,
    write_table,
)


def _matches_days(column_name: str, days: list[date | None]) -> Column:
    day_col = F.col(column_name)
    return day_col.isin([day for day in days if day is not None]) | (
        F.isnull(day_col) & F.lit(None in days)
    )


def refresh_daily_partitions(
    source_df: DataFrame, incoming_df: DataFrame, path: str, day_column: str
) -> list[date | None]:
    """Rebuild the partitions at ``path`` affected by ``incoming_df`` from ``source_df``, and return their dates.

    Whole partitions are overwritten, so the refresh is idempotent. Null dates form their own partition.
    """
    days = [day for (day,) in incoming_df.select(day_column).distinct().collect()]
    replace_partitions(
        rebalance_by_partition(
            source_df.where(_matches_days(day_column, days)), [day_column]
        ),
        path,
        [day_column],
    )
    return days


def refresh_late_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_until: str = "2025-12-01",
) -> DataFrame:
    """Write the orders loaded before ``loaded_until`` partitioned by date, then apply later loads incrementally.

    Only partitions with rows in a later load are rebuilt. Returns each partition's row count before and after, and
    whether it was ``replaced``.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/orders_by_date"
    orders = shop.bronze(spark, data_dir, "orders")
    is_initial_load = F.col("ingested_at") < timestamp_ntz_literal(loaded_until)
    initial_df = store(orders.where(is_initial_load), path, ["order_date"])
    counts_before = materialize(
        initial_df.groupBy("order_date").agg(F.count("*").alias("rows_before"))
    )
    refreshed_days = refresh_daily_partitions(
        orders, orders.where(~is_initial_load), path, "order_date"
    )

    counts_after = (
        read_like(orders, path)
        .groupBy("order_date")
        .agg(F.count("*").alias("rows_after"))
    )
    return lookup(
        counts_after, counts_before, ["order_date"], null_matches=True
    ).select(
        "order_date",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "rows_after",
        holds(_matches_days("order_date", refreshed_days)).alias("replaced"),
    )


def customer_dimension(spark: SparkSession, base_dir: str) -> MergedTable:
    """Return the table of latest customer versions, with the load numbers that created and last updated each one."""
    version_cols = [
        name for name in shop.COLUMNS["customers"] if name != "customer_id"
    ] + ["ingest_seq", "changed_by_load"]

    def get_latest_records(df: DataFrame) -> DataFrame:
        # A redelivered version has the same ingest_seq; break the tie in favor of the stored record.
        latest_record = F.max_by(
            F.struct(*version_cols), F.struct("ingest_seq", -F.col("changed_by_load"))
        )
        customers = df.groupBy("customer_id").agg(
            latest_record.alias("winner"), F.min("created_by_load").alias("created")
        )
        return customers.selectExpr(
            "customer_id", "winner.*", "created AS created_by_load"
        )

    schema = f"{shop.business_schema('customers')}, ingest_seq bigint, changed_by_load int, created_by_load int"
    return MergedTable(
        spark, f"{base_dir}/current_customers", schema, get_latest_records
    )


def _append_to_quarantine(df: DataFrame, path: str, load_number: int) -> None:
    """Append rows to a quarantine table, skipping any ``ingest_seq`` already quarantined by an earlier load."""
    if StoragePath(df.sparkSession, path).exists():
        quarantined_df = read_like(
            df.withColumn("load", F.lit(load_number)), path
        ).where(F.col("load") < load_number)
        df = lookup(
            df,
            distinct_keys(quarantined_df, ["ingest_seq"]),
            ["ingest_seq"],
            how="left_anti",
        )
    write_table(df, f"{path}/load={load_number}")


def merge_customers(spark: SparkSession, customers: DataFrame, base_dir: str) -> int:
    """Upsert raw customers into the dimension and return the load number. Rows with a null id are quarantined."""
    dimension = customer_dimension(spark, base_dir)
    load_number = dimension.next_number()
    _append_to_quarantine(
        customers.where("customer_id IS NULL"),
        f"{base_dir}/quarantine_current_customers",
        load_number,
    )
    incoming_df = apply_fixes(
        customers.where("customer_id IS NOT NULL"), FIXES["customers"]
    ).drop("ingested_at")
    dimension.merge(
        incoming_df.withColumns(
            {
                "changed_by_load": F.lit(load_number),
                "created_by_load": F.lit(load_number),
            }
        ),
        load_number,
    )
    return load_number


def upsert_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_until: str = "2025-07-01",
) -> DataFrame:
    """Write the customers loaded before ``loaded_until``, then upsert the later loads.

    The version with the highest ``ingest_seq`` replaces the whole record. Returns the dimension with each customer's
    merge ``outcome``: ``inserted``, ``updated`` or ``kept``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    customers = shop.bronze(spark, data_dir, "customers")
    is_initial_load = F.col("ingested_at") < timestamp_ntz_literal(loaded_until)
    merge_customers(spark, customers.where(is_initial_load), base_dir)
    load_number = merge_customers(spark, customers.where(~is_initial_load), base_dir)
    outcome = (
        F.when(F.col("created_by_load") == load_number, "inserted")
        .when(F.col("changed_by_load") == load_number, "updated")
        .otherwise("kept")
    )
    stored_df = customer_dimension(spark, base_dir).read()
    return stored_df.select(
        *shop.COLUMNS["customers"], "ingest_seq", outcome.alias("outcome")
    )
