"""Build the gold layer by repairing the bronze tables.

Missing and invalid values are replaced in place. Only orders are deduplicated. Orders with unknown customers are
dropped, and the drop cascades to their payments. Outliers are kept, as are events whose order was dropped.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.operators import repair
from tablegate.operators.duplicates import keep_first
from tablegate.operators.joins import drop_orphans, mark_orphans
from tablegate.runtime.frames import Tables, create_small_df, union_all
from tablegate.runtime.session import parallel_map, run_in_parallel
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.tables import store, write_csv

# Static fixes per dataset. The products fix is built at runtime because it depends on the median price.
FIXES = {
    "customers": (repair.fill_missing("state", "NA"),),
    "orders": (
        repair.fill_missing("channel", "unknown"),
        repair.replace_invalid(
            "order_status", shop.ORDER_STATUSES, "pending", action="reset_status"
        ),
        repair.clip_lower("quantity", 1),
    ),
    "payments": (
        repair.replace_invalid(
            "payment_method", shop.PAYMENT_METHODS, "wallet", action="reset_method"
        ),
    ),
    "events": (repair.cap_time("event_timestamp", shop.PERIOD_END),),
}


class GoldTable(NamedTuple):
    """A stored gold table and its write metrics. ``first_rows`` is the deduplicated row count, including orphans."""

    rows: DataFrame
    first_rows: int
    orphan_rows: int
    changed_rows: int


def _get_fixes(dataset: str, raw_df: DataFrame) -> Sequence[repair.Fix]:
    if dataset == "products":
        return [repair.fill_with_median(raw_df, "unit_price")]
    return FIXES[dataset]


def _apply_orphan_handling(
    dataset: str,
    bronze: Tables,
    orders: DataFrame | None,
    screen: Callable[..., DataFrame],
    sift: bool = False,
) -> DataFrame:
    """Return a dataset's unrepaired rows, using ``screen`` to drop or flag orphaned orders and payments.

    Orders are deduplicated first, so a later version never replaces an orphaned first version.
    """
    raw_df = bronze[dataset]
    if dataset == "orders":
        return screen(
            keep_first(raw_df, ["order_id"], sift=sift),
            ["customer_id"],
            bronze["customers"],
            source=raw_df,
        )
    if dataset == "payments":
        return screen(
            raw_df,
            ["order_id"],
            build_gold_table("orders", bronze) if orders is None else orders,
        )
    return raw_df


def build_gold_table(
    dataset: str,
    bronze: Tables,
    orders: DataFrame | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Return a dataset's repaired rows. The optional ``flag`` column is true where a value was filled or replaced.

    Payments depend on the gold ``orders``; pass them if available to avoid rebuilding them.
    """
    return repair.apply_fixes(
        _apply_orphan_handling(dataset, bronze, orders, drop_orphans),
        _get_fixes(dataset, bronze[dataset]),
        flag,
    )


def write_gold(
    spark: SparkSession, bronze: Tables, output_dir: str, with_csv: bool = False
) -> dict[str, GoldTable]:
    """Overwrite the five ``gold_<dataset>`` tables. Row counts are observed during the write to avoid an extra scan."""

    def write_dataset(
        dataset: str, orders: DataFrame | None = None
    ) -> dict[str, GoldTable]:
        df = _apply_orphan_handling(
            dataset, bronze, orders, partial(mark_orphans, sift=True), sift=True
        )
        flagged_df = (
            df if "orphan" in df.columns else df.withColumn("orphan", F.lit(False))
        )
        observation = Observation()
        observed_df = repair.apply_fixes(
            flagged_df, _get_fixes(dataset, bronze[dataset]), "changed"
        ).observe(
            observation,
            F.expr("count(*) AS first_rows"),
            F.expr("count_if(orphan) AS orphan_rows"),
            F.expr("count_if(changed AND NOT orphan) AS changed_rows"),
        )
        stored_df = store(
            observed_df.where("NOT orphan").drop("orphan", "changed"),
            f"{output_dir}/gold_{dataset}",
        )
        # Payments depend on the gold orders. All other tables are independent.
        downstream_tables, _ = run_in_parallel(
            spark,
            lambda: write_dataset("payments", stored_df) if dataset == "orders" else {},
            lambda: with_csv
            and write_csv(stored_df, f"{output_dir}/csv/gold_{dataset}", gzip=True),
        )
        return {dataset: GoldTable(stored_df, **observation.get), **downstream_tables}

    write_results = parallel_map(
        spark, ("customers", "products", "orders", "events"), write_dataset
    )
    return {
        dataset: table
        for tables in write_results.values()
        for dataset, table in tables.items()
    }


def build_gold(
    spark: SparkSession, bronze: Tables, output_dir: str
) -> tuple[Tables, DataFrame]:
    """Run ``write_gold`` with gzipped CSV copies and return the gold tables and a row count reconciliation."""
    write_results = write_gold(spark, bronze, output_dir, with_csv=True)
    gold = {dataset: table.rows for dataset, table in write_results.items()}
    labeled_dfs = (
        layer[dataset].selectExpr(
            f"'{dataset}' AS dataset", f"{layer is gold} AS is_gold"
        )
        for layer in (bronze, gold)
        for dataset in gold
    )
    collected_counts = (
        union_all(labeled_dfs).groupBy("dataset", "is_gold").count().collect()
    )
    row_counts = {
        (dataset, is_gold): count for dataset, is_gold, count in collected_counts
    }

    def reconcile_counts(dataset: str) -> tuple:
        _, deduplicated_rows, orphan_rows, changed_rows = write_results[dataset]
        bronze_rows = row_counts.get((dataset, False), 0)
        gold_rows = row_counts.get((dataset, True), 0)
        return (
            dataset,
            bronze_rows,
            bronze_rows - deduplicated_rows,
            orphan_rows,
            gold_rows,
            changed_rows,
        )

    schema = """dataset string, bronze_rows bigint, duplicate_rows bigint, orphan_rows bigint, gold_rows bigint,
        changed_rows bigint"""
    return gold, create_small_df(spark, map(reconcile_counts, write_results), schema)


def build_gold_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gold layer as Parquet and gzipped CSV, and return a row count reconciliation per dataset.

    Every bronze row counts as a duplicate, an orphan or a gold row. ``changed_rows`` counts the repaired gold rows.
    """
    _, reconciliation = build_gold(
        spark,
        shop.read_bronze_layer(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )
    return reconciliation


def repair_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold customers, with null states filled with ``NA``."""
    return build_gold_table(
        "customers", shop.read_bronze_layer(spark, data_dir, "customers")
    ).drop("ingested_at")


def repair_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold products, with missing prices imputed with the exact catalog median."""
    bronze = shop.read_bronze_layer(spark, data_dir, "products")
    return build_gold_table("products", bronze, flag="price_filled").drop("ingested_at")


def repair_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold orders: keep the first version, repair values and drop orders with unknown customers."""
    return build_gold_table(
        "orders", shop.read_bronze_layer(spark, data_dir, "orders", "customers")
    ).drop("ingested_at")


def repair_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold payments: replace invalid methods and drop payments with no matching gold order."""
    bronze = shop.read_bronze_layer(spark, data_dir, "payments", "orders", "customers")
    return build_gold_table("payments", bronze).drop("ingested_at")


def repair_events(
    spark: SparkSession, data_dir: str, clear_links: bool = False
) -> DataFrame:
    """Return the gold events: cap null and future timestamps and flag references to orders missing from gold.

    With ``clear_links``, those dangling references are also set to null.
    """
    bronze = shop.read_bronze_layer(spark, data_dir, "events", "orders", "customers")
    repaired_df = build_gold_table("events", bronze).drop("ingested_at")
    events = mark_orphans(
        repaired_df,
        ["order_id"],
        build_gold_table("orders", bronze),
        flag="dangling_order",
        optional=True,
    )
    return (
        events.withColumn("order_id", F.expr("if(dangling_order, null, order_id)"))
        if clear_links
        else events
    )
