"""Reconciliation between the bronze and gold layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import rules, shop
from tablegate.functions.ratios import total
from tablegate.functions.times import format_year_month
from tablegate.functions.values import nan_to_null
from tablegate.layout import get_business_columns
from tablegate.operators.checks import run_checks
from tablegate.operators.differences import diff_tables
from tablegate.operators.duplicates import mark_superseded
from tablegate.operators.fingerprint import fingerprint_tables
from tablegate.operators.joins import mark_orphans
from tablegate.operators.repair import log_entries, log_entry
from tablegate.plans.gold.repair import FIXES, build_gold_table
from tablegate.runtime.frames import Tables, union_all
from tablegate.runtime.session import parallel_map
from tablegate.runtime.workspace import materialize
from tablegate.sources.tables import read_layer


def _flag_raw_orders(bronze: Tables) -> DataFrame:
    """Add the ``repeated``, ``superseded`` and ``orphan`` flags to every bronze order row."""
    versions_df = mark_superseded(bronze["orders"], ["order_id"])
    return mark_orphans(
        versions_df, ["customer_id"], bronze["customers"], source=bronze["orders"]
    )


def repair_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair change log for orders and payments: one row per dropped row and per replaced value.

    The log traces each gold value back to its source value. Exact duplicate rows are logged once.
    """
    bronze = shop.read_bronze_layer(spark, data_dir, "orders", "payments", "customers")
    orders_df = _flag_raw_orders(bronze)
    payments_df = mark_orphans(
        bronze["payments"], ["order_id"], build_gold_table("orders", bronze)
    )
    duplicate_entry, orphan_entry = (
        F.array(log_entry(action)) for action in ("drop_duplicate", "drop_orphan")
    )
    order_entries = (
        F.when(F.col("superseded"), duplicate_entry)
        .when(F.col("orphan"), orphan_entry)
        .otherwise(log_entries(orders_df, FIXES["orders"]))
    )
    payment_entries = F.when(F.col("orphan"), orphan_entry).otherwise(
        log_entries(payments_df, FIXES["payments"])
    )
    return (
        _build_repair_log("orders", orders_df, order_entries)
        .union(_build_repair_log("payments", payments_df, payment_entries))
        .distinct()
    )


def _build_repair_log(dataset: str, df: DataFrame, entries: Column) -> DataFrame:
    key = F.col(shop.KEYS[dataset]).alias("key_value")
    log_df = df.select(
        F.lit(dataset).alias("dataset"), "ingest_seq", key, F.inline(entries)
    )
    columns = [
        "dataset",
        "ingest_seq",
        "repair_action",
        "key_value",
        "old_value",
        "new_value",
    ]
    return log_df.where("repair_action IS NOT NULL").select(columns)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down bronze row counts and amounts into duplicates, orphans and gold for each order month.

    The three categories sum to the bronze totals, which explains to finance why gold shows less revenue.
    """
    orders_df = _flag_raw_orders(
        shop.read_bronze_layer(spark, data_dir, "orders", "customers")
    )
    # Exact duplicates of a first version are indistinguishable, so group them and count only one as the first.
    copied_seq = F.when(
        F.expr("repeated AND NOT superseded"), F.col("ingest_seq")
    ).alias("copied_seq")
    amount = nan_to_null(orders_df, "order_amount")
    month = F.coalesce(format_year_month("order_date"), F.lit("undated")).alias(
        "order_month"
    )
    grouped_df = orders_df.groupBy(month, "superseded", "orphan", copied_seq).agg(
        F.count("*").alias("rows"),
        F.sum(amount).alias("amount"),
        F.max(amount).alias("one_amount"),
    )
    row_count = F.col("rows")
    deduplicated_count = (
        F.when(F.col("superseded"), 0)
        .when(F.isnotnull("copied_seq"), 1)
        .otherwise(row_count)
    )
    category_counts = {
        "bronze": row_count,
        "duplicate": row_count - deduplicated_count,
        "orphan": F.when(F.col("orphan"), deduplicated_count),
        "gold": F.when(~F.col("orphan"), deduplicated_count),
    }
    category_amounts = {
        name: F.when(count == row_count, F.col("amount")).when(
            count > 0, count * F.col("one_amount")
        )
        for name, count in category_counts.items()
    }
    return grouped_df.groupBy("order_month").agg(
        *(
            total(count).alias(f"{name}_rows")
            for name, count in category_counts.items()
        ),
        *(
            total(value).alias(f"{name}_amount")
            for name, value in category_amounts.items()
        ),
    )


def reference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of child rows with a matching parent per layer and foreign key, to show the repair's effect.

    Optional foreign keys count only the rows where the key is set.
    """
    bronze = shop.read_bronze_layer(spark, data_dir)
    orders_df = materialize(
        build_gold_table("orders", bronze).select(
            "order_id", "customer_id", "product_id"
        )
    )
    # The repair does not change the keys of the other tables, so both layers share one scan of them.
    tables = {
        **bronze,
        "gold_orders": orders_df,
        "gold_payments": build_gold_table("payments", bronze, orders_df),
    }

    def resolve_table(layer: str, dataset: str) -> str:
        return f"{layer}_{dataset}" if f"{layer}_{dataset}" in tables else dataset

    suite = []
    for layer in ("bronze", "gold"):
        for fk in shop.FOREIGN_KEYS:
            rule = rules.foreign_key(
                resolve_table(layer, fk.child),
                fk.column,
                resolve_table(layer, fk.parent),
            )
            suite.append(
                (rule.where_present() if fk.optional else rule).named(
                    f"{layer} {fk.name}"
                )
            )
    return run_checks(tables, suite).selectExpr(
        "split_part(rule, ' ', 1) AS layer",
        "split_part(rule, ' ', 2) AS relationship",
        "total_rows AS child_rows",
        "total_rows - failed_rows AS matched_rows",
        "try_divide(total_rows - failed_rows, total_rows) AS coverage",
    )


def _load_or_build_gold(
    spark: SparkSession, bronze: Tables, gold_dir: str | None
) -> Tables:
    if gold_dir:
        return read_layer(spark, gold_dir, "gold", bronze)
    orders_df = materialize(build_gold_table("orders", bronze))
    return parallel_map(
        spark,
        bronze,
        lambda name: (
            orders_df if name == "orders" else build_gold_table(name, bronze, orders_df)
        ),
    )


def layer_fingerprints(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Return each dataset's row count and content digest in bronze and gold, to compare builds without moving data.

    The gold layer is read from ``gold_dir`` if given, otherwise rebuilt from bronze.
    """
    bronze = shop.read_bronze_layer(spark, data_dir)
    bronze_df = fingerprint_tables(bronze, "dataset").toDF(
        "dataset", "bronze_rows", "bronze_digest"
    )
    gold_df = fingerprint_tables(
        _load_or_build_gold(spark, bronze, gold_dir), "dataset"
    ).toDF("dataset", "gold_rows", "gold_digest")
    return bronze_df.join(gold_df, "dataset").withColumn(
        "unchanged", F.col("bronze_digest") == F.col("gold_digest")
    )


def layer_differences(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Diff gold against bronze row by row, independently of the repair logic, to reveal any unintended changes.

    The gold layer is read from ``gold_dir`` if given, otherwise rebuilt from bronze.
    """
    bronze = shop.read_bronze_layer(spark, data_dir)
    gold = _load_or_build_gold(spark, bronze, gold_dir)

    def diff_dataset(dataset: str) -> DataFrame:
        diff_df = diff_tables(
            bronze[dataset],
            gold[dataset],
            "ingest_seq",
            get_business_columns(bronze[dataset]),
        )
        return diff_df.select(F.lit(dataset).alias("dataset"), "*")

    return union_all(parallel_map(spark, bronze, diff_dataset).values())
