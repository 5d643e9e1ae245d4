"""Publish data to consumers and apply retention policies."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import as_date
from tablegate.functions.values import holds, to_money, nan_to_null
from tablegate.operators.duplicates import get_first_versions
from tablegate.operators.joins import HotKeys, drop_orphans, lookup, mark_orphans
from tablegate.plans.layers.placement import Reference, carried_over
from tablegate.runtime.frames import Tables, union_all
from tablegate.runtime.session import parallel_map
from tablegate.runtime.workspace import resolve_output_dir, scratch_scope
from tablegate.sources.config import load_catalog
from tablegate.sources.tables import read_csv, read_layer, store, write_csv

# Maps each dataset to its star schema table and business date partition column.
STAR_TABLES = {
    "customers": ("dim_customer", ()),
    "products": ("dim_product", ()),
    "orders": ("fact_order", ("order_date",)),
    "payments": ("fact_payment", ("payment_date",)),
    "events": ("fact_event", ("event_date",)),
}
MONEY_COLUMNS = (
    "unit_price",
    "cost_price",
    "unit_price_at_order",
    "shipping_amount",
    "order_amount",
    "amount_paid",
)


def _build_star_table(
    dataset: str, raw_df: DataFrame, published: Tables, partition_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by primary key and drop orphaned rows. Orphaned optional foreign keys are set to null instead."""
    key = shop.KEYS[dataset]
    foreign_keys = (fk for fk in shop.FOREIGN_KEYS if fk.child == dataset)
    references = [
        Reference(fk.column, published[fk.parent], [fk.column], fk.optional)
        for fk in foreign_keys
    ]

    def enforce_key_constraints(df: DataFrame) -> DataFrame:
        df = get_first_versions(df, key)
        for ref in references:
            if ref.optional:
                marked_df = mark_orphans(df, [ref.name], ref.parent, source=raw_df)
                df = marked_df.withColumn(
                    ref.name, F.when(~F.col("orphan"), F.col(ref.name))
                ).drop("orphan")
            else:
                df = drop_orphans(df, [ref.name], ref.parent, source=raw_df)
        return df

    keyed_df = raw_df.where(nan_to_null(raw_df, key).isNotNull()).select(
        *shop.COLUMNS[dataset], "ingest_seq"
    )
    dated_df = (
        keyed_df.withColumn("event_date", as_date("event_timestamp"))
        if dataset == "events"
        else keyed_df
    )
    df = carried_over(
        dated_df, partition_by, enforce_key_constraints, [key], references
    ).drop("ingest_seq")
    return df.withColumns(
        {name: to_money(F.col(name)) for name in MONEY_COLUMNS if name in df.columns}
    )


def write_star(spark: SparkSession, bronze: Tables, output_dir: str) -> Tables:
    """Overwrite the five star schema tables in dependency order and return the written tables, keyed by dataset."""
    published: dict[str, DataFrame] = {}

    def publish_table(dataset: str) -> DataFrame:
        table_name, partition_by = STAR_TABLES[dataset]
        with scratch_scope():
            df = _build_star_table(dataset, bronze[dataset], published, partition_by)
            return store(df, f"{output_dir}/{table_name}", partition_by)

    for stage in (["customers", "products"], ["orders"], ["payments", "events"]):
        published |= parallel_map(spark, stage, publish_table)
    return published


def publish_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five tables in ``STAR_TABLES`` so that analysts can join them without row loss or fan-out.

    Primary keys are unique, no foreign key is orphaned, and monetary columns are decimals. For verification, the result
    joins the written tables into one row per order with its segment, department, and payment and event counts.
    """
    star = write_star(
        spark,
        shop.read_bronze_layer(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )
    orders_df = star["orders"].select(
        "order_id", "order_date", "customer_id", "product_id", "order_amount"
    )
    for dataset, attribute in (
        ("customers", "customer_segment"),
        ("products", "department"),
    ):
        key = shop.KEYS[dataset]
        orders_df = lookup(
            orders_df,
            star[dataset].select(key, attribute),
            [key],
            hot=HotKeys(star["orders"], [key]),
        )

    child_tables = {"payment_rows": star["payments"], "event_rows": star["events"]}
    child_keys_df = union_all(
        df.select("order_id", F.lit(True).alias(name))
        for name, df in child_tables.items()
    )
    counts_df = child_keys_df.groupBy("order_id").agg(
        *(F.count(name).alias(name) for name in child_tables)
    )
    return orders_df.join(counts_df, "order_id", "left").fillna(0, list(child_tables))


def export_layer_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = "bronze",
    gzip: bool = True,
) -> DataFrame:
    """Export each dataset in a layer to ``csv/<layer>_<dataset>`` and return the customers read back from CSV.

    Quotes, line breaks, spaces and fractional seconds are preserved. Only empty strings change, reading back as null.
    Files are written as ``.csv.gz``; disable ``gzip`` for tools that need plain text, which is several times larger.
    """
    prefix = f"{resolve_output_dir(spark, output_dir)}/csv/{layer}"
    tables = read_layer(spark, data_dir, layer, shop.DATASETS)
    parallel_map(
        spark,
        tables,
        lambda dataset: write_csv(tables[dataset], f"{prefix}_{dataset}", gzip),
    )
    return read_csv(spark, f"{prefix}_customers", tables["customers"].schema).drop(
        "ingested_at"
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str = "2026-07-01",
) -> DataFrame:
    """Split each dataset into retained and expired rows by its retention period at ``as_of``, and count both.

    Rows are written to ``retained_<dataset>/retention=kept`` and ``retention=expired``. Rows with a null date are
    retained, and no source data is deleted.
    """
    output_path = resolve_output_dir(spark, output_dir)
    catalog = load_catalog(spark, data_dir)

    def split_by_retention(dataset: str) -> DataFrame:
        entry = catalog[dataset]
        cutoff = date.fromisoformat(as_of) - timedelta(days=entry.retention_days)
        record_date = as_date(entry.time_column)
        retention = F.when(holds(record_date < cutoff), "expired").otherwise("kept")
        df = shop.bronze(spark, data_dir, dataset).withColumn("retention", retention)
        is_retained = F.col("retention") == "kept"
        return store(
            df, f"{output_path}/retained_{dataset}", ["retention"], cluster=False
        ).agg(
            F.lit(dataset).alias("dataset"),
            F.lit(cutoff).alias("cutoff_date"),
            F.count_if(is_retained).alias("kept_rows"),
            F.count_if(~is_retained).alias("expired_rows"),
            F.count_if(F.isnull(record_date)).alias("undated_rows"),
            F.min(F.when(is_retained, record_date)).alias("oldest_kept"),
        )

    return union_all(parallel_map(spark, catalog, split_by_retention).values())
