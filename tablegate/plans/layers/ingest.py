"""Ingest uploads and raw Parquet deliveries into the bronze and silver layers."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.parsing import trim_to_null
from tablegate.functions.times import as_date, timestamp_ntz_literal
from tablegate.functions.values import column
from tablegate.layout import TECHNICAL_COLUMNS
from tablegate.operators.conform import conform_text, normalize_times
from tablegate.operators.joins import distinct_keys, lookup, mark_orphans
from tablegate.plans.gold.repair import write_gold
from tablegate.runtime.files import StoragePath
from tablegate.runtime.frames import create_small_df, union_all
from tablegate.runtime.session import parallel_map, run_in_parallel
from tablegate.runtime.workspace import materialize, resolve_output_dir
from tablegate.sources.config import load_contracts
from tablegate.sources.origins import (
    with_source_metadata,
    with_ingest_seq,
    with_file_digest,
)
from tablegate.sources.swaps import add_files, recover_pending_appends
from tablegate.sources.tables import (
    append_table,
    parquet_writer,
    read_like,
    write_table,
)


def land(upload: DataFrame, path: str) -> None:
    """Append complete files, whose rows already have ``ingested_at``, to the bronze table at ``path``.

    ``upload`` must come from ``with_source_metadata``. Rows are written unchanged, partitioned by ``ingest_date``.
    Files are identified by name and content digest. Already ingested files are skipped, so reruns and restarts are
    idempotent, while new content under an existing name counts as a new upload.
    """
    spark = upload.sparkSession
    df = with_file_digest(upload).withColumn("ingest_date", as_date("ingested_at"))
    recover_pending_appends(spark, path)
    if StoragePath(spark, path).exists():
        min_date, max_date = upload.agg(
            F.min(as_date("ingested_at")), F.max(as_date("ingested_at"))
        ).first()
        df = _filter_new_files(
            df,
            read_like(df, path).where(F.col("ingest_date").between(min_date, max_date)),
        )
    append_table(df, path, ["ingest_date"])


def read_landed(spark: SparkSession, path: str, upload_schema: str) -> DataFrame:
    """Read the table written by ``land`` for this upload schema, or return an empty DataFrame if it does not exist."""
    template_df = create_small_df(
        spark,
        [],
        f"{upload_schema}, ingest_date date, source_file string, source_row bigint",
    )
    return (
        read_like(template_df, path)
        if StoragePath(spark, path).exists()
        else template_df
    )


def land_delivery(
    spark: SparkSession, source: str, path: str, loaded_at: str | datetime
) -> DataFrame:
    """Ingest any Parquet file or directory without technical columns, like ``land``, and return the bronze table.

    ``ingested_at`` is set to ``loaded_at`` for all rows. ``ingest_seq`` is assigned without gaps in file name and row
    position order, continuing from the table's current maximum or starting at 1.
    """
    raw_df = spark.read.option("mergeSchema", True).parquet(source)
    if conflicting_cols := set(raw_df.columns) & set(TECHNICAL_COLUMNS):
        raise ValueError(
            f"a plain delivery cannot have the columns {sorted(conflicting_cols)}"
        )
    ingest_cols = {
        "ingested_at": timestamp_ntz_literal(loaded_at),
        "ingest_date": timestamp_ntz_literal(loaded_at).cast("date"),
    }
    df = with_file_digest(with_source_metadata(raw_df)).withColumns(ingest_cols)
    template_df = df.withColumn("ingest_seq", F.lit(0).cast("long")).select(
        *map(column, raw_df.columns), *TECHNICAL_COLUMNS
    )

    recover_pending_appends(spark, path)
    max_seq = 0
    if StoragePath(spark, path).exists():
        stored_df = read_like(template_df, path)
        df = _filter_new_files(df, stored_df)
        max_seq = stored_df.agg(F.max("ingest_seq")).first()[0] or 0
    sequenced_df = with_ingest_seq(df, first=max_seq + 1).select(
        *map(column, template_df.columns)
    )
    add_files(spark, path, parquet_writer(sequenced_df, ["ingest_date"]))
    return read_like(template_df, path)


def _filter_new_files(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return lookup(
        df,
        materialize(distinct_keys(stored_df, ["source_file"])),
        ["source_file"],
        how="left_anti",
    )


def ingest_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the uploaded orders to ``bronze_uploaded_orders`` and return that table.

    Nothing is trimmed, typed or rejected, so that later layers can always be rebuilt from what was received.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/bronze_uploaded_orders"
    land(with_source_metadata(shop.read_uploads(spark, data_dir, "orders")), path)
    return read_landed(spark, path, shop.upload_schema("orders"))


class Delivery(NamedTuple):
    """A Parquet file or directory without technical columns, and its load timestamp."""

    source: str
    loaded_at: str | datetime


def land_and_repair(
    spark: SparkSession, deliveries: Mapping[str, Sequence[Delivery]], output_dir: str
) -> DataFrame:
    """Ingest each shop dataset's deliveries sequentially into ``bronze_<dataset>``, then build the gold layer.

    Returns one row per bronze row, with its ``key_value`` and an ``in_gold`` flag.
    """

    def ingest_deliveries(dataset: str) -> DataFrame:
        path = f"{output_dir}/bronze_{dataset}"
        return [
            land_delivery(spark, source, path, loaded_at)
            for source, loaded_at in deliveries[dataset]
        ][-1]

    def flag_rows_in_gold(dataset: str) -> DataFrame:
        bronze_df = bronze[dataset].select(
            "ingest_seq", "ingested_at", F.col(shop.KEYS[dataset]).alias("key_value")
        )
        flagged_df = mark_orphans(
            bronze_df, ["ingest_seq"], gold[dataset].rows, flag="dropped"
        )
        return flagged_df.select(
            F.lit(dataset).alias("dataset"),
            *bronze_df.columns,
            F.expr("NOT dropped AS in_gold"),
        )

    bronze = parallel_map(spark, shop.DATASETS, ingest_deliveries)
    gold = write_gold(spark, bronze, output_dir)
    return union_all(parallel_map(spark, shop.DATASETS, flag_rows_in_gold).values())


def conform_silver_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the uploaded orders to their contract's types, write valid rows to silver and quarantine the rest.

    The quarantine table keeps the original strings so that the rows can be corrected and uploaded again.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    contract = load_contracts(spark, data_dir)["orders"]
    typed_df = conform_text(shop.read_uploads(spark, data_dir, "orders"), contract)
    # Parsing is expensive, so materialize once for both outputs. Only rejected rows need their original strings.
    is_accepted = F.col("failed_columns") == ""
    validated_df = materialize(
        typed_df.withColumn("original", F.when(~is_accepted, F.col("original")))
    )
    silver_df = validated_df.where(is_accepted).drop("original", "failed_columns")
    rejected_df = validated_df.where(~is_accepted).select(
        "original.*", "ingest_seq", "ingested_at", "failed_columns"
    )
    run_in_parallel(
        spark,
        lambda: write_table(
            silver_df, f"{base_dir}/silver_uploaded_orders", ["order_date"]
        ),
        lambda: write_table(rejected_df, f"{base_dir}/quarantine_uploaded_orders"),
    )
    return validated_df.select(
        "ingest_seq",
        *shop.COLUMNS["orders"],
        "failed_columns",
        is_accepted.alias("accepted"),
    )


def normalize_temporal(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each uploaded order date as a timestamp and label it ``ok``, ``missing``, ``unreadable`` or ``future``.

    With ``strict``, an unparseable value fails the job.
    """
    upload = shop.read_uploads(spark, data_dir, "orders").withColumn(
        "raw_value", F.col("order_date")
    )
    parse_status = (
        F.when(F.isnull(trim_to_null(F.col("raw_value"))), "missing")
        .when(F.isnull("order_date"), "unreadable")
        .when(F.col("order_date") > timestamp_ntz_literal(shop.PERIOD_END), "future")
        .otherwise("ok")
    )
    return normalize_times(upload, strict).select(
        "ingest_seq", "raw_value", "order_date", parse_status.alias("verdict")
    )
