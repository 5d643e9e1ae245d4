"""Low-cost approximate statistics for large columns, with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import as_date, timestamp_ntz_literal
from tablegate.operators import sketches
from tablegate.operators.duplicates import keep_first
from tablegate.runtime.session import parallel_map
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.merged import MergedTable

LARGE_MEASURES = (
    "orders.order_amount",
    "payments.amount_paid",
    "events.session_duration_seconds",
)
CARDINALITY_KEYS = (
    "orders.order_id",
    "orders.customer_id",
    "orders.product_id",
    "payments.order_id",
    "events.event_id",
    "events.customer_id",
)


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 for ``LARGE_MEASURES`` in a single scan, with a rank error of at most 0.1%."""
    tables = shop.read_bronze_for_refs(spark, data_dir, LARGE_MEASURES)
    return sketches.estimate_percentiles(tables, LARGE_MEASURES, (50, 95, 99))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find foreign key values with a frequency of at least ``share``, such as a guest account, and estimate their counts."""
    column_refs = [fk.name for fk in shop.FOREIGN_KEYS]
    return sketches.find_heavy_hitters(
        shop.read_bronze_for_refs(spark, data_dir, column_refs), column_refs, share
    )


def approx_key_cardinality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Estimate distinct counts for ``CARDINALITY_KEYS`` per load month and overall, typically within 1%.

    Estimates come from persisted daily sketches. Later runs sketch only the days on which a table has more rows than its
    stored sketch, however far that table lags. Finding those days reads only ingestion timestamps, from ``since`` onward.
    """

    def keep_most_complete_sketches(df: DataFrame) -> DataFrame:
        return keep_first(df, ["column_ref", "load_date"], [F.desc("total_rows")])

    path = f"{resolve_output_dir(spark, output_dir)}/daily_key_sketches"
    sketch_table = MergedTable(
        spark, path, sketches.DAILY_SKETCH_SCHEMA, keep_most_complete_sketches
    )
    tables = shop.read_bronze_for_refs(spark, data_dir, CARDINALITY_KEYS)
    if since:
        tables = {
            dataset: df.where(F.col("ingested_at") >= timestamp_ntz_literal(since))
            for dataset, df in tables.items()
        }
    if batch_number := sketch_table.next_number():
        tables = parallel_map(
            spark,
            tables,
            lambda dataset: _filter_stale_days(
                dataset, tables[dataset], sketch_table.versions()
            ),
        )
    sketch_table.merge(
        sketches.build_daily_sketches(tables, CARDINALITY_KEYS), batch_number
    )
    return sketches.estimate_cardinality(sketch_table.read())


def _filter_stale_days(
    dataset: str, df: DataFrame, sketches_df: DataFrame
) -> DataFrame:
    """Return the dataset's rows for load dates whose sketches are missing or incomplete."""
    dataset_sketches_df = sketches_df.where(
        F.col("column_ref").startswith(f"{dataset}.")
    )
    coverage_df = dataset_sketches_df.groupBy("load_date").agg(
        F.max("total_rows").alias("covered")
    )
    counts_df = (
        df.groupBy(as_date("ingested_at").alias("load_date"))
        .count()
        .join(coverage_df, "load_date", "left")
    )
    stale_days = [
        day
        for (day,) in counts_df.where("count > coalesce(covered, 0)")
        .select("load_date")
        .collect()
    ]
    if not stale_days:
        return df.limit(0)
    return df.where(
        (F.col("ingested_at") >= timestamp_ntz_literal(min(stale_days)))
        & as_date("ingested_at").isin(stale_days)
    )
