"""Streaming jobs for the event feed: deduplication and quality metrics per 15-minute window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate import shop
from tablegate.functions.times import add_seconds, timestamp_ntz_literal
from tablegate.functions.values import holds, outside
from tablegate.operators.joins import mark_orphans
from tablegate.operators.repair import apply_fixes
from tablegate.plans.gold.repair import FIXES
from tablegate.runtime.session import run_in_parallel
from tablegate.runtime.workspace import resolve_output_dir
from tablegate.sources.merged import MergedTable
from tablegate.streaming.feeds import (
    FILES_PER_BATCH,
    append_batch,
    read_bronze_stream,
    drain,
)


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate events into the ``unique_events`` table, keeping each event's first version and delivery count."""
    output_root = resolve_output_dir(spark, output_dir)
    value_columns = [name for name in shop.COLUMNS["events"] if name != "event_id"] + [
        "ingest_seq"
    ]

    def deduplicate_events(df: DataFrame) -> DataFrame:
        first_version = F.min_by(F.struct(*value_columns), "ingest_seq").alias("first")
        deduplicated_df = df.groupBy("event_id").agg(
            first_version, F.sum("deliveries").alias("deliveries")
        )
        return deduplicated_df.select("event_id", "first.*", "deliveries")

    schema = f"{shop.business_schema('events')}, ingest_seq bigint, deliveries bigint"
    events = MergedTable(
        spark,
        f"{output_root}/unique_events",
        schema,
        deduplicate_events,
        key=["event_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        repaired_df = apply_fixes(
            batch_df.where("event_id IS NOT NULL"), FIXES["events"]
        )
        run_in_parallel(
            spark,
            lambda: events.merge(
                repaired_df.selectExpr("event_id", *value_columns, "1L AS deliveries"),
                batch_id,
            ),
            lambda: append_batch(
                batch_df.where("event_id IS NULL"),
                f"{output_root}/quarantine_unique_events",
                batch_id,
            ),
        )

    drain(
        read_bronze_stream(spark, data_dir, "events", files_per_batch),
        f"{output_root}/checkpoints/unique_events",
        process_batch,
    )
    return events.read()


def stream_event_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``event_windows`` with row and defect counts per 15-minute event-time window, including all late data."""
    output_root = resolve_output_dir(spark, output_dir)
    customers = shop.bronze(spark, data_dir, "customers").where(
        "customer_id IS NOT NULL"
    )
    event_time = F.col("event_timestamp")
    has_valid_time = holds(event_time <= timestamp_ntz_literal(shop.PERIOD_END))
    count_conditions = {
        "event_rows": F.lit(True),
        "orphan_rows": F.col("orphan"),
        "bad_type_rows": outside(F.col("event_type"), shop.EVENT_TYPES),
        "bad_duration_rows": ~holds(F.col("session_duration_seconds") >= 1),
        "late_rows": F.col("ingested_at")
        > add_seconds(event_time, shop.EVENT_DELAY_SECONDS),
    }

    def sum_window_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )

    schema = ", ".join(
        ["window_start timestamp_ntz", *(f"{name} bigint" for name in count_conditions)]
    )
    windows = MergedTable(
        spark, f"{output_root}/event_windows", schema, sum_window_counts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = mark_orphans(
            batch_df.where(has_valid_time), ["customer_id"], customers
        )
        window_start = F.window(event_time, "15 minutes")["start"].alias("window_start")
        flags = events.select(
            window_start,
            *(flag.cast("long").alias(name) for name, flag in count_conditions.items()),
        )
        run_in_parallel(
            spark,
            lambda: windows.merge(flags, batch_id),
            lambda: append_batch(
                batch_df.where(~has_valid_time),
                f"{output_root}/quarantine_event_windows",
                batch_id,
            ),
        )

    drain(
        read_bronze_stream(spark, data_dir, "events", files_per_batch),
        f"{output_root}/checkpoints/event_windows",
        process_batch,
    )
    return windows.read()
