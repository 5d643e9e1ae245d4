"""Timeliness and volume checks for data feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablegate import shop
from tablegate.operators import arrivals
from tablegate.runtime.frames import Tables
from tablegate.sources.config import load_catalog


def _load_tables_and_slas(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, dict[str, int]]:
    """Return the catalog's bronze tables and each table's maximum allowed interval between loads, in seconds."""
    catalog = load_catalog(spark, data_dir)
    sla_seconds = {
        dataset: 60 * entry.overdue_after_minutes for dataset, entry in catalog.items()
    }
    return shop.read_bronze_layer(spark, data_dir, *catalog), sla_seconds


def check_freshness_sla(
    spark: SparkSession,
    data_dir: str,
    first_day: str = shop.PERIOD_START,
    last_day: str = shop.PERIOD_END,
) -> DataFrame:
    """Report the age of the latest load at 23:59:59, and whether the next was overdue, per dataset and day.

    A load is overdue after the catalog's load cadence plus its SLA. Days with no loads are included.
    """
    start_date, end_date = (
        datetime.fromisoformat(day).date() for day in (first_day, last_day)
    )
    return arrivals.compute_daily_freshness(
        *_load_tables_and_slas(spark, data_dir), start_date, end_date
    )


def load_outages(
    spark: SparkSession, data_dir: str, as_of: str | None = None, due_rows: float = 5
) -> DataFrame:
    """List every ingestion gap that breached its feed's SLA, whether resolved or still ongoing at ``as_of``.

    Empty loads are not recorded, so a gap in a low-volume feed may not be an outage. ``rows_were_due`` flags gaps where
    at least ``due_rows`` rows were expected. With five expected rows, the probability of none arriving by chance is under 1%.
    """
    return arrivals.detect_outages(
        *_load_tables_and_slas(spark, data_dir), as_of
    ).selectExpr(
        "* EXCEPT (silent_seconds)",
        "silent_seconds div 60 AS silent_minutes",
        f"coalesce(expected_rows >= {due_rows}, false) AS rows_were_due",
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts per fact table, flagged ``low`` or ``high`` if under half or over twice the baseline.

    The baseline is the median of the previous four weeks, so unlike a fixed threshold it adapts to growth.
    """
    return arrivals.detect_volume_anomalies(
        arrivals.compute_daily_volumes(
            shop.read_bronze_layer(spark, data_dir, *shop.FACTS)
        )
    )


def event_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and future-dated event counts, plus p95 and maximum ingestion lag, per load date."""
    lateness_df = arrivals.compute_daily_lateness(
        shop.bronze(spark, data_dir, "events"),
        "event_timestamp",
        shop.EVENT_DELAY_SECONDS,
    )
    return lateness_df.selectExpr(
        "load_date",
        "timed_rows AS event_rows",
        "early_rows",
        "late_rows",
        "p95_lag",
        "max_lag",
    )
