"""Data freshness, lateness and volume monitoring.

Tables are first aggregated to one row per dataset and day or time bucket. The window functions run over these
aggregates, so window partition sizes do not depend on the input row count.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablegate.functions.ratios import status, total
from tablegate.functions.times import (
    add_seconds,
    as_date,
    timestamp_ntz_literal,
    seconds_between,
)
from tablegate.operators.quantiles import compute_distribution, compute_quantiles
from tablegate.runtime.frames import (
    Tables,
    get_tables_session,
    create_small_df,
    union_all,
)
from tablegate.runtime.workspace import materialize


def _daily_window() -> WindowSpec:
    return Window.partitionBy("dataset").orderBy("load_date")


def _trailing_quantile(value: Column | str, days: int, level: float = 0.5) -> Column:
    return F.percentile(value, level).over(_daily_window().rowsBetween(-days, -1))


def _union_load_times(tables: Tables) -> DataFrame:
    return union_all(
        df.select(F.lit(dataset).alias("dataset"), "ingested_at")
        for dataset, df in tables.items()
    )


def compute_daily_volumes(tables: Tables, *extra_dates: date) -> DataFrame:
    """Return ``row_count`` per ``dataset`` and ``load_date``, zero-filling gaps in each dataset's date range.

    The date range is extended to include ``extra_dates``.
    """
    loads_df = _union_load_times(tables).select(
        "dataset", as_date("ingested_at").alias("load_date"), F.lit(1).alias("rows")
    )
    padding_rows = [(dataset, day, 0) for dataset in tables for day in extra_dates]
    by_day = loads_df.union(
        create_small_df(loads_df.sparkSession, padding_rows, loads_df.schema)
    ).groupBy("dataset", "load_date")
    gap_end = F.coalesce(
        F.date_sub(F.lead("load_date").over(_daily_window()), 1), "load_date"
    )
    counts_df = by_day.agg(F.sum("rows").alias("rows")).withColumn("gap_end", gap_end)
    calendar_df = counts_df.withColumn(
        "day", F.explode(F.sequence("load_date", "gap_end"))
    )
    return calendar_df.selectExpr(
        "dataset", "day AS load_date", "if(day = load_date, rows, 0) AS row_count"
    )


def detect_volume_anomalies(
    volumes_df: DataFrame, days: int = 28, factor: float = 2
) -> DataFrame:
    """Flag daily volumes that differ from the median of the preceding ``days`` by a ratio greater than ``factor``.

    Expects the output of ``compute_daily_volumes``.
    """
    trailing_median = F.when(
        F.row_number().over(_daily_window()) > days,
        _trailing_quantile("row_count", days),
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    verdict = (
        F.when(F.isnull(baseline), "no_baseline")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return volumes_df.withColumn("baseline", trailing_median).withColumn(
        "verdict", verdict
    )


def forecast_daily_volumes(
    volumes_df: DataFrame, error_multiplier: float = 1.7, seasonality_weeks: int = 26
) -> DataFrame:
    """Add ``expected_rows``, ``lower_bound`` and ``upper_bound`` to the output of ``compute_daily_volumes``.

    Each forecast uses only earlier days: the level of the last two weeks, which tracks growth, times a day-of-week
    seasonal factor. The margin is ``error_multiplier`` times the 80th percentile of the relative forecast error over
    the last eight weeks, and is never narrower than Poisson noise. All estimates are quantiles, so an outage or an
    outlier does not distort later forecasts.
    """
    row_count = F.col("row_count")
    expected = F.col("expected_rows")
    weekday_window = Window.partitionBy("dataset", F.weekday("load_date")).orderBy(
        "load_date"
    )
    seasonal_factor = F.percentile("week_share", 0.5).over(
        weekday_window.rowsBetween(-seasonality_weeks, -1)
    )
    deseasonalized = F.try_divide(row_count, F.col("rhythm"))
    level = (
        _trailing_quantile(deseasonalized, 7) + _trailing_quantile(deseasonalized, 14)
    ) / 2
    p80_error = _trailing_quantile(
        F.try_divide(F.abs(row_count - expected), expected), 56, level=0.8
    )
    margin = F.greatest(error_multiplier * p80_error * expected, 2 * F.sqrt(expected))
    return (
        volumes_df.withColumn(
            "week_share",
            F.try_divide(
                row_count, F.avg(row_count).over(_daily_window().rowsBetween(-6, 0))
            ),
        )
        .withColumn("rhythm", F.coalesce(seasonal_factor, F.lit(1)))
        .withColumn("expected_rows", F.coalesce(level * F.col("rhythm"), F.lit(0)))
        .withColumns(
            {
                "lower_bound": F.greatest(expected - margin, F.lit(0)),
                "upper_bound": expected + margin,
            }
        )
        .drop("week_share", "rhythm")
    )


def compute_daily_freshness(
    tables: Tables, allowed_seconds: Mapping[str, int], start_date: date, end_date: date
) -> DataFrame:
    """Return each dataset's latest load time, its age and its freshness status as of 23:59:59 on each day."""
    # A load after 23:59:59 misses that day's check and counts toward the next day.
    next_check_date = (
        F.col("ingested_at") + F.expr("INTERVAL '0.999999' SECOND")
    ).cast("date")
    by_day = _union_load_times(tables).groupBy(
        "dataset", F.greatest(next_check_date, F.lit(start_date)).alias("load_date")
    )
    thresholds_df = create_small_df(
        get_tables_session(tables),
        allowed_seconds.items(),
        "dataset string, allowed bigint",
    )
    calendar_df = thresholds_df.withColumn(
        "load_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    daily_loads_df = calendar_df.join(
        by_day.agg(F.max("ingested_at").alias("newest")),
        ["dataset", "load_date"],
        "left",
    )

    check_time = add_seconds(F.col("load_date").cast("timestamp_ntz"), 24 * 60 * 60 - 1)
    age = seconds_between(F.col("newest_load"), check_time)
    return daily_loads_df.withColumn(
        "newest_load", F.max("newest").over(_daily_window())
    ).select(
        "dataset",
        F.col("load_date").alias("check_date"),
        "newest_load",
        age.alias("age_seconds"),
        status(age <= F.col("allowed")).alias("status"),
    )


def detect_outages(
    tables: Tables,
    allowed_seconds: Mapping[str, int],
    as_of: str | datetime | None = None,
) -> DataFrame:
    """Return ``silent_from``, ``resumed_at`` and ``silent_seconds`` for each ingestion gap over ``allowed_seconds``.

    ``resumed_at`` is null if the gap is still open at ``as_of``, which defaults to the latest load of any dataset.
    Later loads are ignored. ``expected_rows`` is the dataset's average volume over a period of that length, which
    distinguishes an outage from low traffic. Loads are bucketed by the allowed duration. A longer gap cannot fit
    inside one bucket, so only the first and last load of each bucket are needed.
    """
    thresholds_df = create_small_df(
        get_tables_session(tables),
        allowed_seconds.items(),
        "dataset string, allowed bigint",
    )
    loads_df = (
        _union_load_times(tables)
        if as_of is None
        else _union_load_times(tables).where(
            F.col("ingested_at") <= timestamp_ntz_literal(as_of)
        )
    )
    seconds_since_min_date = seconds_between(
        timestamp_ntz_literal(date.min), F.col("ingested_at")
    )
    bucket = F.floor(seconds_since_min_date / F.greatest("allowed", F.lit(1))).alias(
        "slot"
    )
    # Broadcast the thresholds, which have only one row per dataset.
    by_bucket = loads_df.join(F.broadcast(thresholds_df), "dataset").groupBy(
        "dataset", "allowed", bucket
    )
    load_bounds = F.min("ingested_at").alias("first_load"), F.max("ingested_at").alias(
        "silent_from"
    )
    buckets_df = materialize(by_bucket.agg(*load_bounds, F.count("*").alias("rows")))

    dataset_window = Window.partitionBy("dataset")
    gap_start = F.col("silent_from")
    cutoff = (
        buckets_df.agg(F.max(gap_start)).scalar()
        if as_of is None
        else timestamp_ntz_literal(as_of)
    )
    history_seconds = seconds_between(
        F.min("first_load").over(dataset_window), F.max(gap_start).over(dataset_window)
    )
    rows_per_second = F.try_divide(F.sum("rows").over(dataset_window), history_seconds)
    gaps_df = buckets_df.withColumns(
        {
            "resumed_at": F.lead("first_load").over(dataset_window.orderBy("slot")),
            "rate": rows_per_second,
        }
    )
    gap_end = F.coalesce("resumed_at", cutoff)
    return gaps_df.where(gap_end > add_seconds(gap_start, F.col("allowed"))).select(
        "dataset",
        "silent_from",
        "resumed_at",
        (F.col("rate") * seconds_between(gap_start, gap_end)).alias("expected_rows"),
        seconds_between(gap_start, gap_end).alias("silent_seconds"),
    )


def compute_daily_lateness(
    df: DataFrame, time_column: str, allowed_seconds: int
) -> DataFrame:
    """Summarize the lag from event time to ingestion time per ``load_date``, in whole seconds.

    ``early_rows`` counts rows ingested before their event time, which suggests clock skew. These rows are excluded
    from the exact ``p95_lag`` and ``max_lag``.
    """
    event_time = F.col(time_column)
    ingested_at = F.col("ingested_at")
    lag = F.when(ingested_at < event_time, -1).otherwise(
        seconds_between(event_time, ingested_at)
    )
    lags_df = compute_distribution(
        df.withColumn("load_date", as_date("ingested_at")), lag, ["load_date"]
    )
    value = F.col("value")
    frequency = F.col("frequency")
    counts_df = lags_df.groupBy("load_date").agg(
        F.sum(frequency).alias("timed_rows"),
        total(F.when(value < 0, frequency)).alias("early_rows"),
        total(F.when(value > allowed_seconds, frequency)).alias("late_rows"),
        F.max(F.when(value >= 0, value)).cast("long").alias("max_lag"),
    )
    return counts_df.join(
        compute_quantiles(lags_df.where(value >= 0), {"p95_lag": 0.95}, ["load_date"]),
        "load_date",
        "left",
    )
