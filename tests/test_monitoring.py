"""Tests for drift, volume and freshness monitoring, using hand-computed expected values."""

from datetime import date, datetime, timedelta

from tablegate.operators import arrivals, drift
from tests.support import collect_sorted_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)
NOON = datetime(2025, 1, 1, 12)


def test_categorical_drift_treats_null_as_category_and_skips_month_gaps(table):
    values_by_month = {
        JANUARY: ["a", "a", "b", None],
        FEBRUARY: ["a", ""],
        APRIL: ["a"],
    }
    rows = [
        ("t.x", month, value)
        for month, values in values_by_month.items()
        for value in values
    ]
    drift_df = drift.compute_categorical_drift(
        table("column_ref string, month_start date, value string", *rows)
    )
    assert collect_sorted_rows(drift_df) == [("t.x", FEBRUARY, 2, 1, 0.5)]


def test_numeric_drift_handles_tied_values(either_size, table):
    values_by_month = {
        JANUARY: [1.0, 2.0, 2.0, 3.0, None],
        FEBRUARY: [2.0, 2.0],
        APRIL: [9.0],
    }
    rows = [
        (month, value) for month, values in values_by_month.items() for value in values
    ]
    assert collect_sorted_rows(
        drift.compute_numeric_drift(table("month_start date, value double", *rows))
    ) == [(FEBRUARY, 2, 4, 0.25)]


def test_empty_days_count_as_zero_and_volume_thresholds_are_inclusive(table):
    ingest_times = [
        NOON + timedelta(day)
        for day, row_count in enumerate([2, 2, 4, 0, 5])
        for _ in range(row_count)
    ]
    volumes_df = arrivals.compute_daily_volumes(
        {"t": table("ingested_at timestamp_ntz", *ingest_times)}
    )
    results = collect_sorted_rows(
        arrivals.detect_volume_anomalies(volumes_df, days=2),
        "load_date",
        "baseline",
        "verdict",
    )
    assert [row[1:] for row in results] == [(None, "no_baseline")] * 2 + [
        (2.0, "ok"),
        (3.0, "low"),
        (2.0, "high"),
    ]


def test_load_after_freshness_cutoff_counts_toward_next_day(table):
    loads_df = table(
        "ingested_at timestamp_ntz",
        datetime(2025, 1, 1, 23, 59, 59, 1),
        datetime(2025, 1, 3, 23, 58, 59),
    )
    freshness_df = arrivals.compute_daily_freshness(
        {"t": loads_df}, {"t": 60}, JANUARY, date(2025, 1, 3)
    )
    results = [
        row[1:]
        for row in collect_sorted_rows(
            freshness_df, "check_date", "age_seconds", "status"
        )
    ]
    assert results == [(None, "FAIL"), (86399, "FAIL"), (60, "PASS")]


def test_only_gaps_exceeding_sla_are_outages(table):
    ingest_times = [NOON + timedelta(seconds=offset) for offset in (0, 60, 100, 200)]
    outages_df = arrivals.detect_outages(
        {"t": table("ingested_at timestamp_ntz", *ingest_times)}, {"t": 60}
    )
    assert collect_sorted_rows(outages_df) == [
        ("t", ingest_times[2], ingest_times[3], 2.0, 100)
    ]


def test_detects_ongoing_and_resolved_outages(table):
    ingest_times = [NOON + timedelta(seconds=offset) for offset in (0, 50, 1000)]
    feeds = {
        "dead": table("ingested_at timestamp_ntz", *ingest_times[:2]),
        "slow": table("ingested_at timestamp_ntz", *ingest_times),
    }
    sla_seconds = dict.fromkeys(feeds, 60)
    outages_df = arrivals.detect_outages(feeds, sla_seconds)
    assert collect_sorted_rows(outages_df) == [
        ("dead", ingest_times[1], None, 38.0, 950),
        ("slow", ingest_times[1], ingest_times[2], 2.85, 950),
    ]
    assert (
        collect_sorted_rows(
            arrivals.detect_outages(
                feeds, sla_seconds, as_of=NOON + timedelta(seconds=110)
            )
        )
        == []
    )
