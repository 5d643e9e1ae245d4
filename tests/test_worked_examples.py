"""Test jobs on small inputs against manually calculated results."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tablegate import shop
from tablegate.cli import find_jobs
from tests.support import assert_same_rows, collect_sorted_rows

NAN = float("nan")
DAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 3, 12)

# A valid default row for each dataset. Tests specify only the values they override.
VALID_ROWS = {
    "customers": (1, "mass", "SP", "Town", DAY, True, "active"),
    "products": (1, "SKU-1", "garden", "basic", 10.0, 4.0, 7, "active"),
    "orders": (1, DAY, 1, 1, "web", 1, 10.0, 0.0, 0.0, 10.0, "completed", None),
    "payments": (1, 1, DAY, "pix", "approved", 10.0, 1),
    "events": (1, NOON, 1, None, "search", "mobile", 60),
}


@pytest.fixture
def run(spark, make_shop):
    """Provide ``run(job_name, orders=[{overrides}, ...], ...)``. IDs and ``ingest_seq`` auto-increment from 1."""

    def build_rows(dataset: str, overrides: list[dict]) -> list[tuple]:
        defaults = dict(zip(shop.COLUMNS[dataset], VALID_ROWS[dataset]))
        generated_fields = (
            {shop.KEYS[dataset]: seq, "ingest_seq": seq, "ingested_at": NOON}
            for seq in count(1)
        )
        return [
            tuple((defaults | fields | override).values())
            for fields, override in zip(generated_fields, overrides)
        ]

    def run_job(job_name: str, quality_runs=(), **datasets: list[dict]):
        inputs = {"customers": [{}], "products": [{}]} | datasets
        tables = {
            f"bronze_{dataset}": build_rows(dataset, overrides)
            for dataset, overrides in inputs.items()
        }
        return find_jobs()[job_name](
            spark, make_shop(quality_runs=list(quality_runs), **tables)
        )

    return run_job


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour)


def result(
    run_id: str,
    timestamp: str,
    rule: str,
    status: str,
    failed_rows: int = 0,
    observed: str = "1",
) -> tuple:
    severity = {"key": "critical", "fill": "warning"}[rule]
    return (
        run_id,
        "d",
        rule,
        status,
        severity,
        observed,
        "1",
        failed_rows,
        "",
        2.0,
        timestamp,
    )


HISTORY = [
    result("z", "2025-03-03T23:00:00+00:00", "key", "FAIL", 4),
    result("z", "2025-03-03T23:00:00+00:00", "key", "FAIL", 4),
    result("z", "2025-03-04T00:10:00+00:00", "fill", "PASS", observed="0.5"),
    result("y", "2025-03-04T21:00:00-03:00", "fill", "FAIL", 1, observed="exception"),
    result("lost", "soon", "key", "PASS"),
    result("a", "2025-03-10T00:00:00+00:00", "key", "FAIL", 9),
    result("a", "unreadable", "fill", "fail", observed="0.25"),
    result("b", "2025-03-10T00:00:00+00:00", "key", "PASS"),
    result("c", "2025-03-24T00:00:00+00:00", "key", "FAIL", 2),
    result("c", "2025-03-24T00:00:00+00:00", "fill", "PASS", observed="1e-3"),
]


def test_incidents_span_runs_without_the_rule_and_can_remain_open(run):
    assert collect_sorted_rows(run("failure_incidents", HISTORY)) == [
        ("d", "fill", "y", make_timestamp(5), 1, 1, make_timestamp(10)),
        ("d", "key", "c", make_timestamp(24), 1, 2, None),
        ("d", "key", "z", make_timestamp(3, 23), 2, 9, make_timestamp(10)),
    ]


def test_regressions_compare_against_previous_result_per_rule(run):
    assert collect_sorted_rows(run("run_regressions", HISTORY)) == [
        ("a", make_timestamp(10), 0, 0, 1, 1),
        ("b", make_timestamp(10), 0, 0, 0, 1),
        ("c", make_timestamp(24), 1, 1, 0, 0),
        ("y", make_timestamp(5), 1, 0, 0, 0),
        ("z", make_timestamp(3, 23), 1, 1, 0, 0),
    ]


def test_warning_trends_skip_non_decimal_values_and_look_back_exactly_one_week(run):
    assert collect_sorted_rows(run("warning_trends", HISTORY)) == [
        ("d", "fill", date(2025, 3, 3), 2, 1, 0.5, None),
        ("d", "fill", date(2025, 3, 10), 1, 0, 0.25, 0.5),
        ("d", "fill", date(2025, 3, 24), 1, 0, None, None),
    ]


def test_quality_trends_group_runs_by_utc_start_date(run):
    assert_same_rows(
        collect_sorted_rows(run("quality_trends", HISTORY)),
        [
            (date(2025, 3, 3), "d", 1, 2, 50.0, 1),
            (date(2025, 3, 5), "d", 1, 1, 0.0, 0),
            (date(2025, 3, 10), "d", 2, 3, 100 / 3, 1),
            (date(2025, 3, 24), "d", 1, 2, 50.0, 1),
        ],
    )


def test_reliability_counts_exceptions_and_measures_duration_of_closed_incidents_only(
    run,
):
    assert collect_sorted_rows(run("rule_reliability", HISTORY)) == [
        ("d", "fill", 4, 0.25, 1, 2.0, 1, 1, 120.0),
        ("d", "key", 4, 0.75, 0, 2.0, 2, 2, 145.0),
    ]


def test_reconciliation_reports_first_applicable_finding(run):
    orders = [
        {},
        {},
        {},
        {},
        {},
        {"order_amount": NAN},
        {},
        {"order_id": 1, "order_amount": 99.0},
    ]
    payments = [
        {"order_id": 1, "payment_date": DAY + timedelta(2), "amount_paid": 10.01},
        {"payment_id": 1, "order_id": 2},
        {"order_id": 3, "payment_date": None},
        {"order_id": 3, "amount_paid": NAN},
        {"order_id": 4, "payment_date": DAY + timedelta(3), "amount_paid": 1.0},
        {"order_id": 5, "amount_paid": 10.02},
        {"order_id": 6},
        {"order_id": 7, "payment_status": "failed", "amount_paid": 0.0},
        {"order_id": 99},
        {"order_id": None},
    ]
    assert collect_sorted_rows(
        run("reconcile_orders_payments", orders=orders, payments=payments)
    ) == [
        (2, "no_payment", 0, 10.0, 0.0),
        (3, "several_payments", 2, 10.0, 10.0),
        (4, "date_out_of_range", 1, 10.0, 1.0),
        (5, "amount_differs", 1, 10.0, 10.02),
        (6, "amount_differs", 1, None, 10.0),
        (99, "no_order", 1, None, 10.0),
    ]


# An order with an exact duplicate and a later version, an orphan with a valid later version, and an undated order.
MIXED_ORDERS = [
    {},
    {"order_id": 1, "ingest_seq": 1},
    {"order_id": 1, "order_date": date(2025, 4, 1), "order_amount": 7.0},
    {"customer_id": 9, "order_amount": 5.0},
    {"order_id": 4, "order_amount": 3.0},
    {
        "order_date": None,
        "order_amount": NAN,
        "channel": None,
        "quantity": -2,
        "order_status": "Done",
    },
]


def test_revenue_bridge_classifies_each_row_once_in_its_order_month(run):
    assert collect_sorted_rows(run("revenue_bridge", orders=MIXED_ORDERS)) == [
        ("2025-03", 4, 2, 1, 1, 28.0, 13.0, 5.0, 10.0),
        ("2025-04", 1, 1, 0, 0, 7.0, 7.0, 0.0, 0.0),
        ("undated", 1, 0, 0, 1, 0.0, 0.0, 0.0, 0.0),
    ]


def test_change_log_records_all_dropped_rows_and_replaced_values(run):
    payments = [{"payment_method": None}, {"order_id": 4, "payment_method": "cash"}, {}]
    assert collect_sorted_rows(
        run("repair_change_log", orders=MIXED_ORDERS, payments=payments)
    ) == [
        ("orders", 3, "drop_duplicate", 1, None, None),
        ("orders", 4, "drop_orphan", 4, None, None),
        ("orders", 5, "drop_duplicate", 4, None, None),
        ("orders", 6, "clip_quantity", 6, "-2", "1"),
        ("orders", 6, "fill_channel", 6, None, "unknown"),
        ("orders", 6, "reset_status", 6, "Done", "pending"),
        ("payments", 1, "reset_method", 1, None, "wallet"),
        ("payments", 2, "drop_orphan", 2, None, None),
    ]


def test_period_share_computes_fraction_of_gold_orders_per_quarter(run):
    orders = [
        *MIXED_ORDERS,
        {"order_date": date(2025, 3, 31)},
        {"order_date": date(1970, 10, 1)},
    ]
    quarterly_shares = collect_sorted_rows(run("period_share", orders=orders))
    assert quarterly_shares == [
        ("1970-Q4", 1, 0.25),
        ("2025-Q1", 2, 0.5),
        ("undated", 1, 0.25),
    ]


def test_repair_can_reduce_coverage_of_nullable_foreign_key(run):
    result_df = run(
        "reference_coverage",
        orders=MIXED_ORDERS,
        payments=[{"order_id": 4}],
        events=[{}, {"order_id": 4}],
    )
    assert collect_sorted_rows(
        result_df.where(
            "relationship NOT IN ('orders.product_id', 'events.customer_id')"
        )
    ) == [
        ("bronze", "events.order_id", 1, 1, 1.0),
        ("bronze", "orders.customer_id", 6, 5, 5 / 6),
        ("bronze", "payments.order_id", 1, 1, 1.0),
        ("gold", "events.order_id", 1, 0, 0.0),
        ("gold", "orders.customer_id", 2, 2, 1.0),
        ("gold", "payments.order_id", 0, 0, None),
    ]


def test_parent_is_late_only_if_ingested_strictly_after_child(run):
    customers = [
        {},
        {"ingested_at": make_timestamp(9)},
        {"customer_id": 2, "ingested_at": make_timestamp(5)},
    ]
    orders = [
        {},
        {"customer_id": 2},
        {"customer_id": 2, "ingested_at": make_timestamp(5)},
        {"customer_id": None, "product_id": 8},
    ]
    assert collect_sorted_rows(
        run("missing_parent_keys", customers=customers, orders=orders)
    ) == [
        ("orders.customer_id", 2, 1, NOON, make_timestamp(5), "late"),
        ("orders.product_id", 8, 1, NOON, None, "absent"),
    ]


def test_composite_reference_matches_event_to_any_order_version(run):
    orders = [{}, {"order_id": 1, "customer_id": 2}, {"customer_id": None}]
    composite_keys = [(1, 1), (1, 2), (3, None), (None, 5), (1, None), (9, 1)]
    events = [
        {"order_id": order_id, "customer_id": customer_id}
        for order_id, customer_id in composite_keys
    ]
    assert collect_sorted_rows(
        run("check_composite_reference", orders=orders, events=events)
    ) == [
        (5, 5, 1, None, "other_customer"),
        (6, 6, 9, 1, "unknown_order"),
    ]


def test_hotspots_report_lift_for_every_dimension_combination(run):
    result_df = run(
        "defect_hotspots",
        orders=[{}, {}, {"quantity": 0}, {"channel": "unknown", "customer_id": None}],
    )
    assert result_df.count() == 14
    assert_same_rows(
        collect_sorted_rows(result_df.where("load_month = 'ALL'").drop("load_month")),
        [
            ("ALL", "ALL", 4, 2, 0.5, 1.0),
            *(
                (*group, 3, 1, 1 / 3, 2 / 3)
                for group in [("ALL", "mass"), ("web", "ALL"), ("web", "mass")]
            ),
            *(
                (*group, 1, 1, 1.0, 2.0)
                for group in [("ALL", "other"), ("other", "ALL"), ("other", "other")]
            ),
        ],
    )


def test_duplicate_id_across_days_fails_on_both_days(run):
    next_day = DAY + timedelta(1)
    orders = [
        {},
        {},
        {"order_id": 1, "order_date": next_day, "channel": None},
        {"order_date": None, "quantity": 0},
    ]
    daily_scores = collect_sorted_rows(run("daily_order_scores", orders=orders))
    assert daily_scores == [(DAY, 2, 1, 1, 1, 85.71), (next_day, 1, 1, 3, 1, 74.29)]


def test_segment_metrics_avoid_join_fanout_from_multiple_payments(run):
    orders = [
        {},
        {"order_amount": 15.0, "order_status": "pending"},
        {"product_id": 9, "order_amount": NAN},
    ]
    payments = [{}, {}, {}, {"order_id": 2, "payment_status": "failed"}]
    customers = [{}, {"customer_id": 1, "customer_segment": "premium"}]
    assert collect_sorted_rows(
        run(
            "gold_metrics_by_segment",
            customers=customers,
            orders=orders,
            payments=payments,
        )
    ) == [
        ("mass", "garden", 2, 1, 25.0, 12.5, 0.5, 0.75),
        ("mass", "unknown", 1, 1, 0.0, None, 1.0, None),
    ]


def test_arrival_lateness_floors_lags_and_excludes_early_events_from_percentile(run):
    timestamps = [NOON - timedelta(seconds=lag) for lag in (-0.5, 0, 1500.9, 1600)]
    result_df = run(
        "event_arrival_lateness",
        events=[{"event_timestamp": ts} for ts in (*timestamps, None)],
    )
    assert_same_rows(collect_sorted_rows(result_df), [(DAY, 4, 1, 1, 1590.0, 1600)])


def test_column_profile_treats_nan_as_missing_and_empty_string_as_present(run):
    products = [
        {"category": ""},
        {"category": "é📱", "unit_price": NAN},
        {"category": "", "unit_price": -1.0},
    ]
    result_df = run("column_profile", products=products)
    assert collect_sorted_rows(
        result_df.where(
            "column_name IN ('category', 'unit_price', 'registration_date', 'channel')"
        )
    ) == [
        (
            "customers",
            "registration_date",
            1,
            0,
            1,
            1,
            None,
            None,
            make_timestamp(3),
            make_timestamp(3),
            None,
        ),
        ("orders", "channel", 0, 0, 0, 0, None, None, None, None, None),
        ("products", "category", 3, 0, 2, 2, None, None, None, None, 2),
        ("products", "unit_price", 3, 1, 2, 1, -1.0, 10.0, None, None, None),
    ]


def test_session_end_adds_clipped_duration_in_wall_clock_time(run):
    events = [
        {
            "session_duration_seconds": 9000,
            "event_timestamp": datetime(2025, 3, 9, 1, 30, 0, 5),
        },
        {"session_duration_seconds": 5, "event_type": "purchase", "order_id": 1},
        {"session_duration_seconds": None, "event_type": "Purchase", "order_id": 1},
        {"session_duration_seconds": -1, "event_timestamp": None},
    ]
    assert collect_sorted_rows(
        run("standardize_events", events=events).drop("ingest_seq")
    ) == [
        (1, 3600, True, datetime(2025, 3, 9, 2, 30, 0, 5), None),
        (2, 5, False, NOON + timedelta(seconds=5), 1),
        (3, None, False, None, None),
        (4, 5, True, None, None),
    ]


def test_conditional_fields_use_first_order_version(run):
    orders = [
        {"delivery_days": 3.0},
        {"order_id": 1, "order_amount": 1.0},
        {"order_amount": NAN, "order_status": None},
    ]
    payments = [
        {"payment_status": "refunded", "installments": 4},
        {"payment_status": None, "payment_method": "credit_card", "installments": None},
        {"order_id": 3, "payment_method": "credit_card", "installments": 6},
        {"order_id": None},
    ]
    assert collect_sorted_rows(
        run("derive_conditional_fields", orders=orders, payments=payments).drop(
            "ingest_seq"
        )
    ) == [
        (1, 1, 10.0, 1, 3.0),
        (2, 1, 0.0, None, 3.0),
        (3, 3, None, 6, None),
        (4, None, None, 1, None),
    ]


def test_schema_drift_reports_unexpected_missing_and_wrong_type_columns(
    spark, make_shop, table
):
    data_dir = make_shop()
    drifted_schema = (
        shop.bronze_schema("customers")
        .replace("city", "City")
        .replace("customer_id bigint", "customer_id int")
    )
    pq.write_table(
        table(drifted_schema).toArrow(), f"{data_dir}/bronze_customers.parquet"
    )
    result_df = find_jobs()["schema_drift_report"](spark, data_dir)
    assert collect_sorted_rows(
        result_df.where(
            "dataset = 'customers' AND finding <> 'ok' OR column_name = 'event_timestamp'"
        )
    ) == [
        ("customers", "City", None, "string", "unexpected", "FAIL"),
        ("customers", "city", "string", None, "missing", "FAIL"),
        ("customers", "customer_id", "int64", "int32", "wrong_type", "FAIL"),
        ("events", "event_timestamp", "timestamp", "timestamp", "ok", "PASS"),
    ]
