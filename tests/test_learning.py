"""Tests for the ML jobs: accuracy on held-out data, absence of data leakage, and valid output on edge cases."""

import math
import json
from datetime import date, datetime

import numpy as np
import pytest

from tablegate import shop
from tablegate.contracts import build_contract_rules
from tablegate.operators.checks import run_checks
from tablegate.operators.inference import infer_contracts
from tablegate.plans.learning.catalog import learned_price_fill
from tablegate.plans.learning.orders import (
    learned_defect_classifier,
    learned_order_anomalies,
)
from tablegate.plans.learning.volume import learned_volume_bounds
from tablegate.plans.validation.contracts import suggest_contracts
from tablegate.sources.config import load_contracts
from tablegate.sources.tables import store
from tests.awkward_shop import generate_edge_case_rows
from tests.support import duck, collect_sorted_rows


def area_under_curve(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 50
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def make_shop_with_flipped_labels(make_shop, since: datetime) -> str:
    """Build the edge-case dataset with rows reversed and labels flipped for reviews on or after ``since``."""
    rows_by_table = {
        name: records[::-1] for name, records in generate_edge_case_rows(seed=1).items()
    }
    rows_by_table["order_reviews"] = [
        (*review[:3], review[3] != (review[2] >= since))
        for review in rows_by_table["order_reviews"]
    ]
    return make_shop(**rows_by_table)


def test_classifier_has_high_auc_on_held_out_reviews(spark, medium_shop):
    risk_by_order = dict(
        collect_sorted_rows(
            learned_defect_classifier(spark, medium_shop), "order_id", "risk"
        )
    )
    holdout_query = "SELECT order_id, is_defective FROM order_reviews WHERE reviewed_at >= '2025-10-01'"
    holdout = duck(medium_shop).sql(holdout_query)
    assert (
        area_under_curve(
            [
                (risk_by_order[order_id], label)
                for order_id, label in holdout.fetchall()
                if order_id in risk_by_order
            ]
        )
        > 0.9
    )


def test_classifier_ignores_held_out_labels_and_row_order(
    spark, awkward_shop, make_shop
):
    predictions = collect_sorted_rows(learned_defect_classifier(spark, awkward_shop))
    assert all(
        0 <= risk <= 1 and flagged == (risk >= 0.5)
        for _, _, risk, flagged in predictions
    )
    assert predictions == collect_sorted_rows(
        learned_defect_classifier(
            spark, make_shop_with_flipped_labels(make_shop, datetime(2025, 10, 1))
        )
    )


def test_anomaly_scores_have_high_auc_on_unseen_labels(spark, medium_shop):
    scores_and_labels = collect_sorted_rows(
        learned_order_anomalies(spark, medium_shop),
        "anomaly_score",
        "reviewed_defective",
    )
    assert area_under_curve(scores_and_labels) > 0.9


def test_anomaly_detection_flags_top_one_percent_regardless_of_labels(
    spark, either_size, awkward_shop, make_shop
):
    columns = ("order_id", "anomaly_score", "flagged")
    predictions = collect_sorted_rows(
        learned_order_anomalies(spark, awkward_shop), *columns
    )
    assert all(math.isfinite(score) for _, score, _ in predictions)
    top_k = math.ceil(len(predictions) / 100)
    flags = [
        flagged
        for _, _, flagged in sorted(predictions, key=lambda row: (-row[1], row[0]))
    ]
    assert flags == [True] * top_k + [False] * (len(predictions) - top_k)
    assert predictions == collect_sorted_rows(
        learned_order_anomalies(
            spark, make_shop_with_flipped_labels(make_shop, datetime.min)
        ),
        *columns,
    )


def test_price_imputation_outperforms_median_on_held_out_prices(
    spark, medium_shop, make_shop
):
    products = (
        duck(medium_shop)
        .sql("FROM bronze_products WHERE unit_price > 0 AND isfinite(unit_price)")
        .fetchall()
    )
    holdout_prices = {row[-2]: row[4] for row in products[::3]}
    masked_products = [
        (*row[:4], None, *row[5:]) if row[-2] in holdout_prices else row
        for row in products
    ]
    imputed_df = learned_price_fill(
        spark, make_shop(bronze_products=masked_products)
    ).where("price_filled")
    errors = [
        abs(price - holdout_prices[seq])
        for seq, price in collect_sorted_rows(imputed_df, "ingest_seq", "filled_price")
    ]
    true_prices = np.array(list(holdout_prices.values()))
    assert (
        len(errors) == len(holdout_prices)
        and np.mean(errors) < 0.25 * np.abs(true_prices - np.median(true_prices)).mean()
    )


def test_price_imputation_handles_edge_cases_and_missing_training_data(
    spark, awkward_shop, make_shop
):
    assert all(
        0 < price < math.inf
        for (price,) in collect_sorted_rows(
            learned_price_fill(spark, awkward_shop), "predicted_price"
        )
    )
    unpriced_shop = make_shop(
        bronze_products=[
            (1, "s", None, None, None, 2.0, 1, "active", 1, datetime(2025, 1, 1))
        ]
    )
    assert collect_sorted_rows(learned_price_fill(spark, unpriced_shop)) == [
        (1, 1, None, None, True)
    ]


@pytest.mark.parametrize("dataset", shop.FACTS)
def test_volume_forecast_has_tight_bounds_and_outperforms_running_mean(
    spark, medium_shop, dataset
):
    forecast = (
        learned_volume_bounds(spark, medium_shop)
        .where(f"dataset = '{dataset}'")
        .orderBy("load_date")
        .toPandas()
    )
    history_query = (
        f"SELECT count(*) FROM bronze_{dataset} WHERE ingested_at < '2025-10-01'"
    )
    ((history_count,),) = duck(medium_shop).sql(history_query).fetchall()
    running_mean = (
        history_count + forecast.actual_rows.cumsum() - forecast.actual_rows
    ) / (273 + forecast.index)
    assert len(forecast) == 92 and (forecast.status == "PASS").mean() > 0.85
    assert (
        forecast.upper_bound - forecast.lower_bound
    ).mean() < forecast.actual_rows.mean()
    assert (forecast.expected_rows - forecast.actual_rows).abs().mean() < 0.6 * (
        running_mean - forecast.actual_rows
    ).abs().mean()


def test_volume_forecast_uses_only_prior_days(spark, awkward_shop, make_shop):
    cutoff_date = date(2025, 12, 1)
    prior_orders = [
        order
        for order in generate_edge_case_rows(seed=1)["bronze_orders"]
        if order[-1].date() < cutoff_date
    ]
    forecasts = [
        collect_sorted_rows(
            learned_volume_bounds(spark, data_dir).where(
                f"dataset = 'orders' AND load_date <= '{cutoff_date}'"
            ),
            *("load_date", "lower_bound", "expected_rows", "upper_bound"),
        )
        for data_dir in (awkward_shop, make_shop(bronze_orders=prior_orders))
    ]
    assert forecasts[0] == forecasts[1]
    assert all(
        0 <= lower <= expected <= upper for _, lower, expected, upper in forecasts[0]
    )


def test_inferred_contracts_match_declared_contracts(spark, medium_shop, tmp_path):
    rare_values_by_column = dict(
        collect_sorted_rows(
            suggest_contracts(spark, medium_shop, str(tmp_path)),
            "column_ref",
            "rare_values",
        )
    )
    inferred_contracts = load_contracts(spark, f"{tmp_path}/draft")
    declared_contracts = load_contracts(spark, medium_shop)
    for dataset, contract in (
        declared_contracts | {"landing_orders": declared_contracts["orders"]}
    ).items():
        inferred_columns = {
            column.name: column for column in inferred_contracts[dataset].columns
        }
        assert (inferred_contracts[dataset].key, inferred_contracts[dataset].links) == (
            contract.key,
            contract.links,
        )
        for column in contract.columns:
            inferred_column = inferred_columns[column.name]
            assert (inferred_column.data_type, inferred_column.nullable) == (
                column.data_type,
                column.nullable,
            )
            if column.accepted_values and dataset in declared_contracts:
                rare_values = set(
                    json.loads(rare_values_by_column[f"{dataset}.{column.name}"])
                )
                assert set(column.accepted_values) <= set(
                    inferred_column.accepted_values
                )
                assert set(inferred_column.accepted_values) - rare_values <= set(
                    column.accepted_values
                )
    rules = build_contract_rules(
        {dataset: inferred_contracts[dataset] for dataset in declared_contracts}
    )
    assert (
        run_checks(shop.read_bronze_layer(spark, medium_shop), rules)
        .where("crashed")
        .isEmpty()
    )


def test_contract_inference_tolerates_dirty_data(table):
    rows = [(str(n), f"{n % 7}.50", "on" if n % 2 else "off", None) for n in range(400)]
    dirty_rows = [*[rows[0]] * 200, ("7", "n/a", "ON", None), (None,) * 4]
    inferred_df = infer_contracts(
        {
            "t": table(
                "id string, price string, mode string, note string", *rows, *dirty_rows
            )
        }
    )
    assert collect_sorted_rows(
        inferred_df,
        "column_name",
        "data_type",
        "is_nullable",
        "is_key",
        "accepted_values",
        "value_bounds",
    ) == [
        ("id", "int64", False, True, None, None),
        ("mode", "string", False, False, ["off", "on"], None),
        ("note", "string", True, False, None, None),
        ("price", "decimal(18,2)", False, False, None, ["value >= 0", "value <= 7"]),
    ]


def test_clean_data_passes_its_inferred_contract(spark, table, tmp_path):
    rows = [
        (n, f"S{n % 27}", "held" if n % 400 == 0 else "open", n + 0.25, 1.003**n)
        for n in range(5000)
    ]
    clean_tables = {
        "t": table(
            "id int, state string, status string, amount double, skewed double", *rows
        )
    }
    store(infer_contracts(clean_tables), f"{tmp_path}/contract_columns")
    contracts = load_contracts(spark, str(tmp_path))
    inferred_columns = {column.name: column for column in contracts["t"].columns}
    assert len(inferred_columns["state"].accepted_values) == 27 and inferred_columns[
        "status"
    ].accepted_values == ("held", "open")
    assert inferred_columns["amount"].value_bounds == ("value >= 0", "value <= 5000")
    assert set(
        collect_sorted_rows(
            run_checks(clean_tables, build_contract_rules(contracts)), "status"
        )
    ) == {("PASS",)}


def test_contract_inference_counts_rows_outside_bounds_and_accepted_values(table):
    rows = [("on", float(n % 90)) for n in range(300)] + [
        (" on", 9e9),
        ("", -5e6),
        ("ON", 3.0),
    ]
    inferred_df = infer_contracts({"t": table("mode string, amount double", *rows)})
    assert collect_sorted_rows(
        inferred_df,
        "column_name",
        "value_bounds",
        "rows_outside_bounds",
        "rows_outside_list",
    ) == [
        ("amount", ["value >= 0", "value <= 89"], 2, None),
        ("mode", None, None, 3),
    ]
