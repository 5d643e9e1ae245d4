import pytest

from tablegate.functions.ratios import HALF_UP
from tablegate.operators import scoring
from tests.support import collect_sorted_rows

RESULTS_SCHEMA = "dataset string, rule string, severity string, status string"


@pytest.fixture
def results(table):
    """Check results where dataset ``a`` scores 29/32 (90.625%, a rounding tie at two decimals) and ``b`` scores 1/6."""
    passed_checks = (
        [("a", "r", "critical", "PASS")] * 4
        + [("a", "r", "error", "PASS")] * 3
        + [("b", "r", "warning", "PASS")]
    )
    return table(
        RESULTS_SCHEMA,
        *passed_checks,
        ("a", "price", "error", "FAIL"),
        ("b", "key", "critical", "FAIL")
    )


def test_scores_round_half_to_even(results):
    assert collect_sorted_rows(scoring.score_results(results)) == [
        ("a", 90.62, 8, 7, 1, 0),
        ("b", 16.67, 2, 1, 1, 1),
    ]


def test_severity_weight_defaults_to_one(results):
    assert collect_sorted_rows(
        scoring.score_results(results, weights={"critical": 0.25}), "score"
    ) == [(80.0,), (80.0,)]


def test_global_score_differs_from_mean_dataset_score(results):
    (summary,) = scoring.summarize(results).collect()
    assert (summary.global_score, summary.gate_passed) == (78.95, False)
    assert summary.mean_dataset_score == pytest.approx(53.645)


def test_empty_results_score_zero(table):
    assert collect_sorted_rows(scoring.score_results(table(RESULTS_SCHEMA))) == []
    assert collect_sorted_rows(scoring.summarize(table(RESULTS_SCHEMA))) == [
        (0, 0, 0, True, 0.0, 0.0)
    ]


def test_pass_rate_supports_half_even_and_half_up_rounding(table):
    results_df = table("status string", *["PASS"] * 25, *["FAIL"] * 7)
    assert collect_sorted_rows(
        results_df.agg(scoring.pass_rate(), scoring.pass_rate(HALF_UP))
    ) == [(78.12, 78.13)]


def test_quality_gate_raises_only_on_critical_failures(results):
    scoring.enforce_quality_gate(results.where("dataset = 'a'"))
    with pytest.raises(scoring.CriticalFailures) as exc_info:
        scoring.enforce_quality_gate(results)
    assert exc_info.value.rules == ["b.key"]
