from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tablegate import rules, shop
from tablegate.operators.checks import build_check_results, run_audit, run_checks
from tablegate.operators.domains import (
    first_invalid_values,
    invalid_values,
    suggest_corrections,
)
from tablegate.operators.flags import (
    flag_name,
    flag_rows,
    get_row_level_rules,
    with_failure_reasons,
)
from tablegate.plans.validation.contracts import contract_suite
from tablegate.rules import Rule
from tests.awkward_shop import generate_edge_case_rows
from tests.support import get_physical_plan, collect_sorted_rows

NAN = float("nan")
NOW = "2025-12-31 23:59:59"


@pytest.mark.parametrize(
    "rule, data_type, values, expected",
    [
        (rules.not_null("t", "x"), "int", [1, 2, 3], ("PASS", 0, 1.0)),
        (rules.not_null("t", "x"), "int", [1, None, 3], ("FAIL", 1, 0.666667)),
        (rules.not_null("t", "x"), "double", [1.0, NAN, None], ("FAIL", 2, 0.333333)),
        (rules.not_null("t", "x"), "string", [""], ("PASS", 0, 1.0)),
        (rules.not_null("t", "x"), "int", [], ("PASS", 0, 0.0)),
        (rules.unique("t", "x"), "int", [1, 1, 2], ("FAIL", 2, 2.0)),
        (rules.unique("t", "x"), "double", [None, NAN, 1.0], ("FAIL", 2, 2.0)),
        (
            rules.domain("t", "x", ["active", "inactive"]),
            "string",
            ["active", "Active", None],
            ("FAIL", 2, 0.333333),
        ),
        (rules.domain("t", "x", ["1", "2"]), "int", [1, 3], ("FAIL", 1, 0.5)),
        (rules.positive("t", "x"), "int", [2, 0, -1], ("FAIL", 2, 0.333333)),
        (rules.positive("t", "x"), "double", [1.0, NAN, None], ("FAIL", 2, 0.333333)),
        (
            rules.positive("t", "x").where_present(),
            "double",
            [1.0, NAN, None],
            ("PASS", 0, 1.0),
        ),
        (
            rules.completeness("t", "x", 0.99),
            "int",
            [None, *range(99)],
            ("PASS", 1, 0.99),
        ),
        (
            rules.completeness("t", "x", 0.666667),
            "int",
            [None, 1, 2],
            ("PASS", 1, 0.666667),
        ),
        (rules.completeness("t", "x", 0.5), "int", [], ("FAIL", 0, 0.0)),
        (
            rules.not_future("t", "x", NOW),
            "string",
            [NOW, "2026-01-01", "junk", None],
            ("FAIL", 3, 0.25),
        ),
        (
            rules.not_future("t", "x", NOW),
            "date",
            [date(1970, 1, 1), date(2025, 12, 31)],
            ("PASS", 0, 1.0),
        ),
        (
            rules.bounds("t", "x", ["value >= 0", "value <= 1"]),
            "double",
            [0.0, 1.0, 2.0, -1.0, NAN],
            ("FAIL", 2, 0.5),
        ),
        (
            rules.bounds("t", "x", ["value <> 'value'"]),
            "string",
            ["value", "x"],
            ("FAIL", 1, 0.5),
        ),
        (rules.row_count("t", 2, 2), "int", [1, 2], ("PASS", 0, 2.0)),
        (rules.row_count("t", 3), "int", [1, 2], ("FAIL", 1, 2.0)),
        (rules.row_count("t", None, 1), "int", [1, 2], ("FAIL", 1, 2.0)),
        (rules.schema("t", {"x": "int"}), "int", [1], ("PASS", 0, None)),
        (
            rules.schema("t", {"x": "bigint", "y": "string"}),
            "int",
            [1],
            ("FAIL", 2, None),
        ),
        (rules.column_set("t", ["y"]), "int", [1], ("FAIL", 2, None)),
        (
            rules.recent("t", "x", NOW, 60),
            "timestamp_ntz",
            [datetime(2025, 12, 31, 22, 59)],
            ("PASS", 0, 60.0),
        ),
        (
            rules.recent("t", "x", NOW, 60),
            "date",
            [date(2025, 12, 31), date(2026, 1, 1)],
            ("FAIL", 1, 1439.0),
        ),
        (rules.recent("t", "x", NOW, 60), "date", [], ("FAIL", 1, None)),
        (
            rules.outlier_rate("t", "x"),
            "int",
            [1, 2, 3, 4, 100, None],
            ("FAIL", 1, 0.8),
        ),
        (
            rules.outlier_rate("t", "x"),
            "string",
            ["common"] * 199 + ["rare"],
            ("PASS", 1, 0.995),
        ),
    ],
    ids=lambda value: value.kind if isinstance(value, Rule) else "",
)
def test_single_rule(table, rule, data_type, values, expected):
    results_df = build_check_results({"t": table(f"x {data_type}", *values)}, [rule])
    assert collect_sorted_rows(results_df, "status", "failed_rows", "observed") == [
        expected
    ]


@pytest.mark.parametrize(
    "children, parents, optional, expected",
    [
        ([1, 2, None], [1, 1], False, [("FAIL", 2, 0.333333)]),
        ([1, None], [1, None], False, [("PASS", 0, 1.0)]),
        ([1, 2, None], [1], True, [("FAIL", 1, 0.5)]),
        ([None], [1], True, []),
        ([], [1], False, [("PASS", 0, 0.0)]),
    ],
)
def test_foreign_key(table, children, parents, optional, expected):
    tables = {
        "child": table("x double", *children),
        "parent": table("id bigint", *parents),
    }
    results_df = build_check_results(
        tables, [rules.foreign_key("child", "x", "parent", "id", optional=optional)]
    )
    assert (
        collect_sorted_rows(results_df, "status", "failed_rows", "observed") == expected
    )


INVALID_CONDITIONS = [
    "to_number(value, '99') > 0",
    "to_date(value, 'YYYY-MM-dd') is not null",
    "rand() < 2",
    "xpath_boolean(value, 'a')",
    "max(value) > ''",
]


def test_invalid_contract_bounds_fail_without_affecting_other_rules(spark, make_shop):
    folder = make_shop(
        bronze_customers=generate_edge_case_rows(seed=1)["bronze_customers"]
    )
    contract_table = pq.read_table(f"{folder}/contract_columns.parquet")
    invalid_bounds = dict(
        zip(
            ["customers.city", "customers.customer_segment", "customers.state"],
            INVALID_CONDITIONS,
        )
    )
    baseline_results = collect_sorted_rows(contract_suite(spark, folder))
    columns = contract_table.to_pylist()
    for column in columns:
        if column["column_ref"] in invalid_bounds:
            column["value_bounds"] = [invalid_bounds[column["column_ref"]]]
    pq.write_table(
        contract_table.from_pylist(columns, contract_table.schema),
        f"{folder}/contract_columns.parquet",
    )
    error_results = [
        (ref, "bounds", "critical", "FAIL", 0, 0) for ref in invalid_bounds
    ]
    assert collect_sorted_rows(contract_suite(spark, folder)) == sorted(
        baseline_results + error_results
    )


def test_invalid_rules_fail_without_affecting_other_rules(table):
    tables = {
        "t": table("x int, `a.b` string", (1, "one"), (0, "2")),
        "p": table("id string", "1"),
    }
    invalid_rules = [
        rules.not_null("t", "absent"),
        rules.not_null("absent", "x"),
        rules.not_null("t", "x").where("absent", "a"),
        rules.positive("t", "a.b"),
        rules.foreign_key("t", "x", "p", "id"),
        rules.foreign_key("t", "x", "absent"),
        replace(rules.completeness("t", "x"), min_value=None),
        Rule("t", "spelling", "spelling", "error", ("x",)),
        rules.bounds("t", "x", ["value >>> "]),
        rules.bounds("t", "a.b", ["value > 0"]),
        rules.condition("t", "inverse", "1 / x > 0", ["x"]),
        *(rules.bounds("t", "a.b", [condition]) for condition in INVALID_CONDITIONS),
    ]
    results_df = run_checks(
        tables, [*invalid_rules, rules.not_null("t", "a.b"), rules.unique("t", "a.b")]
    )
    *error_results, not_null, unique = results_df.orderBy("position").collect()
    assert {
        (row.crashed, row.status, row.total_rows, row.failed_rows)
        for row in error_results
    } == {(True, "FAIL", None, 0)}
    assert len(error_results) == len(invalid_rules) and all(
        row.error_detail for row in error_results
    )
    assert [(row.status, row.error_detail) for row in (not_null, unique)] == [
        ("PASS", None)
    ] * 2


def test_unreadable_table_raises_instead_of_returning_results(spark, tmp_path):
    # The bytes are arbitrary; they only need to be invalid Parquet.
    (tmp_path / "part-0.parquet").write_bytes(b"damaged")
    corrupt_df = spark.read.schema("x int").parquet(str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_checks({"t": corrupt_df}, [rules.bounds("t", "x", ["value > 0"])])


def test_suite_results_match_rules_run_individually(spark, awkward_shop):
    tables = shop.read_bronze_layer(spark, awkward_shop)
    suite = [
        *shop.STANDARD_RULES["orders"],
        *shop.STANDARD_RULES["payments"][1:3],
        shop.STANDARD_RULES["events"][-1],
    ]
    columns = ("dataset", "rule", "status", "total_rows", "failed_rows", "observed")
    individual_results = [
        row
        for rule in suite
        for row in collect_sorted_rows(build_check_results(tables, [rule]), *columns)
    ]
    assert collect_sorted_rows(build_check_results(tables, suite), *columns) == sorted(
        individual_results
    )


def test_row_rules_share_one_pruned_scan_and_key_rules_share_one_shuffle(
    spark, small_shop
):
    tables = shop.read_bronze_layer(spark, small_shop)
    row_rules = [
        rules.not_null("orders", "channel"),
        rules.positive("orders", "quantity"),
        rules.row_count("orders", 1),
    ]
    plan = get_physical_plan(build_check_results(tables, row_rules))
    assert plan.count("FileScan") == 1 and "struct<channel:string,quantity:int>" in plan

    key_rules = [rules.unique("orders", "order_id")]
    key_rules += [
        rules.foreign_key(child, "order_id", "orders")
        for child in ("payments", "events")
    ]
    plan = get_physical_plan(build_check_results(tables, key_rules))
    assert plan.count("FileScan") == 3 and plan.count("hashpartitioning(key_0") == 1


def test_audit_applies_pass_rate_thresholds_but_allows_no_key_violations(table):
    suite = [
        rules.unique("t", "x"),
        rules.not_null("t", "x"),
        rules.positive("t", "x").at_least(0.8),
        rules.completeness("t", "x", 0.8000001),
        rules.positive("t", "x").at_least(0.5).where("x", 9),
        rules.positive("t", "x"),
        rules.column_set("t", ["x", "y"]),
    ]
    results_df = run_audit({"t": table("x int", 1, 1, 1, 2, None)}, suite)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            results_df, "position", "status", "observed", "threshold"
        )
    ] == [
        ("FAIL", 2.0, 0.0),
        ("FAIL", 1.0, 0.0),
        ("PASS", 0.8, 0.8),
        ("FAIL", 0.8, 0.8000001),
        ("FAIL", None, 0.5),
        ("FAIL", None, None),
        ("FAIL", 1.0, 2.0),
    ]


def test_row_flag_totals_match_suite_failure_counts(spark, either_size, awkward_shop):
    tables = shop.read_bronze_layer(spark, awkward_shop)
    suite = get_row_level_rules(shop.STANDARD_RULES["events"], "events")
    flagged_rows = flag_rows(tables["events"], suite, tables).collect()
    assert len(flagged_rows) == tables["events"].count()
    failure_counts = [
        (rule.name, sum(row[flag_name(rule)] for row in flagged_rows)) for rule in suite
    ]
    assert sorted(failure_counts) == collect_sorted_rows(
        build_check_results(tables, suite), "rule", "failed_rows"
    )


def test_failure_reasons_are_sorted_and_highest_severity_is_reported(table):
    validated_df = with_failure_reasons(
        table("x int", 1, 0, None),
        [rules.positive("t", "x"), rules.not_null("t", "x")],
        {},
    )
    assert collect_sorted_rows(validated_df) == [
        (0, "x_positive", 1, "error"),
        (1, "", 0, None),
        (None, "x_not_null,x_positive", 2, "critical"),
    ]


def test_rows_are_validated_only_by_row_level_rules_of_their_dataset(table):
    orders_df = table("customer_id int", 1, 1, None)
    suite = [
        rules.unique("customers", "customer_id"),
        rules.not_null("orders", "customer_id"),
        rules.outlier_rate("orders", "customer_id"),
        rules.recent("orders", "ingested_at", "2025-01-01", 60),
    ]
    assert collect_sorted_rows(
        with_failure_reasons(orders_df, get_row_level_rules(suite, "orders"), {}),
        "failed_count",
    ) == [(0,), (0,), (1,)]
    with pytest.raises(ValueError, match="one dataset"):
        with_failure_reasons(orders_df, suite[:2], {})


def test_flag_rows_raises_on_invalid_rule(table):
    with pytest.raises(ValueError, match="unknown column"):
        flag_rows(table("x int", 1), [rules.not_null("t", "y")], {})


def test_invalid_values_are_ordered_by_first_occurrence(table):
    df = table(
        "x string, ingest_seq bigint",
        ("z", 1),
        ("ok", 2),
        (None, 3),
        ("z", 4),
        ("", 5),
        ("a", 6),
    )
    sample_df = first_invalid_values(
        {"t": df}, {0: rules.domain("t", "x", ["ok"])}, limit=3
    )
    assert collect_sorted_rows(
        sample_df, "sample_rank", "invalid_value", "value_rows"
    ) == [(1, "z", 2), (2, None, 1), (3, "", 1)]


def test_suggests_corrections_for_invalid_values(table):
    df = table("x string", " WEB ", "wéb", "stoer", "tv", "")
    suggestions_df = suggest_corrections(
        invalid_values({"t": df}, {0: rules.domain("t", "x", ["web", "store"])})
    )
    assert collect_sorted_rows(
        suggestions_df.dropna(subset="suggestion"),
        "invalid_value",
        "suggestion",
        "edits",
    ) == [
        (" WEB ", "web", 0),
        ("stoer", "store", 2),
        ("wéb", "web", 1),
    ]
