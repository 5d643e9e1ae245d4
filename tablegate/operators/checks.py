"""Run a suite of rules against tables and return one result row per rule.

Each result contains the rule's ``rule_id``, ``dataset``, ``rule``, ``kind``, ``column_name`` and ``severity``;
``total_rows`` in scope and ``failed_rows``; the ``observed`` metric and the ``status``. A rule that cannot be
evaluated fails without affecting the others: it is marked ``crashed``, with the reason in ``error_detail``.
"""

import json
import time
from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.functions.ratios import rounded_ratio, status
from tablegate.layout import get_business_columns
from tablegate.operators.backfill import NON_ADDITIVE_KINDS, compute_cumulative_counts
from tablegate.operators.conditions import (
    LAYOUT_KINDS,
    summarize_error,
    find_layout_differences,
    get_rule_error,
)
from tablegate.operators.counting import RulePass, plan_passes
from tablegate.rules import Kind, Rule
from tablegate.runtime.frames import (
    Tables,
    get_tables_session,
    create_small_df,
    union_all,
)
from tablegate.runtime.session import run_in_parallel

# Rule kinds that an audit evaluates by count. All others are evaluated by their ratio of valid rows.
_AUDIT_COUNT_KINDS = (
    *LAYOUT_KINDS,
    Kind.NOT_NULL,
    Kind.UNIQUE,
    Kind.ROW_COUNT,
    Kind.RECENT,
)

_DESCRIPTION_SCHEMA = """position int, rule_id bigint, dataset string, rule string, kind string, column_name string,
    severity string, min_value double, max_value double, allowed string, optional boolean,
    expected_columns int, stored_columns int, layout_detail string, crashed boolean, error_detail string"""
_COUNTS_SCHEMA = """total_rows bigint, failed_rows bigint, distinct_keys bigint, largest_group bigint, age_minutes bigint,
    duration_ms double"""


def build_check_results(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Build a suite's results as a single query plan for further transformation.

    A rule passes if it has no violations; ``completeness`` passes if its ratio of valid rows, rounded to six decimal
    places, is at least ``min_value``. ``observed`` is that ratio, the distinct key count for ``unique``, or the row
    count for ``row_count``.
    """
    descriptions, passes = _plan_checks(tables, rules, {})
    invalid_rules_df = _records_to_dataframe(
        tables,
        [rule for rule in descriptions if rule["crashed"]],
        f"position int, {_COUNTS_SCHEMA}",
    )
    counts_df = union_all(
        [
            invalid_rules_df,
            *(count_fn(tables, pass_rules) for count_fn, pass_rules in passes),
        ]
    )
    # Broadcast the descriptions, which have only one row per rule.
    return _with_strict_status(
        F.broadcast(
            _records_to_dataframe(tables, descriptions, _DESCRIPTION_SCHEMA)
        ).join(counts_df, "position")
    )


def run_checks(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate a suite like ``build_check_results``, but eagerly, so the small result can be reused.

    Passes run in parallel, and ``duration_ms`` is the duration of the rule's pass. If a SQL condition raises on
    some value, the rules in its pass are retried individually to isolate the faulty one.
    """
    return _with_strict_status(_execute_checks(tables, rules, {}))


def build_daily_check_results(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Build results like ``build_check_results`` for every ``check_date`` on which any table received rows.

    Each date's results cover all rows ingested by the end of that day.
    """
    backfill_errors = {
        position: "cannot be backfilled"
        for position, rule in enumerate(rules)
        if rule.kind in NON_ADDITIVE_KINDS
    }
    descriptions, passes = _plan_checks(tables, rules, backfill_errors)
    counts_df = compute_cumulative_counts(
        tables,
        {
            position: rule
            for rule_pass in passes
            for position, rule in rule_pass.rules.items()
        },
        len(rules),
    )
    aligned_df = union_all(
        [_records_to_dataframe(tables, [], _COUNTS_SCHEMA), counts_df]
    )
    return _with_strict_status(
        aligned_df.join(
            _records_to_dataframe(tables, descriptions, _DESCRIPTION_SCHEMA), "position"
        )
    )


def run_audit(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Run a suite like ``run_checks``, but tolerate some invalid rows. Each result also includes its ``threshold``.

    A rule passes if its unrounded ratio of valid rows is at least ``min_value``, and fails if no rows are in scope.
    Key and layout rules allow no violations: ``observed`` is the number of nulls, excess duplicates or stored columns.
    """
    threshold_errors = {
        position: "an audit rule needs min_value"
        for position, rule in enumerate(rules)
        if rule.kind not in _AUDIT_COUNT_KINDS and rule.min_value is None
    }
    return _with_threshold_status(_execute_checks(tables, rules, threshold_errors))


def _with_strict_status(counts_df: DataFrame) -> DataFrame:
    kind = F.col("kind")
    total = F.col("total_rows")
    failed = F.col("failed_rows")
    valid_ratio = rounded_ratio(total - failed, total, 6)
    observed = (
        F.when(F.col("crashed") | kind.isin(*LAYOUT_KINDS), None)
        .when(kind == Kind.UNIQUE, F.col("distinct_keys"))
        .when(kind == Kind.ROW_COUNT, total)
        .when(kind == Kind.RECENT, F.col("age_minutes"))
        .otherwise(valid_ratio)
    )
    passed = (
        F.when(F.col("crashed"), False)
        .when(kind == Kind.COMPLETENESS, valid_ratio >= F.col("min_value"))
        .when(
            kind == Kind.OUTLIER_RATE,
            (failed == 0) | (F.try_divide(failed, total) <= F.col("max_value")),
        )
        .otherwise(failed == 0)
    )
    result_columns = {
        "failed_rows": F.zeroifnull(failed),
        "observed": observed,
        "status": status(passed),
    }
    return counts_df.where("crashed OR NOT optional OR total_rows > 0").withColumns(
        result_columns
    )


def _with_threshold_status(counts_df: DataFrame) -> DataFrame:
    kind = F.col("kind")
    total = F.col("total_rows")
    failed = F.col("failed_rows")
    observed = threshold = F.when(F.col("crashed"), None)
    for kinds, metric, limit in (
        (LAYOUT_KINDS, F.col("stored_columns"), F.col("expected_columns")),
        ([Kind.NOT_NULL], failed, 0),
        ([Kind.UNIQUE], total - F.col("distinct_keys"), 0),
        ([Kind.ROW_COUNT], total, F.col("min_value")),
        ([Kind.RECENT], F.col("age_minutes"), F.col("max_value")),
    ):
        observed = observed.when(kind.isin(*kinds), metric)
        threshold = threshold.when(kind.isin(*kinds), limit)
    valid_ratio = F.try_divide(total - failed, total)
    passed = F.when(kind.isin(*_AUDIT_COUNT_KINDS), failed == 0).otherwise(
        valid_ratio >= F.col("min_value")
    )
    result_columns = {
        "failed_rows": F.zeroifnull(failed),
        "observed": observed.otherwise(valid_ratio),
        "threshold": threshold.otherwise(F.col("min_value")),
        "status": status(passed),
    }
    return counts_df.withColumns(result_columns)


def _plan_checks(
    tables: Tables, rules: Sequence[Rule], known_errors: Mapping[int, str]
) -> tuple[list[dict], list[RulePass]]:
    """Return a description of every rule and the passes that compute counts for the valid ones."""
    descriptions, valid_rules = [], {}
    for position, rule in enumerate(rules):
        descriptions.append({"position": position, **_describe_rule(rule)})
        if error := get_rule_error(rule, tables) or known_errors.get(position):
            descriptions[position] |= _error_result(error)
            continue
        valid_rules[position] = rule
        if rule.kind in LAYOUT_KINDS:
            descriptions[position] |= _describe_layout(rule, tables[rule.dataset])
    return descriptions, plan_passes(tables, valid_rules)


def _execute_checks(
    tables: Tables, rules: Sequence[Rule], known_errors: Mapping[int, str]
) -> DataFrame:
    results, passes = _plan_checks(tables, rules, known_errors)
    for pass_results in run_in_parallel(
        get_tables_session(tables),
        *(partial(_run_pass, tables, rule_pass) for rule_pass in passes),
    ):
        for result in pass_results:
            results[result["position"]] |= result
    return _records_to_dataframe(
        tables, results, f"{_DESCRIPTION_SCHEMA}, {_COUNTS_SCHEMA}"
    )


def _run_pass(tables: Tables, together: RulePass) -> list[dict]:
    """Run a pass and return the counts or the error for each of its rules.

    An expression can raise almost any error, so the exception type does not identify the cause. An error is
    attributed to a rule only if the rule also fails in isolation and its tables are readable. Storage or cluster
    failures also fail that read and are propagated.
    """
    results = _collect_pass_counts(tables, together)
    if not results[0].get("crashed"):
        return results
    retry_results = [
        _collect_pass_counts(tables, together._replace(rules={position: rule}))[0]
        for position, rule in together.rules.items()
    ]
    crashed_rules = [
        together.rules[result["position"]]
        for result in retry_results
        if result.get("crashed")
    ]
    for dataset in {
        name for rule in crashed_rules for name in (rule.dataset, rule.parent_dataset)
    } & set(tables):
        tables[dataset].write.format("noop").mode("append").save()
    return retry_results


def _collect_pass_counts(tables: Tables, together: RulePass) -> list[dict]:
    start_time = time.perf_counter()
    try:
        counts = together.count(tables, together.rules).collect()
    except (PySparkException, Py4JJavaError) as error:
        if "[FAILED_READ_FILE" in str(error):
            raise
        return [
            {"position": position, **_error_result(summarize_error(error))}
            for position in together.rules
        ]
    duration_ms = round(1000 * (time.perf_counter() - start_time), 1)
    return [{**row.asDict(), "duration_ms": duration_ms} for row in counts]


def _describe_rule(rule: Rule) -> dict:
    return {
        "rule_id": rule.rule_id,
        "dataset": rule.dataset,
        "rule": rule.name,
        "kind": str(rule.kind),
        "column_name": ",".join(rule.columns) or None,
        "severity": rule.severity,
        "min_value": rule.min_value,
        "max_value": rule.max_value,
        "allowed": (
            None
            if rule.allowed is None
            else json.dumps(sorted(map(str, rule.allowed)), ensure_ascii=False)
        ),
        "optional": rule.optional,
        "crashed": False,
    }


def _describe_layout(rule: Rule, df: DataFrame) -> dict:
    differences = find_layout_differences(rule, df)._asdict()
    return {
        "expected_columns": len(rule.allowed),
        "stored_columns": len(get_business_columns(df)),
        "layout_detail": "; ".join(
            f"{label}={json.dumps(names)}" for label, names in differences.items()
        ),
    }


def _error_result(reason: str) -> dict:
    return {"crashed": True, "error_detail": reason}


def _records_to_dataframe(
    tables: Tables, records: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_small_df(
        get_tables_session(tables),
        [list(map(record.get, schema.names)) for record in records],
        schema,
    )
