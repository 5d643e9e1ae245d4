"""Conform rows to their data contract and report the columns that still violate it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablegate.contracts import Contract, Contracts, to_contract_type
from tablegate.functions.parsing import parse_as, trim_to_null, as_timestamp_ntz
from tablegate.functions.ratios import FAIL, PASS
from tablegate.functions.values import column, is_string_column, concat_matching_names
from tablegate.layout import get_business_columns
from tablegate.operators.conditions import violation_condition, scope_condition
from tablegate.runtime.frames import Tables, get_tables_session, create_small_df


def standardize_codes(df: DataFrame, contract: Contract) -> DataFrame:
    """Trim and lowercase the string columns that have a list of accepted values."""
    categorical_columns = [
        spec.name for spec in contract.columns if spec.accepted_values is not None
    ]
    return df.withColumns(
        {
            name: F.lower(F.trim(column(name)))
            for name in categorical_columns
            if is_string_column(df, name)
        }
    )


def build_violation_conditions(df: DataFrame, contract: Contract) -> dict[str, Column]:
    """Map each column name to a condition that is true where its value violates the contract."""
    violations = {}
    for spec in contract.columns:
        violations[spec.name] = F.lit(False)
        for rule in contract.value_rules(spec):
            violations[spec.name] |= scope_condition(rule, df) & violation_condition(
                rule, df
            )
    return violations


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Standardize already typed rows and add ``failed_columns``: sorted column names, empty for valid rows."""
    standardized_df = standardize_codes(df, contract)
    return standardized_df.withColumn(
        "failed_columns",
        concat_matching_names(build_violation_conditions(standardized_df, contract)),
    )


def conform_text(df: DataFrame, contract: Contract) -> DataFrame:
    """Parse string columns into the contract's types, then standardize and validate them like ``conform``.

    Strings are trimmed, and empty strings become null. A value that cannot be cast losslessly becomes null and
    fails validation. The ``original`` struct preserves the raw strings.
    """
    trimmed = {
        spec.name: trim_to_null(F.col("original")[spec.name])
        for spec in contract.columns
    }
    types = {spec.name: DataType.fromDDL(spec.spark_type) for spec in contract.columns}
    parsed = {name: parse_as(text, types[name]) for name, text in trimmed.items()}
    with_original_df = df.withColumn(
        "original", F.struct(*map(column, get_business_columns(df)))
    )
    typed_df = standardize_codes(with_original_df.withColumns(parsed), contract)
    failures = {
        name: is_violation | (F.isnotnull(trimmed[name]) & F.isnull(column(name)))
        for name, is_violation in build_violation_conditions(typed_df, contract).items()
    }
    return typed_df.withColumn("failed_columns", concat_matching_names(failures))


def normalize_times(df: DataFrame, strict: bool = False) -> DataFrame:
    """Convert each business column whose name contains ``date`` or ``timestamp`` to ``timestamp_ntz``.

    Unparseable strings become null, or fail the job if ``strict`` is set. Empty strings become null in both modes.
    """
    timestamps = {
        name: as_timestamp_ntz(df, name)
        for name in get_business_columns(df)
        if "date" in name or "timestamp" in name
    }
    for name in timestamps if strict else ():
        text = trim_to_null(column(name).cast("string"))
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable time in {name}: "), text)
        )
        timestamps[name] = F.coalesce(
            timestamps[name], F.when(F.isnotnull(text), parse_error)
        )
    return df.withColumns(timestamps)


def detect_schema_drift(tables: Tables, contracts: Contracts) -> DataFrame:
    """Compare each table's schema with its contract, returning one row per column in either. No rows are read."""
    report = []
    for dataset in sorted({*tables, *contracts}):
        expected = {
            spec.name: spec.data_type
            for spec in contracts.get(dataset, Contract(dataset)).columns
        }
        actual = _stored_types(tables[dataset]) if dataset in tables else {}
        type_pairs = {
            name: (expected.get(name), actual.get(name)) for name in actual | expected
        }
        dataset_status = PASS if expected == actual else FAIL
        report += [
            (dataset, name, *pair, _classify_drift(*pair), dataset_status)
            for name, pair in type_pairs.items()
        ]
    columns = (
        "dataset",
        "column_name",
        "expected_type",
        "actual_type",
        "finding",
        "dataset_status",
    )
    return create_small_df(
        get_tables_session(tables),
        report,
        ", ".join(f"{name} string" for name in columns),
    )


def _stored_types(df: DataFrame) -> dict[str, str]:
    return {
        name: to_contract_type(df.schema[name].dataType.simpleString())
        for name in get_business_columns(df)
    }


def _classify_drift(expected: str | None, actual: str | None) -> str:
    if actual is None:
        return "missing"
    if expected is None:
        return "unexpected"
    return "ok" if expected == actual else "wrong_type"
