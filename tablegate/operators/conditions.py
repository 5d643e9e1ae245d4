"""Validate rules against table schemas and build their scope and violation conditions."""

import re
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablegate.functions.parsing import as_timestamp_ntz
from tablegate.functions.times import timestamp_ntz_literal
from tablegate.functions.values import holds, outside, quote_identifier, nan_to_null
from tablegate.layout import get_business_columns
from tablegate.rules import Kind, Rule
from tablegate.runtime.frames import Tables

KEYED_KINDS = (Kind.UNIQUE, Kind.FOREIGN_KEY)
LAYOUT_KINDS = (Kind.SCHEMA, Kind.COLUMN_SET)
SQL_KINDS = (Kind.BOUNDS, Kind.CONDITION)

_REQUIRED_FIELDS = {
    Kind.NOT_NULL: ("columns",),
    Kind.COMPLETENESS: ("columns", "min_value"),
    Kind.DOMAIN: ("columns", "allowed"),
    Kind.POSITIVE: ("columns",),
    Kind.NOT_FUTURE: ("columns", "not_after"),
    Kind.BOUNDS: ("columns", "condition"),
    Kind.CONDITION: ("columns", "condition"),
    Kind.UNIQUE: ("columns",),
    Kind.FOREIGN_KEY: ("columns", "parent_dataset", "parent_columns"),
    Kind.SCHEMA: ("allowed",),
    Kind.COLUMN_SET: ("allowed",),
    Kind.ROW_COUNT: (),
    Kind.RECENT: ("columns", "not_after", "max_value"),
    Kind.OUTLIER_RATE: ("columns", "max_value"),
}
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType, StringType)
_SUPPORTED_TYPES = {
    Kind.DOMAIN: AtomicType,
    Kind.POSITIVE: NumericType,
    Kind.NOT_FUTURE: _TIME_TYPES,
    Kind.RECENT: _TIME_TYPES,
    Kind.OUTLIER_RATE: (NumericType, StringType),
    Kind.UNIQUE: AtomicType,
    Kind.FOREIGN_KEY: AtomicType,
}
_LITERAL_OR_VALUE_PATTERN = re.compile(r"""('[^']*'|"[^"]*")|\bvalue\b""")


class LayoutDifferences(NamedTuple):
    missing: list[str]
    unexpected: list[str]
    wrong_types: list[str]


def get_rule_error(rule: Rule, tables: Tables) -> str | None:
    """Return the reason the rule cannot be evaluated on these tables, or None if it is valid. No rows are read."""
    if rule.kind not in _REQUIRED_FIELDS:
        return f"unknown kind {rule.kind}"
    if rule.dataset not in tables:
        return f"unknown dataset {rule.dataset}"
    required_fields = _REQUIRED_FIELDS[rule.kind]
    for field in required_fields:
        if getattr(rule, field) is None or (
            field.endswith("columns") and not getattr(rule, field)
        ):
            return f"a {rule.kind} rule needs {field}"

    df = tables[rule.dataset]
    checked_columns = rule.columns if "columns" in required_fields else ()
    for name in (*checked_columns, rule.scope_column):
        if name is not None and name not in df.columns:
            return f"unknown column {rule.dataset}.{name}"
    for name in checked_columns:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, _SUPPORTED_TYPES.get(rule.kind, DataType)):
            return f"a {rule.kind} rule does not suit {name}, which is {data_type.simpleString()}"

    if rule.kind == Kind.FOREIGN_KEY:
        return _get_parent_error(rule, tables)
    if rule.kind == Kind.SCHEMA and not all(":" in pair for pair in rule.allowed):
        return "a schema rule needs name:type pairs"
    if rule.kind in SQL_KINDS:
        try:
            df.where(violation_condition(rule, df)).agg(
                F.count_if(violation_condition(rule, df))
            )
        except PySparkException as error:
            return summarize_error(error)
    return None


def _get_parent_error(rule: Rule, tables: Tables) -> str | None:
    if rule.parent_dataset not in tables:
        return f"unknown dataset {rule.parent_dataset}"
    if len(rule.columns) != len(rule.parent_columns):
        return "the key and its parent key differ in length"
    parent_df = tables[rule.parent_dataset]
    for name, parent_name in zip(rule.columns, rule.parent_columns):
        if parent_name not in parent_df.columns:
            return f"unknown column {rule.parent_dataset}.{parent_name}"
        child_type = tables[rule.dataset].schema[name].dataType
        parent_type = parent_df.schema[parent_name].dataType
        if child_type != parent_type and not (
            isinstance(child_type, NumericType) and isinstance(parent_type, NumericType)
        ):
            return f"{name} is {child_type.simpleString()} but its parent key is {parent_type.simpleString()}"
    return None


def summarize_error(error: Exception) -> str:
    """Return the error's type and the first line of its message, without the query plan that Spark appends."""
    if isinstance(error, Py4JJavaError):
        return str(error.java_exception).splitlines()[0]
    return f"{type(error).__name__}: {str(error).strip().splitlines()[0]}"


def scope_condition(rule: Rule, df: DataFrame) -> Column:
    """Return a condition that is true for rows in the rule's scope and false otherwise. The rule must be valid."""
    non_null_columns = list(rule.columns) if rule.kind in SQL_KINDS else []
    in_scope = F.lit(True)
    if rule.scope_column is not None and rule.scope_value is None:
        non_null_columns.append(rule.scope_column)
    elif rule.scope_column is not None:
        (scope_value,) = _cast_to_column_type(df, rule.scope_column, [rule.scope_value])
        in_scope = holds(nan_to_null(df, rule.scope_column) == scope_value)
    for name in non_null_columns:
        in_scope &= F.isnotnull(nan_to_null(df, name))
    return in_scope


def violation_condition(rule: Rule, df: DataFrame) -> Column:
    """Return a condition that is true for rows violating a row-level rule and false otherwise. Ignores scope."""
    name = rule.columns[0]
    value = nan_to_null(df, name)
    match rule.kind:
        case Kind.NOT_NULL | Kind.COMPLETENESS:
            return F.isnull(value)
        case Kind.DOMAIN:
            return outside(value, _cast_to_column_type(df, name, rule.allowed))
        case Kind.POSITIVE:
            return ~holds(value > 0)
        case Kind.NOT_FUTURE:
            return ~holds(
                as_timestamp_ntz(df, name) <= timestamp_ntz_literal(rule.not_after)
            )
        case Kind.BOUNDS:
            return ~holds(
                F.expr(
                    _LITERAL_OR_VALUE_PATTERN.sub(
                        lambda m: m[1] or quote_identifier(name), rule.condition
                    )
                )
            )
        case Kind.CONDITION:
            return ~holds(F.expr(rule.condition))
    raise ValueError(f"a {rule.kind} rule cannot be decided from one row")


def _cast_to_column_type(df: DataFrame, name: str, values) -> list:
    """Cast configured values, which are often strings, to the type of the column they are compared with."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return [str(value) for value in values]
    return [F.lit(value).try_cast(data_type) for value in values]


def find_layout_differences(rule: Rule, df: DataFrame) -> LayoutDifferences:
    """Return the business columns that violate a ``schema`` or ``column_set`` rule."""
    actual = {
        name: df.schema[name].dataType.simpleString()
        for name in get_business_columns(df)
    }
    if rule.kind == Kind.SCHEMA:
        pairs = (pair.split(":", 1) for pair in rule.allowed)
        expected = {
            name: data_type.replace(" ", "").lower() for name, data_type in pairs
        }
    else:
        expected = {name: actual.get(name) for name in rule.allowed}
    return LayoutDifferences(
        missing=[name for name in sorted(expected) if name not in actual],
        unexpected=[name for name in sorted(actual) if name not in expected],
        wrong_types=[
            name
            for name in sorted(actual)
            if expected.get(name, actual[name]) != actual[name]
        ],
    )
