"""Declarative data quality rules. A suite is a list of rules.

The factory functions set the default name and severity for each kind of rule. Rules are not validated on
construction, so that a malformed rule fails in isolation at run time instead of preventing the suite from being built.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import StrEnum, auto

CRITICAL, ERROR, WARNING = SEVERITIES = ("critical", "error", "warning")


class Kind(StrEnum):
    NOT_NULL = auto()
    COMPLETENESS = auto()
    DOMAIN = auto()
    POSITIVE = auto()
    NOT_FUTURE = auto()
    BOUNDS = auto()
    CONDITION = auto()
    UNIQUE = auto()
    FOREIGN_KEY = auto()
    SCHEMA = auto()
    COLUMN_SET = auto()
    ROW_COUNT = auto()
    RECENT = auto()
    OUTLIER_RATE = auto()


@dataclass(frozen=True)
class Rule:
    """A single data quality check on a dataset. Fields that do not apply to its kind are left unset.

    The rule's *scope* is the whole dataset by default. Setting ``scope_column`` restricts it to rows where that
    column equals ``scope_value`` or, if no value is given, is not missing. An ``optional`` rule produces no result
    when its scope is empty. ``min_value`` is the minimum pass rate, except for ``row_count``. ``max_value`` is a row
    count, an age in minutes or an outlier rate, depending on the kind.
    """

    dataset: str
    name: str
    kind: str
    severity: str
    columns: tuple[str, ...] = ()
    allowed: tuple | None = None
    parent_dataset: str | None = None
    parent_columns: tuple[str, ...] = ()
    condition: str | None = None
    not_after: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    scope_column: str | None = None
    scope_value: object = None
    optional: bool = False
    rule_id: int | None = None

    def where(self, column: str, value) -> "Rule":
        """Return a copy of the rule scoped to rows where ``column`` equals ``value``."""
        return replace(self, scope_column=column, scope_value=value)

    def where_present(self, column: str | None = None) -> "Rule":
        """Return a copy of the rule scoped to rows where ``column`` (default: the checked column) is not missing."""
        return replace(self, scope_column=column or self.columns[0], scope_value=None)

    def at_least(self, min_pass_rate: float) -> "Rule":
        """Return a copy of the rule that passes an audit if at least this fraction of rows is valid."""
        return replace(self, min_value=min_pass_rate)

    def named(self, name: str) -> "Rule":
        return replace(self, name=name)


def _key(columns: str | Sequence[str]) -> tuple[str, ...]:
    return (columns,) if isinstance(columns, str) else tuple(columns)


def not_null(dataset: str, column: str, severity: str = CRITICAL) -> Rule:
    """Require the column to have no missing values."""
    return Rule(dataset, f"{column}_not_null", Kind.NOT_NULL, severity, (column,))


def completeness(
    dataset: str, column: str, minimum: float = 0.99, severity: str = WARNING
) -> Rule:
    """Require the fraction of non-missing values to be at least ``minimum``. An empty scope fails."""
    return Rule(
        dataset,
        f"{column}_completeness",
        Kind.COMPLETENESS,
        severity,
        (column,),
        min_value=minimum,
    )


def domain(dataset: str, column: str, allowed: Iterable, severity: str = ERROR) -> Rule:
    """Require every value to be in ``allowed``. Nulls fail."""
    return Rule(
        dataset,
        f"{column}_domain",
        Kind.DOMAIN,
        severity,
        (column,),
        allowed=tuple(allowed),
    )


def positive(dataset: str, column: str, severity: str = ERROR) -> Rule:
    """Require every value to be present and greater than zero."""
    return Rule(dataset, f"{column}_positive", Kind.POSITIVE, severity, (column,))


def not_future(
    dataset: str, column: str, now: str | date | datetime, severity: str = CRITICAL
) -> Rule:
    """Require every value to be a parseable date or timestamp no later than ``now``."""
    return Rule(
        dataset,
        f"{column}_freshness",
        Kind.NOT_FUTURE,
        severity,
        (column,),
        not_after=str(now),
    )


def bounds(
    dataset: str, column: str, conditions: Iterable[str], severity: str = ERROR
) -> Rule:
    """Require every non-missing value to satisfy all SQL conditions, such as ``value >= 0``."""
    condition = " AND ".join(f"({predicate})" for predicate in conditions) or "true"
    return Rule(
        dataset,
        f"{column}_bounds",
        Kind.BOUNDS,
        severity,
        (column,),
        condition=condition,
    )


def condition(
    dataset: str, name: str, sql: str, columns: Sequence[str], severity: str = ERROR
) -> Rule:
    """Require a cross-column SQL condition to be true for every row where none of ``columns`` is missing."""
    return Rule(dataset, name, Kind.CONDITION, severity, tuple(columns), condition=sql)


def unique(
    dataset: str, columns: str | Sequence[str], severity: str = CRITICAL
) -> Rule:
    """Require the key to be unique. Nulls compare as equal, and all rows with a duplicate key fail."""
    return Rule(
        dataset,
        f"{'_'.join(_key(columns))}_unique",
        Kind.UNIQUE,
        severity,
        _key(columns),
    )


def foreign_key(
    dataset: str,
    columns: str | Sequence[str],
    parent: str,
    parent_columns: str | Sequence[str] | None = None,
    severity: str = CRITICAL,
    optional: bool = False,
) -> Rule:
    """Require every key to exist in ``parent``, using null-safe equality. An ``optional`` key may be missing."""
    rule = Rule(
        dataset,
        f"{'_'.join(_key(columns))}_referential_integrity",
        Kind.FOREIGN_KEY,
        severity,
        _key(columns),
        parent_dataset=parent,
        parent_columns=_key(columns if parent_columns is None else parent_columns),
        optional=optional,
    )
    return rule.where_present() if optional else rule


def schema(
    dataset: str, column_types: Mapping[str, str], severity: str = CRITICAL
) -> Rule:
    """Require the business columns to have exactly these names and Spark types, in any order."""
    expected_fields = tuple(
        f"{name}:{data_type}" for name, data_type in column_types.items()
    )
    return Rule(
        dataset,
        "schema_columns_and_types",
        Kind.SCHEMA,
        severity,
        allowed=expected_fields,
    )


def column_set(dataset: str, names: Iterable[str], severity: str = CRITICAL) -> Rule:
    """Require the business columns to have exactly these names, in any order."""
    return Rule(
        dataset, "schema_columns", Kind.COLUMN_SET, severity, allowed=tuple(names)
    )


def row_count(
    dataset: str, minimum: int | None, maximum: int | None = None, severity: str = ERROR
) -> Rule:
    """Require the row count to be between ``minimum`` and ``maximum``, inclusive."""
    return Rule(
        dataset,
        "row_count_expected",
        Kind.ROW_COUNT,
        severity,
        min_value=minimum,
        max_value=maximum,
    )


def recent(
    dataset: str,
    column: str,
    now: str | datetime,
    max_age_minutes: int,
    severity: str = WARNING,
) -> Rule:
    """Require the latest timestamp at or before ``now`` to be at most ``max_age_minutes`` old, in whole minutes."""
    limits = {"not_after": str(now), "max_value": max_age_minutes}
    return Rule(
        dataset, "freshness_within_sla", Kind.RECENT, severity, (column,), **limits
    )


def outlier_rate(
    dataset: str, column: str, max_rate: float = 0.01, severity: str = WARNING
) -> Rule:
    """Limit the fraction of values outside the IQR fences or, for strings, in rare categories to ``max_rate``."""
    return Rule(
        dataset,
        f"{column}_outlier_rate",
        Kind.OUTLIER_RATE,
        severity,
        (column,),
        max_value=max_rate,
    )
