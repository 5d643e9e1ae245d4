"""Value repairs. A repair is declared once as a ``Fix`` and can then be applied, counted and logged."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.times import timestamp_ntz_literal
from tablegate.functions.values import column, holds, outside, nan_to_null
from tablegate.operators.quantiles import median


@dataclass(frozen=True)
class Fix:
    """Set ``column`` to ``replacement`` where the ``applies`` predicate is true. The predicate receives NaN as null."""

    action: str
    column: str
    applies: Callable[[Column], Column]
    replacement: object

    def needed(self, df: DataFrame) -> Column:
        return holds(self.applies(nan_to_null(df, self.column)))

    def new_value(self, df: DataFrame) -> Column:
        return F.lit(self.replacement).cast(df.schema[self.column].dataType)


def fill_missing(col_name: str, value, action: str | None = None) -> Fix:
    """Return a fix that fills missing values with ``value``."""
    return Fix(action or f"fill_{col_name}", col_name, F.isnull, value)


def fill_with_median(df: DataFrame, col_name: str, action: str | None = None) -> Fix:
    """Return a fix that imputes missing values with the exact median, computed eagerly (null if all are missing)."""
    return fill_missing(col_name, median(df, nan_to_null(df, col_name)), action)


def replace_invalid(
    col_name: str, allowed: Iterable, default, action: str | None = None
) -> Fix:
    """Return a fix that replaces values that are null or not in ``allowed`` with ``default``."""
    allowed = tuple(allowed)
    return Fix(
        action or f"reset_{col_name}",
        col_name,
        lambda value: outside(value, allowed),
        default,
    )


def clip_lower(col_name: str, lower_bound, action: str | None = None) -> Fix:
    """Return a fix that clips values to a minimum of ``lower_bound``. Missing values are unchanged."""
    return Fix(
        action or f"clip_{col_name}",
        col_name,
        lambda value: value < lower_bound,
        lower_bound,
    )


def clip_upper(col_name: str, upper_bound, action: str | None = None) -> Fix:
    """Return a fix that clips values to a maximum of ``upper_bound``. Missing values are unchanged."""
    return Fix(
        action or f"clip_{col_name}",
        col_name,
        lambda value: value > upper_bound,
        upper_bound,
    )


def cap_time(col_name: str, cutoff: str | datetime, action: str | None = None) -> Fix:
    """Return a fix that replaces timestamps that are null or after ``cutoff`` with ``cutoff``."""
    return Fix(
        action or f"cap_{col_name}",
        col_name,
        lambda value: ~holds(value <= timestamp_ntz_literal(cutoff)),
        str(cutoff),
    )


def apply_fixes(
    df: DataFrame, fixes: Sequence[Fix], flag: str | None = None
) -> DataFrame:
    """Apply the fixes in one projection. The optional ``flag`` column marks rows given a non-null replacement.

    Each fix is evaluated against the original value. If several apply to one value, the last takes precedence.
    """
    updates, is_changed = {}, F.lit(False)
    for fix in fixes:
        needs_fix = fix.needed(df)
        updates[fix.column] = F.when(needs_fix, fix.new_value(df)).otherwise(
            updates.get(fix.column, column(fix.column))
        )
        if fix.replacement is not None:
            is_changed |= needs_fix
    return df.withColumns({**updates, flag: is_changed} if flag else updates)


def log_entry(
    action: str, old_value: Column | None = None, new_value: Column | None = None
) -> Column:
    """Build a struct of ``repair_action``, ``old_value`` and ``new_value``, with the values cast to strings."""
    return F.struct(
        F.lit(action).alias("repair_action"),
        F.lit(old_value).cast("string").alias("old_value"),
        F.lit(new_value).cast("string").alias("new_value"),
    )


def log_entries(df: DataFrame, fixes: Sequence[Fix]) -> Column:
    """Build an array with one element per fix: its ``log_entry`` if it applies to the row, otherwise null."""
    return F.array(
        *(
            F.when(
                fix.needed(df),
                log_entry(fix.action, column(fix.column), fix.new_value(df)),
            )
            for fix in fixes
        )
    )
