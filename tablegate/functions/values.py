"""Column expressions for missing values, allowed values, formatting, hashing and reason lists.

A value is *missing* if it is null or NaN. Empty strings are not missing.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

MONEY_TYPE = "decimal(18,2)"


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, so that it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quote_identifier(name))


def is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a column of ``df``, so that a single null check finds all missing values."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.nanvl(column(name), F.lit(None))
    return column(name)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number.cast("double")) < float("inf"), number)


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def outside(value: Column, allowed: Iterable) -> Column:
    """Return true if the value is null or not in ``allowed``."""
    return ~holds(value.isin(*allowed))


def allowed_or_default(value: Column, allowed: Iterable, default) -> Column:
    """Return the value if it is in ``allowed``, otherwise ``default``."""
    return F.when(value.isin(*allowed), value).otherwise(default)


def to_money(amount: Column) -> Column:
    """Cast an amount to two decimal places, rounding half up. Return null for NaN or on overflow."""
    return amount.try_cast(MONEY_TYPE)


def format_plain_number(number: Column) -> Column:
    """Format a number without scientific notation or trailing zeros."""
    return F.call_function("format_number", number, F.lit("0." + "#" * 18))


def format_or_null(template: str, *inputs: Column) -> Column:
    """Format the inputs with a printf template, returning null if any input is null."""
    all_non_null = reduce(and_, map(F.isnotnull, inputs))
    return F.when(all_non_null, F.format_string(template, *inputs))


def row_hash(column_names: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns.

    Spark's hash skips nulls, so null flags are included to distinguish ``(x, null)`` from ``(null, x)``.
    """
    return F.xxhash64(
        F.lit(seed),
        *(
            expr
            for value in map(column, column_names)
            for expr in (F.isnull(value), value)
        )
    )


def lot(seed: int, *key_columns: Column | str) -> Column:
    """Hash the seed and key columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / 2**53


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
