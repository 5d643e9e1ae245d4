"""Column expressions for count ratios and pass/fail statuses.

Division uses decimals so that ties such as 29/32 are rounded without floating-point error.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS, FAIL = "PASS", "FAIL"

Rounding = Callable[[Column, int], Column]
HALF_EVEN: Rounding = F.bround
HALF_UP: Rounding = F.round

_COUNT_TYPE = "decimal(19,4)"


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, rounding: Rounding = HALF_EVEN
) -> Column:
    """Return the ratio rounded to ``scale`` decimal places, or 0 if ``denominator`` is 0 or null."""
    ratio = F.try_divide(numerator.cast(_COUNT_TYPE), denominator.cast(_COUNT_TYPE))
    return F.coalesce(rounding(ratio, scale).cast("double"), F.lit(0.0))


def percentage(
    numerator: Column, denominator: Column, rounding: Rounding = HALF_EVEN
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to two decimal places."""
    return rounded_ratio(numerator * 100, denominator, 2, rounding)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def status(passed: Column) -> Column:
    """Return PASS if the condition is true, otherwise FAIL."""
    return F.when(passed, PASS).otherwise(FAIL)
