"""Date and timestamp expressions that are independent of the session time zone.

Timestamps use ``timestamp_ntz``. Several built-ins first convert these to the session time zone, where
daylight saving can shift them by an hour. The expressions here avoid those built-ins.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: str | date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(name: str) -> Column:
    """Cast a date or timestamp column to a date."""
    return F.col(name).cast("date")


def format_year_month(name: str) -> Column:
    """Format a date or timestamp column as ``yyyy-MM``."""
    return F.date_format(as_date(name), "yyyy-MM")


def year_month_number(name: str) -> Column:
    """Return the year and month of a date or timestamp column as an integer, such as 202503."""
    return F.year(as_date(name)) * 100 + F.month(as_date(name))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (end - start).cast("long")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def add_days(start_date: Column, days: Column) -> Column:
    """Add ``days`` to a date. Return null unless ``days`` is a whole number and the result is in years 1 to 9999."""
    epoch_days = F.unix_date(start_date) + days.cast("double")
    is_valid = (days == F.rint(days)) & epoch_days.between(
        (date.min - _EPOCH).days, (date.max - _EPOCH).days
    )
    return F.when(is_valid, F.date_from_unix_date(epoch_days.try_cast("int")))
