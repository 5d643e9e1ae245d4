"""Strict parsing of strings into typed values.

A plain cast also accepts ``2025-03``, ``1e3`` and ``NaN``, and silently rounds ``1.005``. These parsers
require the exact format of the target type and return null for anything else.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablegate.functions.times import timestamp_ntz_literal
from tablegate.functions.values import column, is_string_column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``. Return null if invalid."""
    return full_match_or_null(text, rf"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?").try_cast(
        "timestamp_ntz"
    )


def as_timestamp_ntz(df: DataFrame, name: str) -> Column:
    """Convert a date, timestamp or string column to ``timestamp_ntz``. Dates map to midnight."""
    return (
        parse_time(trim_to_null(column(name)))
        if is_string_column(df, name)
        else column(name).cast("timestamp_ntz")
    )


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO timestamp with an optional six-digit fraction and an offset such as ``+02:00`` into UTC."""
    instant = full_match_or_null(
        text,
        rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.[0-9]{{6}})?[+-][0-9]{{2}}:[0-9]{{2}}",
    ).try_cast("timestamp")
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal("1970-01-01")
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if invalid or lossy (``2.0`` is an integer, ``1.7`` is not)."""
    match data_type:
        case StringType():
            return text
        case DateType() | TimestampNTZType() | TimestampType():
            validated = parse_time(text)
        case BooleanType():
            validated = full_match_or_null(text, "(?i)true|false")
        case IntegralType() | DecimalType(scale=0):
            validated = F.substring_index(
                full_match_or_null(text, r"-?[0-9]+(\.0+)?"), ".", 1
            )
        case DecimalType(scale=scale):
            validated = full_match_or_null(text, rf"-?[0-9]+(\.[0-9]{{1,{scale}}}0*)?")
        case FractionalType():
            validated = full_match_or_null(text, r"-?[0-9]+(\.[0-9]+)?")
        case _:
            raise ValueError(f"text cannot be read as {data_type.simpleString()}")
    return validated.try_cast(data_type)
