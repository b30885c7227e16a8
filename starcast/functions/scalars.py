"""Number and date parsing for string columns. Invalid values become null regardless of ANSI mode."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, "NaN", "1f" or a year-only date, so the format is validated first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

SECONDS_PER_DAY = 86_400


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    number = F.col(number) if isinstance(number, str) else number
    return (number > float("-inf")) & (number < float("inf"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional sign, fractional part and exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer that fits `data_type` and has no fractional part or exponent."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format, with optional zero padding."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def days_since(date: Column, as_of: datetime) -> Column:
    """Return fractional days from the start of `date` to the wall-clock time `as_of`, ignoring time zones."""
    seconds_since_midnight = (
        as_of.replace(tzinfo=None) - datetime.combine(as_of.date(), time())
    ).total_seconds()
    whole_days = F.datediff(F.lit(as_of.date().isoformat()).cast("date"), date)
    return (
        whole_days * float(SECONDS_PER_DAY) + seconds_since_midnight
    ) / SECONDS_PER_DAY


def clamp_correlation(value: Column) -> Column:
    """Clamp a correlation to [-1, 1] and round near-zero values to 0 to remove floating-point noise."""
    magnitude = F.abs(value)
    return (
        F.when(magnitude <= 1e-9, 0.0)
        .when(magnitude <= 1, value)
        .when(is_finite(value), F.signum(value))
    )
