"""Column helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Column, a column name, or an integer literal.
ColumnLike = Column | str | int

MICROS_PER_DAY = 86_400_000_000


def column(value: ColumnLike) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def div(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Return the integer quotient of non-negative values, cast to int."""
    return F.call_function("div", column(dividend), column(divisor)).cast("int")


def shift_right(value: ColumnLike, num_bits: ColumnLike) -> Column:
    """Return ``value >> num_bits``, where ``num_bits`` may vary per row."""
    return F.call_function("shiftright", column(value), column(num_bits))


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column(value)) < float("inf")


def utc_day(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(column(timestamp))
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(div(midnight, MICROS_PER_DAY))
