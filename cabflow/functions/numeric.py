"""Numeric conversions that never fail a job on a malformed value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.  Anything else (blank, 'x', 'NaN', '1d') is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_double(col: Column, source_type: T.DataType) -> Column:
    """Convert a column of any landed type to double.

    Text is trimmed of blanks and read as a number; text that is not a number
    becomes NULL.  Numbers (including float) keep their value.
    """
    if isinstance(source_type, T.StringType):
        text = F.trim(col)
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if isinstance(source_type, T.DoubleType):
        return col
    return col.try_cast("double")


def is_unconvertible(col: Column, source_type: T.DataType) -> Column:
    """True where a non-NULL raw value cannot be read as a number."""
    if isinstance(source_type, T.StringType):
        return col.isNotNull() & ~F.trim(col).rlike(NUMBER_PATTERN)
    if isinstance(source_type, (T.NumericType, T.BooleanType)):
        return F.lit(False)
    return col.isNotNull() & col.try_cast("double").isNull()


def to_canonical(col: Column, source_type: T.DataType, target: T.DataType) -> Column:
    """Convert a landed column to its canonical type without raising."""
    if source_type == target:
        return col
    if isinstance(target, T.DoubleType):
        return lenient_double(col, source_type)
    if isinstance(target, T.LongType) and isinstance(source_type, T.StringType):
        text = F.trim(col)
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    if isinstance(target, T.TimestampNTZType) and isinstance(source_type, T.TimestampType):
        # An instant becomes its wall-clock reading in the session time zone.
        return col.cast(T.TimestampNTZType())
    return col.try_cast(target)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the divisor is 0 or either is NULL."""
    return F.when(denominator != 0, numerator / denominator)
