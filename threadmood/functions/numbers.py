"""Numeric column expressions. Missing values are always null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match decimal notation only. Spark's cast also accepts "1d", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, using comparisons Spark can push down."""
    return (value > float("-inf")) & (value < float("inf"))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def parse_long(text: Column) -> Column:
    """Parse a string as a long, returning null for invalid input."""
    return text.try_cast("long")


def parse_double(text: Column) -> Column:
    """Parse a string as a double, returning null for invalid or non-finite input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))
