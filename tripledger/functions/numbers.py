"""Distance parsing and the rounding rule for the published mean."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.schema import DISTANCE_TYPE

# Filter out input the cast mishandles: it accepts non-ASCII digits and control characters, and
# hangs or throws on a huge exponent. The cast itself rejects all other non-numeric input.
_SAFE_CAST_PATTERN = r"^[\s\d.+-]++(?:[eE][+-]?0*\d{1,4}\s*+)?\z"
# Numbers that round to 0.0 but whose exponent is too large for the cast.
_ZERO_OR_UNDERFLOW_PATTERN = r"^\s*+[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d++|(?:\d++\.?\d*+|\.\d++)[eE]-0*+\d{5,}+)\s*+\z"


def trip_distance(value: Column) -> Column:
    """Parse a decimal, rounding half away from zero to one place; null if invalid or too large."""
    text = value.cast("string")
    return F.coalesce(
        F.when(text.rlike(_SAFE_CAST_PATTERN), text.try_cast(DISTANCE_TYPE)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(DISTANCE_TYPE)),
    )


def lenient_trip_distance(text: Column) -> Column:
    """Parse like `trip_distance`, but also accept a decimal comma and a trailing ``km``."""
    return trip_distance(
        F.translate(F.regexp_replace(F.trim(text), r"(?i)km\z", ""), ",", ".")
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals using exact arithmetic, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def mean_distance(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to five decimals and then to one; null if the count is 0.

    Double rounding matches ``round(avg(distance), 1)`` on a decimal column, which silver consumers
    expect: a mean of 0.049999 is published as 0.1. Truncating the exact quotient to six decimals
    preserves the digit that determines the first rounding, regardless of operand size.
    """
    millionths = integer_divide(total * 1_000_000, F.when(count != 0, count))
    return F.round(F.round(millionths.cast("decimal(20,0)") / 1_000_000, 5), 1).cast(
        DISTANCE_TYPE
    )
