"""Deterministic arithmetic that does not depend on row order or partitioning.

A double is interpreted as its shortest decimal representation. Casting it to a decimal requires a slow string
conversion, so per-row arithmetic uses scaled integers and only totals are cast. Ties round away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripflow.functions import ColumnOrName, as_column

AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(22, 2)
HIGH_PRECISION_TOTAL_TYPE = DecimalType(38, 18)

# Doubles of this magnitude or greater are invalid measurements and could overflow an exact total.
MEASURE_LIMIT = 10**9


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return trunc_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def round_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding to the nearest integer. ``divisor`` must be positive."""
    return trunc_div(
        dividend * 2 + F.when(dividend < 0, -divisor).otherwise(divisor), divisor * 2
    )


def to_hundredths(value: ColumnOrName) -> Column:
    """Convert a value with at most two decimal places to integer hundredths."""
    return F.rint(as_column(value).cast("double") * 100).cast("long")


def null_if_out_of_range(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or its magnitude is at least ``MEASURE_LIMIT``."""
    return F.when(F.abs(value) < MEASURE_LIMIT, as_column(value))


def from_hundredths(
    value: ColumnOrName, result_type: DecimalType = TOTAL_TYPE
) -> Column:
    """Convert integer hundredths to a decimal."""
    return (as_column(value) * F.expr("0.01BD")).cast(result_type)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_amounts(value: ColumnOrName) -> Column:
    """Sum the decimal amounts in a group, returning 0 if there are none."""
    return sum_or_zero(value).cast(TOTAL_TYPE)


def exact_sum(value: ColumnOrName) -> Column:
    """Sum a group's doubles as a decimal. Only values with more than two decimal places use the slow cast."""
    value = as_column(value)
    scaled = to_hundredths(value)
    has_two_decimals = scaled / 100 == value
    fast_sum = from_hundredths(
        sum_or_zero(F.when(has_two_decimals, scaled)), DecimalType(20, 2)
    )
    fallback_sum = sum_or_zero(
        F.when(~has_two_decimals, value.cast(HIGH_PRECISION_TOTAL_TYPE))
    ).cast(DecimalType(36, 18))
    return (fast_sum + fallback_sum).cast(HIGH_PRECISION_TOTAL_TYPE)


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a decimal or integer total by a count. Return a double rounded to two places, or null for a 0 count."""
    return F.round(
        F.try_divide(as_column(total).cast(HIGH_PRECISION_TOTAL_TYPE), count), 2
    ).cast("double")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)
