"""Null and NaN handling, safe division, and exact aggregation and rounding.

Published metrics must not depend on partitioning, and a mean of exactly 6.125 must not round down because
floating-point summation produced 6.124999999999999. Sums are therefore kept exact and quotients are rounded using
integer division.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName, column

HUNDRED = Decimal(100)
HUNDREDTH = Decimal("0.01")
EXACT_SUM_TYPE = "decimal(31,12)"


def null_if_nan(col: ColumnOrName) -> Column:
    """Replace NaN with null, so that aggregates skip it and comparisons with it evaluate to null."""
    return F.nanvl(col, F.lit(None))


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(col, F.lit(0))


def clip(col: ColumnOrName, low: float, high: float) -> Column:
    """Clip values to the range [``low``, ``high``]. Returns null for null or NaN."""
    value = null_if_nan(col)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(column(numerator).cast("double"), denominator)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(column(part) * 100, total)


def round_float_noise(col: Column) -> Column:
    """Round off floating-point error in a sum or difference of sensor-scale values, so 32.2 - 12.2 is exactly 20."""
    return F.rint(col * 1e12) / 1e12


def _fixed_point_sums(col: ColumnOrName) -> tuple[Column, Column]:
    """Return two fixed-point aggregates: the sum in integer thousandths and the remainder in integer units of 1e-12.

    Casting each row to decimal goes through a string and costs several times the rest of a query. Integer-valued
    doubles also sum exactly in any order, up to a total of 2**53; beyond that they are as accurate as a plain sum.
    """
    value = null_if_nan(col)
    thousandths = F.rint(value * 1e3)
    return F.sum(thousandths), F.sum(F.rint((value - thousandths / 1e3) * 1e12))


def exact_sum(col: ColumnOrName) -> Column:
    """Aggregate: sum doubles exactly as their displayed decimal values, to 12 places, ignoring NaN."""
    thousandths, remainder = _fixed_point_sums(col)
    coarse_sum = thousandths.try_cast("decimal(21,0)") * Decimal("1e-3")
    return (coarse_sum + remainder.try_cast("decimal(24,0)") * Decimal("1e-12")).cast(
        EXACT_SUM_TYPE
    )


def exact_mean(col: ColumnOrName) -> Column:
    """Aggregate: return the mean as a double that is independent of row order, ignoring null and NaN."""
    thousandths, remainder = _fixed_point_sums(col)
    count = F.count(null_if_nan(col))
    return F.try_divide(thousandths, count * 1e3) + F.try_divide(
        remainder, count * 1e12
    )


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int = 0,
    *,
    half_even: bool = False
) -> Column:
    """Divide integers or decimals exactly and round once. Returns a decimal, or null if the denominator is zero.

    Rounds half away from zero, or half to even if ``half_even`` is set.
    """
    num = column(numerator)
    denom = column(denominator)
    abs_denom = F.when(denom != 0, F.abs(denom))
    dividend = F.abs(num) * Decimal(2 * 10**places) + abs_denom
    divisor = abs_denom * 2
    # Subtracting the remainder makes the division exact. Spark's ``div`` would do the same, but wraps past 2**63.
    remainder = dividend % divisor
    if half_even:
        remainder = F.when(dividend % (divisor * 2) == divisor, divisor).otherwise(
            remainder
        )
    unscaled = ((dividend - remainder) / divisor).cast("decimal(24,0)")
    scale_factor = Decimal(1).scaleb(-places)
    return unscaled * F.when((num < 0) == (denom < 0), scale_factor).otherwise(
        -scale_factor
    )


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, places: int, *, half_even: bool = False
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded exactly and cast to double."""
    return rounded_ratio(
        column(part) * HUNDRED, total, places, half_even=half_even
    ).cast("double")


def rounded_mean(col: ColumnOrName, places: int, *, half_even: bool = False) -> Column:
    """Aggregate: return the exactly rounded mean as a double, ignoring null and NaN.

    Falls back to the plain mean if the sum overflows the decimal type, as a sum that large has no fractional part.
    """
    value = null_if_nan(col)
    decimal_mean = rounded_ratio(
        exact_sum(col), F.count(value), places, half_even=half_even
    )
    return F.coalesce(
        decimal_mean.cast("double"), safe_divide(F.sum(value), F.count(value))
    )
