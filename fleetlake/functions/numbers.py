"""Numeric expressions that stay exact for large values and propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    when,
)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Integer-divide by a positive divisor, rounding toward negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Integer-divide by a positive divisor, rounding toward positive infinity."""
    return -floor_div(-value, divisor)


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp ``value`` to the given bounds. Nulls are preserved, never replaced by a bound."""
    clamped = value if low is None else greatest(value, lit(low))
    clamped = clamped if high is None else least(clamped, lit(high))
    return when(value.isNotNull(), clamped)


def percent_saved(before: Column, after: Column) -> Column:
    """Return ``100 * (1 - after / before)`` to one decimal, or null if ``before`` is 0.

    Rounds half away from zero. Tenths of a percent are computed by integer division, so ties are
    exact at any byte count.
    """
    baseline = nullif(before.cast("decimal(30,0)"), lit(0))
    saved = baseline - after.cast("decimal(30,0)")
    tenths = call_function("div", F.abs(saved) * 2000 + baseline, baseline * 2)
    return when(saved < 0, -tenths).otherwise(tenths) / 10
