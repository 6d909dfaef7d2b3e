"""Sum and ratio expressions. Money and hours stay decimal until a percentage is computed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"
HOURS_TYPE = "decimal(20,1)"
BILLED_TYPE = "decimal(24,3)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def left_join_fanout(match_count: Column | str) -> Column:
    """Return the number of rows a left join produces for a row with ``match_count`` matches."""
    return F.greatest(match_count, F.lit(1))


def total(value: Column | str, dtype: str, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``where``; 0 if there are none."""
    summed = F.sum(value if where is None else F.when(where, _to_column(value)))
    return zero_if_null(summed).cast(dtype)


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return the unrounded ratio as a double, or null when ``whole`` is 0."""
    return F.try_divide(_to_column(part).cast("double"), whole)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return the unrounded percentage, or null when ``whole`` is 0."""
    return ratio(_to_column(part) * 100, whole)


def rounded_ratio(
    part: Column | str, whole: Column | str, *, half_even: bool = False
) -> Column:
    """Return the ratio rounded to one decimal place, or null when ``whole`` is 0.

    Inputs may have up to two decimal places. Rounds half away from zero, or half to even if
    ``half_even`` is set. Ties are detected from the exact remainder, because rounding during
    division can produce a false tie.
    """
    dividend = F.abs(part).cast("decimal(38,2)") * 10
    divisor = F.abs(whole).cast("decimal(38,2)")
    remainder = F.try_mod(dividend, divisor)
    tenths = F.try_divide(dividend - remainder, divisor)
    twice_remainder = remainder * 2
    round_up = twice_remainder >= divisor
    if half_even:
        round_up = F.when(twice_remainder == divisor, tenths % 2 == 1).otherwise(
            round_up
        )
    sign = (F.signum(part) * F.signum(whole)).cast("int")
    return ((tenths + round_up.cast("int")) * sign).cast("double") / 10


def rounded_percent(
    part: Column | str, whole: Column | str, *, half_even: bool = False
) -> Column:
    """Return the percentage rounded to one decimal place. See :func:`rounded_ratio`."""
    return rounded_ratio(_to_column(part) * 100, whole, half_even=half_even)


def clip(value: Column, lower: int, upper: int) -> Column:
    """Clamp a non-null value to ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
