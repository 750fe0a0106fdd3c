"""Sums of doubles that have the same bits in whatever order the rows are added.

Each number is cut into whole digits of 24 bits on a fixed grid, from 2^48 down
to 2^-72.  Digits add up without rounding, so only the final step from digit
sums to one double rounds, and always in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT_BITS = 24
PLACES = (24, 0, -24, -48, -72)  # the power of two that a digit counts, highest first
LARGEST = float(1 << 48)


def exact_sum(x: Column) -> Column:
    """An aggregate like ``sum``, for finite doubles; nulls are left out.

    Exact for up to 2^39 rows a group.  Numbers of 2^48 and more are added in the plain way; what a number has below
    2^-72 is left off.
    """
    small = F.abs(x) < F.lit(LARGEST)
    total = F.coalesce(F.sum(F.when(~small, x)), F.when(F.count(x) > 0, F.lit(0.0)))
    for place in reversed(PLACES):
        digits = F.abs(x) * F.lit(2.0**-place)
        if place != PLACES[0]:
            digits = digits % F.lit(float(1 << DIGIT_BITS))
        digit = F.floor(F.when(small, digits))
        total = total + F.coalesce(F.sum(F.when(x < 0, -digit).otherwise(digit)), F.lit(0)).cast("double") * F.lit(2.0**place)
    return total


def exact_mean(x: Column) -> Column:
    """An aggregate like ``avg`` with the same promise as :func:`exact_sum`."""
    return F.try_divide(exact_sum(x), F.count(x).cast("double"))
