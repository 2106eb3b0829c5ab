"""Floating-point helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0, removing floating-point error from summation order."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def nearest_hundredth(value: Column) -> Column:
    """Round a double's exact binary value to the nearest 0.01, with exact ties rounded to even.

    Spark's `bround` uses the shortest decimal representation instead, so it rounds 0.075, which is stored as
    0.07499..., up to 0.08. Scaling by 100 can only change the result when the product ends in exactly .5. In that
    case, splitting the value into high and low parts with exact products gives the sign of the rounding error.
    """
    scaled = value * 100
    high_part = value.cast("float").cast("double")
    error = (high_part * 100 - scaled) + (value - high_part) * 100
    correction = F.when(F.abs(scaled % 1) == 0.5, F.signum(error) / 4).otherwise(0.0)
    return F.rint(scaled + correction) / 100
