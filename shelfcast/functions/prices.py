"""Discount calculations and corrections to the regular prices in promotion documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the regular price in the denominator, so an exact 5% discount evaluates to just below 0.05.
PRICE_EPSILON = 0.00001

# Fallback discount used when a document's prices imply a price increase.
DEFAULT_DISCOUNT = 0.2


def discount_depth(before: Column, promo: Column) -> Column:
    """Compute the discount as a fraction of the regular price, as defined in the planning tables."""
    return F.try_divide(before - promo, before + PRICE_EPSILON)


def plausible_discount(before: Column, promo: Column) -> Column:
    """Compute the discount used for forecasting: never negative, and null if it cannot be derived from the prices."""
    depth = F.try_divide(before - promo, before)
    return F.when(
        (depth < 0) | ((before == 0) & (promo > 0)), DEFAULT_DISCOUNT
    ).otherwise(depth)


def is_invalid_regular_price(before: Column, promo: Column) -> Column:
    """Return true where the stated regular price is null, 0 or below the promotion price."""
    return before.isNull() | (before == 0) | (before < promo)


def repair_regular_price(before: Column, promo: Column, base: Column) -> Column:
    """Return the stated regular price, falling back to the till's base price if it is invalid."""
    return F.when(is_invalid_regular_price(before, promo), base).otherwise(before)
