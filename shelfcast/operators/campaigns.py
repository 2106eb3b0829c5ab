"""Chain-wide promotion history. A *campaign* groups promotions across stores by item and start date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import half_month_season
from shelfcast.functions.prices import discount_depth
from shelfcast.operators.rows import SERIES_KEYS, dedupe_ordered

CAMPAIGN_KEYS = ("item_id", "date_begin")

# Late April, early May and late December: holiday sales are not representative of other weeks.
HOLIDAY_SEASONS = (8, 9, 24)
# Minimum and maximum discount of a regular promotion.
DISCOUNT_RANGE = (0.05, 0.6)


def exclude_seasons(
    promos: DataFrame, seasons: Sequence[int] = HOLIDAY_SEASONS
) -> DataFrame:
    """Drop the promotions that begin in one of `seasons`."""
    return promos.where(~half_month_season("date_begin").isin(*seasons))


def filter_by_discount_range(
    promos: DataFrame, discount_range: tuple[float, float] = DISCOUNT_RANGE
) -> DataFrame:
    """Add `discount` and keep the rows where it is within `discount_range` (inclusive)."""
    with_discount = promos.withColumn(
        "discount", discount_depth(F.col("price_before"), F.col("price_promo"))
    )
    return with_discount.where(F.col("discount").between(*discount_range))


def last_promo(promos: DataFrame, by_type: bool = False) -> DataFrame:
    """Return the latest regular promotion per series (and type, if `by_type`) as a reference for the next one."""
    keys = [*SERIES_KEYS, "promo_type"] if by_type else SERIES_KEYS
    # Newly measured episodes have a null `seq` and win date ties against recorded rows.
    latest_first = (F.desc("date_begin"), F.desc("date_end"), F.desc_nulls_first("seq"))
    return dedupe_ordered(
        filter_by_discount_range(exclude_seasons(promos)), keys, *latest_first
    ).select(
        *SERIES_KEYS,
        "promo_type",
        "date_begin",
        "date_end",
        "qty_mean",
        "discount",
        "price_before",
        "price_promo",
    )


def aggregate_campaigns(promos: DataFrame) -> DataFrame:
    """Aggregate store count, daily sales and mean prices per campaign. `is_dead` flags zero total sales."""
    return (
        promos.groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.count("*").alias("store_count"),
            F.sum("qty_mean").alias("qty_sum"),
            F.avg("price_before").alias("price_before"),
            F.avg("price_promo").alias("price_promo"),
        )
        .withColumn("is_dead", F.col("qty_sum") == 0)
    )
