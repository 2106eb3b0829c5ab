"""Compute daily consumption rates for items used in a store's in-house production."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_spine
from shelfcast.operators.item_links import aggregate_production_links
from shelfcast.operators.joins import join_lookup, broadcast_join_on_store
from shelfcast.operators.rows import SERIES_KEYS
from shelfcast.operators.windows import series_window

USAGE_DAY_KEYS = (*SERIES_KEYS, "use_date")

# Operation codes and entity types of the consumption feed.
DELIVERY, WRITE_OFF = 1, 2
ITEM, INGREDIENT = 1, 2

# Larger quantities are data entry errors, such as a barcode in the quantity field.
MAX_QTY = 50_000


def is_plausible_qty(max_qty: float = MAX_QTY) -> Column:
    """Return whether `qty` does not exceed `max_qty`. Null and negative quantities pass."""
    return F.expr(f"qty IS NULL OR qty <= {max_qty}")


def conform_consumption(
    consumption: DataFrame, operation_code: int, max_qty: float = MAX_QTY
) -> DataFrame:
    """Filter to rows with the given operation code and a plausible quantity."""
    return consumption.where(
        (F.col("operation_code") == operation_code) & is_plausible_qty(max_qty)
    )


def convert_ingredients_to_skus(
    deliveries: DataFrame, item_links: DataFrame
) -> DataFrame:
    """Convert ingredients to their linked items and sum deliveries per series and day."""
    ingredients = (
        deliveries.where(F.col("entity_type") == INGREDIENT)
        .groupBy("store_id", F.col("item_id").alias("entity_id"), "use_date")
        .agg(F.sum("qty").alias("qty"))
    )
    converted = join_lookup(
        ingredients, aggregate_production_links(item_links), ["store_id", "entity_id"]
    )
    return (
        deliveries.where(F.col("entity_type") == ITEM)
        .select(*USAGE_DAY_KEYS, "qty")
        .unionByName(converted.selectExpr(*USAGE_DAY_KEYS, "qty * coeff AS qty"))
        .groupBy(*USAGE_DAY_KEYS)
        .agg(F.expr("coalesce(sum(qty), 0) AS qty"))
    )


def compute_delivery_rates(deliveries: DataFrame, run_date: date) -> DataFrame:
    """Spread each delivery evenly over the days until the next one, or until `run_date` for the last delivery."""
    interval_end = F.coalesce(
        F.lead("use_date").over(series_window("use_date")), F.lit(run_date)
    )
    intervals = deliveries.where(F.col("use_date") < run_date).withColumn(
        "until", interval_end
    )
    return intervals.withColumn(
        "daily_qty", F.col("qty") / F.datediff("until", "use_date")
    )


def trim_open_interval(rates: DataFrame, run_date: date) -> DataFrame:
    """Drop the last interval if its rate exceeds the previous one, as its delivery is likely not fully consumed yet."""
    rate_increased = F.col("daily_qty") > F.lag("daily_qty").over(
        series_window("use_date")
    )
    is_overstated = F.coalesce(
        (F.col("until") == run_date) & rate_increased, F.lit(False)
    )
    return (
        rates.withColumn("overstated", is_overstated)
        .where("NOT overstated")
        .drop("overstated")
    )


def explode_daily_rates(rates: DataFrame, store_end_dates: DataFrame) -> DataFrame:
    """Explode intervals into one row per day up to the store's `horizon`, forward-filling the latest rate."""
    last_day = F.least(
        F.date_sub(F.lead("use_date").over(series_window("use_date")), 1), "horizon"
    )
    days = F.explode(date_spine(F.col("use_date"), F.col("last_day")))
    spans = broadcast_join_on_store(rates, store_end_dates).withColumn(
        "last_day", last_day
    )
    return spans.select(*SERIES_KEYS, days.alias("use_date"), "daily_qty")


def daily_consumption(
    deliveries: DataFrame, item_links: DataFrame, run_date: date
) -> DataFrame:
    """Convert irregular deliveries to daily consumption rates, up to each store's latest delivery date."""
    rates = trim_open_interval(
        compute_delivery_rates(
            convert_ingredients_to_skus(deliveries, item_links), run_date
        ),
        run_date,
    )
    return explode_daily_rates(
        rates, deliveries.groupBy("store_id").agg(F.max("use_date").alias("horizon"))
    )
