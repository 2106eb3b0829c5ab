"""Store filters and lookups, including the holiday and weather data nested in each store record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.rows import deduplicate_keep_first

CALENDAR_FIELDS = ("cal_year", "cal_month", "cal_day", "weekday")
HOLIDAY_FLAGS = (
    "holiday",
    "before_holiday",
    "in_jan",
    "in_mart",
    "in_apr",
    "in_may",
    "in_jun",
    "in_nov",
    "in_dec",
)


def filter_planning_stores(stores: DataFrame) -> DataFrame:
    """Return the stores on the planning list."""
    return stores.where("planning_pos IS NOT NULL")


def filter_forecast_stores(stores: DataFrame) -> DataFrame:
    """Return the stores with forecasting enabled."""
    return stores.where("forecast_on")


def semi_join_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the rows whose `store_id` appears in `stores`."""
    return broadcast_join_on_store(rows, stores.select("store_id"), "left_semi").select(
        rows.columns
    )


def holiday_calendar(stores: DataFrame) -> DataFrame:
    """Return one typed row per store and date, keeping the first entry. Nonzero and null flags become true."""
    entries = stores.select("store_id", F.posexplode("holidays").alias("seq", "entry"))
    valid_entries = entries.select("store_id", "seq", "entry.*").where(
        "cal_date IS NOT NULL"
    )
    deduplicated = deduplicate_keep_first(
        valid_entries, ("store_id", "cal_date"), *CALENDAR_FIELDS, *HOLIDAY_FLAGS
    )
    return deduplicated.withColumns(
        {flag: F.expr(f"{flag} IS DISTINCT FROM 0") for flag in HOLIDAY_FLAGS}
    )


def aggregate_city_weather(stores: DataFrame) -> DataFrame:
    """Average the stores' overlapping weather readings into one row per city and date."""
    readings = (
        stores.where("city IS NOT NULL")
        .select("city", F.inline("weather"))
        .where("obs_date IS NOT NULL")
    )
    return readings.groupBy("city", "obs_date").agg(
        F.count("*").alias("readings"),
        F.avg("temp_c").alias("temp_c"),
        F.avg("precip_mm").alias("precip_mm"),
    )


def with_holidays(
    rows: DataFrame, stores: DataFrame, day: str, how: str = "left"
) -> DataFrame:
    """Add `holiday` and `before_holiday`. The broadcast side has at most one row per store and date."""
    flags = holiday_calendar(stores).select(
        "store_id", F.col("cal_date").alias(day), "holiday", "before_holiday"
    )
    return rows.join(F.broadcast(flags), ["store_id", day], how)


def with_city(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's `city`, which is null for unknown stores."""
    return broadcast_join_on_store(rows, stores.select("store_id", "city"), "left")


def with_temperature(rows: DataFrame, stores: DataFrame, day: str) -> DataFrame:
    """Add `temp_c` by joining on `city` and date. The broadcast side has at most one row per city and date."""
    readings = aggregate_city_weather(stores).select(
        "city", F.col("obs_date").alias(day), "temp_c"
    )
    return rows.join(F.broadcast(readings), ["city", day], "left")


def average_by_format(rows: DataFrame, stores: DataFrame, value_col: str) -> DataFrame:
    """Compute the unweighted mean of the per-series `value_col` by store format and item.

    This is the fallback value for stores with no history of their own.
    """
    formats = stores.where("store_format IS NOT NULL").select(
        "store_id", "store_format"
    )
    return (
        broadcast_join_on_store(rows, formats)
        .groupBy("store_format", "item_id")
        .agg(F.count("*").alias("store_count"), F.avg(value_col).alias(value_col))
    )
