"""Price validity periods and the audit of POS prices against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_on_dates, broadcast_join_on_store
from shelfcast.operators.rows import SERIES_KEYS, deduplicate_keep_last
from shelfcast.operators.sales import get_last_pos_dates, filter_pos_sales
from shelfcast.operators.windows import series_window

# Prices within half a kopeck of each other are considered equal.
PRICE_TOLERANCE = 0.005


def build_price_periods(price_history: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for price and price code. A series' latest period has a null `valid_to`."""
    date_window = series_window("valid_from")
    tracked_values = F.struct("price", "price_code")
    return (
        deduplicate_keep_last(
            price_history, [*SERIES_KEYS, "price_date"], "price", "price_code"
        )
        .withColumnRenamed("price_date", "valid_from")
        .withColumn(
            "is_repeat",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(date_window)),
        )
        .where("NOT is_repeat")
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(date_window), 1))
        .select(*SERIES_KEYS, "valid_from", "valid_to", "price", "price_code")
    )


def audit_till_prices(
    sales: DataFrame, price_history: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Count POS rows per series whose base price differs from the effective price, and report the largest difference."""
    periods = broadcast_join_on_store(
        build_price_periods(price_history), get_last_pos_dates(sales)
    )
    bounded_periods = periods.withColumn("valid_to", F.least("valid_to", "last_day"))
    priced_sales = join_on_dates(
        filter_pos_sales(sales),
        "sale_date",
        bounded_periods,
        "valid_from",
        "valid_to",
        "left",
        stretch_days=128,
    )
    price_diffs = priced_sales.withColumn("gap", F.expr("abs(price_base - price)"))
    is_mismatch = F.col("gap") > tolerance
    return price_diffs.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("till_rows"),
        F.count_if(F.col("gap").isNull()).alias("unchecked_rows"),
        F.count_if(is_mismatch).alias("mismatched_rows"),
        F.max(F.when(is_mismatch, F.col("gap"))).alias("max_gap"),
        F.max(F.when(is_mismatch, F.col("sale_date"))).alias("last_mismatch"),
    )
