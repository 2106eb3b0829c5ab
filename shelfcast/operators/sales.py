"""Shared helpers for working with the sales feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.rows import SERIES_KEYS

SALE_DAY_KEYS = (*SERIES_KEYS, "sale_date")


def filter_pos_sales(sales: DataFrame) -> DataFrame:
    """Filter to point-of-sale (POS) rows. These already include markdown sales, but not online sales."""
    return sales.where("channel = 'till'")


def get_last_pos_dates(sales: DataFrame) -> DataFrame:
    """Return each store's latest POS sale date as `last_day`. It is earlier for closed stores and delayed feeds."""
    return (
        filter_pos_sales(sales)
        .groupBy("store_id")
        .agg(F.max("sale_date").alias("last_day"))
    )
