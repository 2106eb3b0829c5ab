"""Latest stock levels per series, stockout periods and days of cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_seq_sort_key
from shelfcast.functions.quantities import is_out_of_stock
from shelfcast.operators.rows import SERIES_KEYS, deduplicate_keep_last
from shelfcast.operators.windows import series_window

STOCK_DAY_KEYS = (*SERIES_KEYS, "stock_date")


def latest_stock(stock: DataFrame) -> DataFrame:
    """Return the latest stock count for each series. Late-arriving rows for earlier dates never override it.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    return (
        stock.groupBy(*SERIES_KEYS)
        .agg(
            F.max("stock_date").alias("stock_date"),
            F.max_by("stock_qty", date_seq_sort_key("stock_date")).alias("stock_qty"),
            F.count("*").alias("reports"),
        )
        .select(
            *STOCK_DAY_KEYS,
            "stock_qty",
            is_out_of_stock("stock_qty").alias("out_of_stock"),
            "reports",
        )
    )


def find_stockout_periods(stock: DataFrame) -> DataFrame:
    """Group consecutive out-of-stock days into periods, marked `restocked` if the next day has a stock count."""
    date_window = series_window("stock_date")
    return (
        deduplicate_keep_last(stock, STOCK_DAY_KEYS, "stock_qty")
        .withColumn("next_count", F.lead("stock_date").over(date_window))
        .where(is_out_of_stock("stock_qty"))
        # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the period.
        .withColumn("run", F.date_sub("stock_date", F.row_number().over(date_window)))
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("stock_date").alias("first_date"),
            F.max("stock_date").alias("last_date"),
            F.count("*").cast("int").alias("out_days"),
            F.expr("bool_and(next_count <=> date_add(stock_date, 1)) AS restocked"),
        )
        .drop("run")
    )


def compute_stock_cover(
    baseline: DataFrame, stock: DataFrame, supplier_terms: DataFrame
) -> DataFrame:
    """Compute the days of regular demand covered by the latest stock, and flag `reorder` if below the lead time."""
    cover_days_sql = "CASE WHEN regular_mean > 0 AND stock_qty IS NOT NULL THEN greatest(stock_qty, 0) / regular_mean END"
    return (
        baseline.join(latest_stock(stock), list(SERIES_KEYS), "left")
        .join(supplier_terms, list(SERIES_KEYS), "left")
        .selectExpr(
            *SERIES_KEYS,
            "regular_mean",
            "stock_qty",
            "supplier",
            "lead_days",
            f"{cover_days_sql} AS cover_days",
        )
        .selectExpr("*", "cover_days < lead_days AS reorder")
    )
