"""Compute regular and promotional demand per series from a daily ledger with the promotion calendar.

Demand is measured on *eligible* days: all recent days, plus older days that have a promotion type, since
promotions are too rare to estimate from recent days alone. An eligible day is *regular* if its type is null or 0.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.ledger import Ledger, densify_ledger
from shelfcast.operators.rows import SERIES_KEYS, order_keys_item_first
from shelfcast.operators.sales import SALE_DAY_KEYS
from shelfcast.operators.windows import (
    fill_forward_backward,
    series_window,
    cumulative_frame,
)
from shelfcast.storage.scratch import checkpoint

RECENT_DAYS = 180
ROLLING_WINDOW_DAYS = 14


def get_recent_start_date(run_date: date) -> date:
    """Return the start of the recent period, which ends on `run_date` inclusive."""
    return run_date - timedelta(days=RECENT_DAYS - 1)


def is_recent_or_promo_day(run_date: date) -> Column:
    """Return whether a day is recent or has a promotion type."""
    return (F.col("sale_date") >= get_recent_start_date(run_date)) | F.col(
        "promo_type"
    ).isNotNull()


def select_recent_or_promo_days(
    ledger: Ledger, run_date: date, *fact_columns: str
) -> DataFrame:
    """Return one row per eligible day with `qty`, `promo_type` (0 on regular days) and the ledger's `fact_columns`."""
    days = densify_ledger(
        ledger.where(is_recent_or_promo_day(run_date)), get_recent_start_date(run_date)
    )
    return (
        days.where(is_recent_or_promo_day(run_date))
        .select(*SALE_DAY_KEYS, "qty", "promo_type", *fact_columns)
        .fillna({"promo_type": 0})
    )


def baseline_demand(
    ledger: Ledger, run_date: date, window_days: int = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Compute each series' current daily demand, separately over its latest regular and promotional days.

    Days without a record add to a window's length but not to its sum, so they are counted instead of generated.
    """
    recent_start = get_recent_start_date(run_date)
    ranked_days = _rank_days_by_recency(
        ledger.where(is_recent_or_promo_day(run_date)).observed(), recent_start
    )

    regular_qty = F.expr(f"IF(is_promo OR regular_place > {window_days}, 0, qty)")
    regular_day_count = F.max(
        _count_recent_days_since("first_day", recent_start)
    ) + F.sum("correction")
    promo_qty = F.expr(
        f"CASE WHEN is_promo AND promo_place <= {window_days} THEN qty END"
    )
    ends_recently = F.col("last_day") >= recent_start
    last_eligible_date = F.when(ends_recently, F.col("last_day")).when(
        is_recent_or_promo_day(run_date), F.col("sale_date")
    )
    series_stats = ranked_days.groupBy(*SERIES_KEYS).agg(
        F.try_divide(
            F.sum(regular_qty), F.least(regular_day_count, F.lit(window_days))
        ).alias("regular_mean"),
        F.avg(promo_qty).alias("promo_mean"),
        F.stddev_samp(promo_qty).alias("promo_std"),
        F.max(last_eligible_date).alias("last_kept"),
    )
    return get_latest_snapshot(series_stats, "last_kept")


def _rank_days_by_recency(days: DataFrame, recent_start: date) -> DataFrame:
    """Rank each recorded day among its series' eligible days as `promo_place` or `regular_place`, with 1 the latest.

    Every recent day, recorded or not, is initially counted as regular. A running sum of `correction` then subtracts
    the recent promotional days and adds the older regular ones.
    """
    is_recent = F.col("sale_date") >= recent_start
    is_promo = F.expr("(promo_type != 0) IS TRUE")
    correction = (
        F.when(is_recent & is_promo, -1)
        .when(~is_recent & (F.col("promo_type") == 0), 1)
        .otherwise(0)
    )
    recency_window = cumulative_frame(series_window(F.desc("sale_date")))
    return days.withColumns(
        {"is_promo": is_promo, "correction": correction}
    ).withColumns(
        {
            "promo_place": F.count_if("is_promo").over(recency_window),
            "regular_place": _count_recent_days_since("sale_date", recent_start)
            + F.sum("correction").over(recency_window),
        }
    )


def _count_recent_days_since(date_column: str, recent_start: date) -> Column:
    """Count the recent days from `date_column` to the end of the series, inclusive."""
    return F.greatest(
        F.datediff("last_day", F.greatest(date_column, F.lit(recent_start))) + 1,
        F.lit(0),
    )


def get_latest_snapshot(df: DataFrame, date_column: str) -> DataFrame:
    """Keep the rows with their store's latest `date_column`, then drop that column. Earlier rows are stale."""
    df = checkpoint(df)
    latest_dates = df.groupBy("store_id").agg(F.max(date_column).alias("latest"))
    return (
        broadcast_join_on_store(df, latest_dates)
        .where(F.col(date_column) == F.col("latest"))
        .drop(date_column, "latest")
    )


def add_rolling_demand(
    days: DataFrame, window_days: int = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Add rolling `regular_mean`, `promo_mean` and `promo_std` to eligible days.

    Each uses the latest days of its own type, regardless of gaps, and is forward- and back-filled onto the other days.
    """
    rolling_window = (
        Window.partitionBy(*order_keys_item_first(SERIES_KEYS), "is_promo")
        .orderBy("sale_date")
        .rowsBetween(1 - window_days, 0)
    )
    rolling_stats = days.withColumn("is_promo", F.col("promo_type") != 0).withColumns(
        {
            "mean": F.avg("qty").over(rolling_window),
            "std": F.stddev_samp("qty").over(rolling_window),
        }
    )
    measures = {
        "regular_mean": F.expr("CASE WHEN NOT is_promo THEN mean END"),
        "promo_mean": F.expr("CASE WHEN is_promo THEN mean END"),
        "promo_std": F.expr("CASE WHEN is_promo THEN std END"),
    }
    date_window = series_window("sale_date")
    filled_columns = [
        fill_forward_backward(name, date_window).alias(name) for name in measures
    ]
    return rolling_stats.withColumns(measures).select(*days.columns, *filled_columns)


def compute_rolling_median(
    days: DataFrame, window_days: int = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Compute the rolling median and mean over eligible regular days. The median is robust to a one-off bulk purchase."""
    rolling_window = series_window("sale_date").rowsBetween(1 - window_days, 0)
    rolling_stats = days.where("promo_type = 0").withColumns(
        {
            "ranked": F.sort_array(F.collect_list("qty").over(rolling_window)),
            "regular_mean": F.avg("qty").over(rolling_window),
        }
    )
    return rolling_stats.withColumn("frame_days", F.size("ranked")).selectExpr(
        *SALE_DAY_KEYS,
        "frame_days",
        "(ranked[(frame_days - 1) DIV 2] + ranked[frame_days DIV 2]) / 2 AS regular_median",
        "regular_mean",
    )


def lost_sales(ledger: Ledger, run_date: date) -> DataFrame:
    """Estimate lost units per series as the shortfall against rolling demand on recorded stockout days."""
    stockout_days = add_rolling_demand(
        select_recent_or_promo_days(ledger, run_date, "stock_qty")
    ).where("stock_qty <= 0")
    return stockout_days.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("out_days"),
        F.expr("sum(IF(promo_type = 0, greatest(regular_mean - qty, 0), 0))").alias(
            "lost_regular"
        ),
        F.expr("sum(IF(promo_type = 0, 0, greatest(promo_mean - qty, 0)))").alias(
            "lost_promo"
        ),
    )
