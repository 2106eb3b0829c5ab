"""Compute sales per promotion and store from a daily ledger with prices, the promotion calendar and stock.

The steps up to `promo_episodes` all partition by series, so they share one shuffle and one sort.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.prices import discount_depth, repair_regular_price
from shelfcast.functions.quantities import is_out_of_stock
from shelfcast.operators.demand import is_recent_or_promo_day
from shelfcast.operators.joins import join_on_dates
from shelfcast.operators.ledger import Ledger
from shelfcast.operators.promo_calendar import assign_episodes
from shelfcast.operators.rows import SERIES_KEYS
from shelfcast.operators.sales import SALE_DAY_KEYS
from shelfcast.operators.windows import (
    fill_forward_backward,
    series_window,
    unbounded_frame,
)

# Above this share of promotion days in stock, a series' stock counts are considered reliable.
MIN_IN_STOCK_SHARE = 0.8
# Above this mean daily quantity, a zero-sales promotion day is treated as a stockout rather than as zero demand.
FAST_MOVER_MEAN = 5

DAYS_BEFORE_PROMO = 14
DAYS_AFTER_PROMO = 7


def is_episode_input_day(run_date: date) -> Column:
    """Match eligible days (recent or with a promotion type), plus all promotion calendar days for episode numbering."""
    return is_recent_or_promo_day(run_date) | F.col("promo_day").isNotNull()


def build_priced_promo_days(ledger: Ledger, run_date: date) -> DataFrame:
    """Return each eligible promotion day with its episode, sales, repaired regular price, discount and stock.

    POS prices are discounted during a promotion, so the base price used for the repair is forward- or back-filled
    from eligible non-promotion days.
    """
    is_needed = is_episode_input_day(run_date) & F.expr(
        "item_id > 0 AND (promo_day IS NOT NULL OR price_base != 0)"
    )
    regular_price = F.col("price_before")
    promo_price = F.col("price_promo")
    promo_days = (
        ledger.where(is_needed)
        .with_spans()
        .withColumn(
            "is_kept",
            F.expr("sale_date BETWEEN first_day AND last_day")
            & is_recent_or_promo_day(run_date),
        )
        .withColumn(
            "price_base",
            F.expr("CASE WHEN is_kept AND promo_day IS NULL THEN price_base END"),
        )
        .withColumn(
            "price_base",
            fill_forward_backward("price_base", series_window("sale_date")),
        )
        .where("promo_day IS NOT NULL")
        .withColumn(
            "price_before",
            repair_regular_price(regular_price, promo_price, F.col("price_base")),
        )
    )
    return (
        assign_episodes(promo_days, "sale_date")
        .where("is_kept")
        .select(
            *SALE_DAY_KEYS,
            "episode_no",
            "episode_day",
            F.expr("coalesce(promo_type, 0) AS promo_type"),
            "qty",
            regular_price,
            promo_price,
            discount_depth(regular_price, promo_price).alias("discount"),
            "stock_qty",
        )
    )


def compute_in_stock_share(promo_days: DataFrame) -> DataFrame:
    """Compute the share of promotion days in stock for each series with at least one stockout day."""
    return (
        promo_days.groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("promo_days"),
            F.count_if(is_out_of_stock("stock_qty")).alias("out_days"),
        )
        .where("out_days > 0")
        .selectExpr("*", "(promo_days - out_days) / promo_days AS in_stock_share")
    )


def drop_stockout_days(
    promo_days: DataFrame, min_in_stock_share: float = MIN_IN_STOCK_SHARE
) -> DataFrame:
    """Drop stockout days, except in series where they are so frequent that the stock counts are unreliable."""
    in_stock = ~is_out_of_stock("stock_qty")
    has_reliable_stock = (
        F.avg(in_stock.cast("int")).over(unbounded_frame(series_window("sale_date")))
        > min_in_stock_share
    )
    return (
        promo_days.withColumn("trusted", has_reliable_stock)
        .where(in_stock | ~F.col("trusted"))
        .drop("trusted")
    )


def drop_fast_mover_zeros(
    promo_days: DataFrame, fast_mover_threshold: float = FAST_MOVER_MEAN
) -> DataFrame:
    """Drop zero-sales days from fast-moving series, where they are unlikely to occur by chance."""
    is_fast_mover = (
        F.avg("qty").over(unbounded_frame(series_window("sale_date")))
        > fast_mover_threshold
    )
    return (
        promo_days.withColumn("is_fast", is_fast_mover)
        .where("qty != 0 OR NOT is_fast")
        .drop("is_fast")
    )


def summarize_episodes(promo_days: DataFrame) -> DataFrame:
    """Aggregate each multi-day episode to its mean daily sales and the promotion attributes of its last remaining day."""
    promo_columns = ("discount", "promo_type", "price_before", "price_promo")
    return (
        promo_days.groupBy(*SERIES_KEYS, "episode_no")
        .agg(
            F.max("sale_date").alias("date_end"),
            F.max("episode_day").alias("length"),
            F.avg("qty").alias("qty_mean"),
            *(F.max_by(name, "sale_date").alias(name) for name in promo_columns),
        )
        .where("length > 1")
        .selectExpr(
            *SERIES_KEYS,
            "episode_no",
            "date_sub(date_end, length - 1) AS date_begin",
            "date_end",
            "qty_mean",
            *promo_columns,
        )
    )


def promo_episodes(ledger: Ledger, run_date: date) -> DataFrame:
    """Compute mean daily sales per promotion episode, over the days on which the item was available."""
    return summarize_episodes(
        drop_fast_mover_zeros(
            drop_stockout_days(build_priced_promo_days(ledger, run_date))
        )
    )


def promo_uplift(
    episodes: DataFrame,
    ledger: Ledger,
    days_before: int = DAYS_BEFORE_PROMO,
    days_after: int = DAYS_AFTER_PROMO,
) -> DataFrame:
    """Compare each episode's sales, and regular sales just after it, with the baseline of regular days before it.

    Each period's regular day count is its observed days minus its promotion days, so no zero-sales rows are generated.
    """
    episode_columns = (*SERIES_KEYS, "episode_no", "date_begin", "date_end", "qty_mean")
    comparison_periods = episodes.join(ledger.spans, list(SERIES_KEYS)).selectExpr(
        *episode_columns,
        f"greatest(date_sub(date_begin, {days_before}), first_day) AS before_first",
        "date_sub(date_begin, 1) AS before_last",
        "date_add(date_end, 1) AS after_first",
        f"least(date_add(date_end, {days_after}), last_day) AS after_last",
    )

    def regular_mean(period: str) -> Column:
        in_period = f"sale_date BETWEEN {period}_first AND {period}_last"
        observed_day_count = (
            f"greatest(max(datediff({period}_last, {period}_first)) + 1, 0)"
        )
        promo_day_count = f"count_if({in_period} AND promo_day IS NOT NULL)"
        return F.expr(
            f"try_divide(sum(IF({in_period} AND promo_day IS NULL, qty, 0)), {observed_day_count} - {promo_day_count})"
        )

    # The interval includes the episode's own last day, so the range join never drops an episode.
    return (
        join_on_dates(
            ledger.days, "sale_date", comparison_periods, "before_first", "after_last"
        )
        .groupBy(*episode_columns)
        .agg(
            regular_mean("before").alias("before_mean"),
            regular_mean("after").alias("after_mean"),
        )
        .withColumn("uplift", F.try_divide("qty_mean", "before_mean"))
        .withColumn("after_ratio", F.try_divide("after_mean", "before_mean"))
    )
