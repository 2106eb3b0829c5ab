"""Reports on the raw sales feeds. Each report pre-aggregates before shuffling by store, class or city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import snap_to_zero
from shelfcast.functions.quantities import channel_quantities
from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.sales import filter_pos_sales
from shelfcast.operators.stores import with_city, with_holidays, with_temperature
from shelfcast.storage.scratch import materialize_lookup

MIN_WEATHER_DAYS = 30
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000
# HyperLogLog sketches with 2 ** 14 buckets estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def compute_feed_health(sales: DataFrame) -> DataFrame:
    """Report date coverage, missing days, and late, duplicate, null- and negative-quantity rows per store and channel."""
    quality_checks = {
        "late_rows": "datediff(date(loaded_at), sale_date) > 1",
        "null_qty_rows": "qty IS NULL",
        "negative_rows": "qty < 0",
    }
    totals = [F.sum(name).alias(name) for name in ("row_count", *quality_checks)]
    return (
        sales.groupBy("store_id", "channel", "sale_date", "item_id")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
        .groupBy("store_id", "channel", "sale_date")
        .agg(F.count("*").alias("item_days"), *totals)
        .groupBy("store_id", "channel")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count("*").alias("days"),
            F.sum("item_days").alias("item_days"),
            *totals,
        )
        .selectExpr(
            "store_id",
            "channel",
            "row_count",
            "first_date",
            "last_date",
            "datediff(last_date, first_date) + 1 - days AS missing_days",
            "late_rows",
            "row_count - item_days AS repeated_rows",
            "null_qty_rows",
            "negative_rows",
        )
    )


def compute_channel_mix(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly quantities per channel to store, format and chain level, as indicated by `grain`."""
    quantities = channel_quantities()
    monthly_sales = sales.groupBy(
        F.trunc("sale_date", "month").alias("sale_month"), "store_id"
    ).agg(*(F.sum(value).alias(name) for name, value in quantities.items()))
    keys = ["sale_month", "store_format", "store_id"]
    return (
        broadcast_join_on_store(
            monthly_sales, stores.select("store_id", "store_format"), "left"
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'store' WHEN 1 THEN 'format' ELSE 'chain' END AS grain"
            ),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in quantities),
        )
        .select("sale_month", "grain", "store_format", "store_id", *quantities)
        .withColumn("markdown_share", F.try_divide("markdown_qty", "till_qty"))
    )


def compute_holiday_lift(
    sales: DataFrame, stores: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute each item class's sales per trading day on holidays and holiday eves, relative to ordinary days."""

    def with_day_kind(df: DataFrame) -> DataFrame:
        day_kind = F.expr(
            "CASE WHEN holiday THEN 'holiday' WHEN before_holiday THEN 'eve' ELSE 'ordinary' END"
        )
        return with_holidays(df, stores, "sale_date", "inner").withColumn(
            "day_kind", day_kind
        )

    pos_sales = filter_pos_sales(sales)
    store_days = with_day_kind(pos_sales.select("store_id", "sale_date").distinct())
    trading_day_counts = store_days.groupBy("day_kind").agg(
        F.count("*").alias("trading_days")
    )
    item_sales = (
        with_day_kind(pos_sales)
        .groupBy("item_id", "day_kind")
        .agg(F.sum("qty").alias("qty"))
    )
    daily_rate = F.col("qty") / F.col("trading_days")
    baseline_rate = F.max(F.when(F.col("day_kind") == "ordinary", daily_rate)).over(
        Window.partitionBy("item_class")
    )
    return (
        _with_item_class(item_sales, items)
        .groupBy("item_class", "day_kind")
        .agg(F.expr("coalesce(sum(qty), 0) AS qty"))
        .join(F.broadcast(trading_day_counts), "day_kind")
        .select("item_class", "day_kind", "qty", "trading_days")
        .withColumn("lift", F.try_divide(daily_rate, baseline_rate))
    )


def compute_weather_sensitivity(
    sales: DataFrame,
    stores: DataFrame,
    items: DataFrame,
    min_days: int = MIN_WEATHER_DAYS,
) -> DataFrame:
    """Compute the least-squares slope and correlation of daily sales against temperature, per city and item class."""
    daily_sales = (
        _with_item_class(
            with_city(filter_pos_sales(sales), stores).where("city IS NOT NULL"), items
        )
        .groupBy("city", "item_class", "sale_date")
        .agg(F.expr("coalesce(sum(qty), 0) AS qty"))
    )

    def build_variance_sql(column: str) -> str:
        # Means of identical readings can differ by floating-point error, which must not count as variance.
        return f"CASE WHEN max({column}) - min({column}) > 1e-13 * max(abs({column})) THEN var_pop({column}) END"

    return (
        with_temperature(daily_sales, stores, "sale_date")
        .where("temp_c IS NOT NULL")
        .groupBy("city", "item_class")
        .agg(
            F.count("*").alias("day_count"),
            F.covar_pop("qty", "temp_c").alias("covariance"),
            F.expr(build_variance_sql("temp_c")).alias("temp_variance"),
            F.expr(build_variance_sql("qty")).alias("qty_variance"),
        )
        .where(F.col("day_count") >= min_days)
        .select(
            "city",
            "item_class",
            "day_count",
            snap_to_zero(F.expr("try_divide(covariance, temp_variance)")).alias(
                "slope"
            ),
            snap_to_zero(
                F.expr("try_divide(covariance, sqrt(temp_variance * qty_variance))")
            ).alias("correlation"),
        )
    )


def compute_quantity_quantiles(
    sales: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute approximate quantiles of positive quantities per store and channel, using mergeable summaries."""
    return (
        sales.where("qty > 0")
        .groupBy("store_id", "channel")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "store_id",
            "channel",
            "row_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def estimate_active_item_counts(
    sales: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the number of distinct items each store sold per month and over a rolling three-month window.

    The rolling count merges the monthly HyperLogLog sketches, so the sales are scanned only once.
    """
    monthly_sketches = (
        filter_pos_sales(sales)
        .where("qty > 0")
        .groupBy("store_id", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("till_rows"),
            F.hll_sketch_agg("item_id", sketch_bits).alias("items"),
        )
    )
    month_index = F.year("sale_month") * 12 + F.month("sale_month")
    quarter_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-2, 0)
    )
    return monthly_sketches.select(
        "store_id",
        "sale_month",
        "till_rows",
        F.hll_sketch_estimate("items").alias("month_items"),
        F.hll_sketch_estimate(F.hll_union_agg("items").over(quarter_window)).alias(
            "quarter_items"
        ),
    )


def _with_item_class(df: DataFrame, items: DataFrame) -> DataFrame:
    item_classes = items.where("item_class IS NOT NULL").select("item_id", "item_class")
    return df.join(materialize_lookup(item_classes), "item_id")
