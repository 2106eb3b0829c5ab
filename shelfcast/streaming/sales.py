"""Streaming jobs for the sales feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.quantities import channel_quantities, net_quantity
from shelfcast.operators.demand import ROLLING_WINDOW_DAYS
from shelfcast.operators.promo_calendar import PROMO_DAY_KEYS
from shelfcast.operators.rows import (
    SERIES_KEYS,
    deduplicate_keep_first,
    order_keys_item_first,
)
from shelfcast.operators.sales import SALE_DAY_KEYS, filter_pos_sales
from shelfcast.operators.windows import series_window
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.workspace import Workspace
from shelfcast.streaming.runner import aggregate_stream_into

_DOCUMENT_BUCKETS = 32


def stream_net_daily_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update net daily sales as point-of-sale (POS), markdown and online rows arrive independently.

    The table is partitioned by month, and each batch reads only the affected partitions. A markdown or online
    row that arrives before its POS row is stored with a null `till_qty` and is not returned until that row arrives.
    """
    table = Workspace(spark, out_dir).table("net_daily_sales", "sale_month")
    sales_df = (
        Feeds(spark, data_dir)
        .stream("daily_sales", files_per_batch)
        .withColumns(channel_quantities())
    )
    daily_df = aggregate_stream_into(
        table,
        SALE_DAY_KEYS,
        sales_df.select(*SALE_DAY_KEYS, *channel_quantities()),
        _aggregate_net_daily_sales,
        _aggregate_net_daily_sales,
    )
    return daily_df.where("till_qty IS NOT NULL").drop("sale_month")


def stream_recent_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the mean and standard deviation of daily POS sales over each series' latest 14-day window.

    The window only moves forward, so a series' stored row needs only the days within it.
    """
    table = Workspace(spark, out_dir).store_table("recent_demand")
    pos_sales_df = filter_pos_sales(
        Feeds(spark, data_dir).stream("daily_sales", files_per_batch)
    )
    demand_df = aggregate_stream_into(
        table,
        SERIES_KEYS,
        pos_sales_df.selectExpr(*SALE_DAY_KEYS, "qty", "sale_date AS first_date"),
        _aggregate_recent_demand,
        lambda df: _aggregate_recent_demand(
            df.select(*SERIES_KEYS, "first_date", F.inline("days"))
        ),
    )
    return demand_df.drop("first_date", "days")


def stream_promo_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running sales totals per promotion document and item.

    The table is hash-partitioned by document, and each batch reads only the partitions of the affected documents.
    """
    feeds = Feeds(spark, data_dir)
    calendar_df = feeds.table("promo_calendar")
    pos_sales_df = filter_pos_sales(
        feeds.stream("daily_sales", files_per_batch)
    ).select(*SALE_DAY_KEYS, "qty", "sum_total")
    table = Workspace(spark, out_dir).table("promo_sales", "doc_bucket")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_document_totals(_get_promo_day_sales(batch_df, calendar_df))

    return aggregate_stream_into(
        table,
        ("doc_id", "item_id"),
        pos_sales_df,
        aggregate_batch,
        _aggregate_document_totals,
    ).drop("doc_bucket")


def _aggregate_net_daily_sales(rows: DataFrame) -> DataFrame:
    daily_df = rows.groupBy(*SALE_DAY_KEYS).agg(
        F.sum("till_qty").alias("till_qty"),
        F.sum("markdown_qty").alias("markdown_qty"),
        F.expr("coalesce(sum(online_qty), 0) AS online_qty"),
    )
    net_qty = net_quantity(
        F.col("till_qty"), F.col("markdown_qty"), F.col("online_qty")
    )
    return daily_df.withColumns(
        {"net_qty": net_qty, "sale_month": F.trunc("sale_date", "month")}
    )


def _aggregate_recent_demand(rows: DataFrame) -> DataFrame:
    window = series_window()
    sales_days_sq_dev = (
        "aggregate(days, 0D, (total, day) -> total + pow(day.qty - mean_qty, 2))"
    )
    missing_days_sq_dev = "(frame_days - size(days)) * mean_qty * mean_qty"
    return (
        rows.groupBy(*SALE_DAY_KEYS)
        .agg(
            F.expr("coalesce(sum(qty), 0) AS qty"),
            F.min("first_date").alias("first_date"),
        )
        .withColumns(
            {
                "first_date": F.min("first_date").over(window),
                "last_date": F.max("sale_date").over(window),
            }
        )
        .where(F.datediff("last_date", "sale_date") < ROLLING_WINDOW_DAYS)
        .groupBy(*SERIES_KEYS, "first_date", "last_date")
        .agg(
            F.sum("qty").alias("total"),
            F.collect_list(F.struct("sale_date", "qty")).alias("days"),
        )
        .withColumn(
            "frame_days",
            F.least(
                F.datediff("last_date", "first_date") + 1, F.lit(ROLLING_WINDOW_DAYS)
            ),
        )
        .withColumn("mean_qty", F.expr("total / frame_days"))
        .drop("total")
        .withColumn(
            "std_qty",
            F.expr(
                f"sqrt(try_divide({sales_days_sq_dev} + {missing_days_sq_dev}, frame_days - 1))"
            ),
        )
    )


def _get_promo_day_sales(batch_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Join the batch's daily sales to their promotion documents, reading the calendar only for the batch's date range."""
    min_date, max_date = batch_df.agg(F.min("sale_date"), F.max("sale_date")).first()
    join_keys = order_keys_item_first(PROMO_DAY_KEYS)
    docs_df = deduplicate_keep_first(
        calendar_df.where(F.col("promo_date").between(min_date, max_date)),
        join_keys,
        "doc_id",
    )
    return (
        batch_df.withColumnRenamed("sale_date", "promo_date")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("till_rows"),
            F.sum("qty").alias("qty"),
            F.sum("sum_total").alias("takings"),
        )
        .join(docs_df.where("doc_id IS NOT NULL"), join_keys)
        .selectExpr("*", "promo_date AS first_sale", "promo_date AS last_sale")
    )


def _aggregate_document_totals(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("doc_id", "item_id").agg(
        F.sum("till_rows").alias("till_rows"),
        F.expr("coalesce(sum(qty), 0) AS qty"),
        F.expr("coalesce(sum(takings), 0) AS takings"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    return totals_df.withColumn(
        "doc_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(_DOCUMENT_BUCKETS))
    )
