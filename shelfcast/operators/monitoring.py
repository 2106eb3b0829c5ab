"""Monitoring of the landing folders and the forecasts delivered to them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp_ntz_literal
from shelfcast.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.rows import ARRIVAL_ORDER, dedupe_ordered, union_by_name
from shelfcast.operators.sales import (
    SALE_DAY_KEYS,
    get_last_pos_dates,
    filter_pos_sales,
)
from shelfcast.operators.stores import filter_forecast_stores
from shelfcast.storage.scratch import checkpoint

# File timestamps are in UTC; the retail chain's local time is this many hours ahead.
UTC_OFFSET_HOURS = 3


def build_file_manifest(landing: DataFrame) -> DataFrame:
    """List every landing file with its feed, store, size and modification time, even if no load would accept it."""
    content_size = (
        "bigint(coalesce(octet_length(body), octet_length(workbook), 0)) AS size_bytes"
    )
    return landing.selectExpr(
        "file_path",
        "CASE WHEN contains(file_path, '/') THEN substring_index(file_path, '/', 1) END AS feed",
        "try_cast(regexp_extract(file_path, '^[^/]*/([0-9]{1,18})/') AS bigint) AS store_id",
        "size_bytes" if "size_bytes" in landing.columns else content_size,
        "modified_at",
    )


def build_freshness_report(
    forecast_files: DataFrame,
    stores: DataFrame,
    cutoff: datetime,
    offset_hours: int = UTC_OFFSET_HOURS,
) -> DataFrame:
    """Classify each store's forecast as 'fresh' (updated after `cutoff`, in local time), 'stale' or 'missing'."""
    entries = union_by_name(
        forecast_files.select(
            "store_id",
            F.timestamp_add("HOUR", F.lit(offset_hours), "modified_at").alias(
                "updated"
            ),
        ),
        filter_forecast_stores(stores).select("store_id", "forecast_on"),
    )
    status = "CASE WHEN files = 0 THEN 'missing' WHEN fresh_files > 0 THEN 'fresh' ELSE 'stale' END"
    return (
        entries.groupBy("store_id")
        .agg(
            (F.count("forecast_on") > 0).alias("expected"),
            F.count("updated").alias("files"),
            F.count_if(F.col("updated") > timestamp_ntz_literal(cutoff)).alias(
                "fresh_files"
            ),
            F.max("updated").alias("last_updated"),
        )
        .withColumn("status", F.expr(status))
    )


def build_run_report(
    statuses: DataFrame, forecast_files: DataFrame, forecast_lines: DataFrame
) -> DataFrame:
    """Return each store's saved status with counts of its published forecast files and lines."""
    is_positive = F.col("prediction") > ZERO_TOLERANCE
    entries = union_by_name(
        forecast_files.select("store_id", "file_path"), forecast_lines.drop("file_path")
    )
    counts = entries.groupBy("store_id").agg(
        F.count("file_path").alias("files"),
        F.count("line_no").alias("forecast_lines"),
        F.count_if(is_positive).alias("positive_lines"),
        F.sum(F.when(is_positive, F.col("prediction"))).alias("predicted_qty"),
    )
    return broadcast_join_on_store(statuses, counts, "left").fillna(0, counts.columns)


def compute_forecast_accuracy(forecast_lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each store's forecast error up to its last POS date, using the latest forecast per series and day."""
    lines = forecast_lines.withColumnRenamed("forecast_date", "sale_date")
    evaluable_lines = broadcast_join_on_store(lines, get_last_pos_dates(sales)).where(
        "sale_date <= last_day"
    )
    forecasts = checkpoint(
        dedupe_ordered(
            evaluable_lines, SALE_DAY_KEYS, *map(F.desc, ARRIVAL_ORDER)
        ).select(*SALE_DAY_KEYS, "prediction")
    )
    # Forecasts cover weeks and sales cover years, so most POS rows can be filtered out before the shuffle.
    start_dates = forecasts.groupBy("store_id").agg(
        F.min("sale_date").alias("first_date")
    )
    actuals = (
        broadcast_join_on_store(filter_pos_sales(sales), start_dates)
        .where("sale_date >= first_date")
        .select(*SALE_DAY_KEYS, "qty")
    )
    metrics = {
        "predicted_qty": "sum(prediction)",
        "actual_qty": "sum(actual)",
        "mae": "avg(abs(prediction - actual))",
        "wape": "try_divide(sum(abs(prediction - actual)), sum(abs(actual)))",
    }
    return (
        union_by_name(forecasts, actuals)
        .groupBy(*SALE_DAY_KEYS)
        .agg(
            F.max("prediction").alias("prediction"),
            F.expr("coalesce(sum(qty), 0) AS actual"),
        )
        .where("prediction IS NOT NULL")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("forecasts"),
            *(
                snap_to_zero(F.expr(metric)).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
