"""Read-only reports and data quality checks for sales, stock, prices and forecast files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import monitoring, prices, sales_reports, stock
from shelfcast.operators.demand import baseline_demand
from shelfcast.operators.suppliers import apply_supplier_changes
from shelfcast.plans.demand import read_ledger
from shelfcast.plans.items import item_master
from shelfcast.plans.loads import get_forecast_files
from shelfcast.plans.suppliers import read_changes
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.csv_feeds import FORECASTS, SUPPLIER_CHANGES, read_feed
from shelfcast.sources.feeds import Feeds

# Local cutoff time: a forecast file written after it counts as fresh for that day.
FORECAST_DEADLINE = time(15)


def landing_manifest(
    spark: SparkSession, data_dir: str, *, stores: Sequence[int] | None = None
) -> DataFrame:
    """List the landing zone files of every feed, optionally limited to the given stores' directories."""
    return monitoring.build_file_manifest(Feeds(spark, data_dir).landing(stores=stores))


def forecast_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
    published_in: str | None = None,
) -> DataFrame:
    """Check which stores received a new forecast on the afternoon of the run date.

    Checks the landing zone, or the daily run's output directory if `published_in` is given.
    """
    feeds = Feeds(spark, data_dir)
    files = get_forecast_files(feeds, published_in, stores)
    return monitoring.build_freshness_report(
        files,
        feeds.table("stores", stores),
        datetime.combine(run_date, FORECAST_DEADLINE),
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, *, published_in: str | None = None
) -> DataFrame:
    """Compute the per-store error of the landed or published forecasts against actual till sales."""
    feeds = Feeds(spark, data_dir)
    forecasts = read_feed(get_forecast_files(feeds, published_in), FORECASTS).where(
        "prediction IS NOT NULL"
    )
    return monitoring.compute_forecast_accuracy(forecasts, feeds.table("daily_sales"))


def sales_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each store's sales feeds for gaps and invalid rows before they are used for planning."""
    return sales_reports.compute_feed_health(
        Feeds(spark, data_dir).table("daily_sales")
    )


def channel_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly till, markdown and online sales to store, format and chain level."""
    feeds = Feeds(spark, data_dir)
    return sales_reports.compute_channel_mix(
        feeds.table("daily_sales"), feeds.table("stores")
    )


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item class's sales lift on holidays and holiday eves relative to regular days."""
    feeds = Feeds(spark, data_dir)
    return sales_reports.compute_holiday_lift(
        feeds.table("daily_sales"), feeds.table("stores"), item_master(spark, data_dir)
    )


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of sales to temperature per item class and city."""
    feeds = Feeds(spark, data_dir)
    items = item_master(spark, data_dir)
    return sales_reports.compute_weather_sensitivity(
        feeds.table("daily_sales"), feeds.table("stores"), items
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sale quantity quantiles per store, used to identify bulk purchases."""
    return sales_reports.compute_quantity_quantiles(
        Feeds(spark, data_dir).table("daily_sales")
    )


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items each store sells per month and per rolling quarter."""
    return sales_reports.estimate_active_item_counts(
        Feeds(spark, data_dir).table("daily_sales")
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods of consecutive out-of-stock days for each series."""
    return stock.find_stockout_periods(Feeds(spark, data_dir).table("stock_levels"))


def stock_cover(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag the series whose stock does not cover the supplier's lead time."""
    feeds = Feeds(spark, data_dir)
    supplier_terms = apply_supplier_changes(
        read_changes(feeds.landing(SUPPLIER_CHANGES.folder))
    )
    return stock.compute_stock_cover(
        baseline_demand(read_ledger(feeds), run_date),
        feeds.table("stock_levels"),
        supplier_terms,
    )


def price_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the price history into validity intervals with a constant price and code."""
    return prices.build_price_periods(Feeds(spark, data_dir).table("price_history"))


def till_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the till rows per series whose base price does not match the price history for that day."""
    feeds = Feeds(spark, data_dir)
    return prices.audit_till_prices(
        feeds.table("daily_sales"), feeds.table("price_history")
    )
