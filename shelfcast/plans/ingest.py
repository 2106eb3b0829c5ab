"""Landing zone ingestion jobs. Jobs that persist their output process each file exactly once.

When `stores` is given, a job only lists, reads, ingests and returns data from those stores' directories. A store
with late-arriving files can therefore be backfilled on its own, while other stores' files remain pending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.rows import ARRIVAL_ORDER, select_stores
from shelfcast.operators.sales import SALE_DAY_KEYS
from shelfcast.plans.loads import LoadedFeeds, get_forecast_files
from shelfcast.sources.csv_feeds import (
    FORECASTS,
    MARKDOWNS,
    QUARANTINED_FEEDS,
    TILL,
    feed_files,
    read_feed,
    refused_lines,
)
from shelfcast.sources.drop_folders import in_store_folders
from shelfcast.sources.feeds import Feeds
from shelfcast.sources.workbooks import FORMATS_FOLDER, read_store_formats
from shelfcast.storage.intake import load_new_files
from shelfcast.storage.workspace import Workspace


def till_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Ingest new till files into a typed table partitioned by store, and return the table."""
    table = Workspace(spark, out_dir).store_table("till_lines")
    files = feed_files(Feeds(spark, data_dir).landing(TILL.folder, stores=stores), TILL)
    load_new_files(
        table, files, lambda new_files: read_feed(new_files, TILL).drop("seq")
    )
    return table.read(stores)


def markdown_file_ingest(
    spark: SparkSession, data_dir: str, *, stores: Sequence[int] | None = None
) -> DataFrame:
    """Read the headerless markdown files. If there are none, return an empty DataFrame with the same schema."""
    markdowns = read_feed(
        Feeds(spark, data_dir).landing(MARKDOWNS.folder, stores=stores), MARKDOWNS
    )
    return markdowns.select(
        "file_path", "line_no", *SALE_DAY_KEYS, "price_normal", "price", "qty"
    )


def landed_sales_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Ingest new till, markdown and online files in the `daily_sales` schema, and return all rows ingested so far.

    `seq` continues from the table's current maximum, in file and line arrival order.
    """
    feeds = LoadedFeeds(spark, data_dir, out_dir, stores)
    feeds.load_sales()
    return select_stores(feeds.loaded_sales(), stores)


def stock_file_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert new stock files and new stock table rows, keeping one stock count per series and day."""
    stock_levels = LoadedFeeds(spark, data_dir, out_dir, stores).merge_readings(
        "stock_levels"
    )
    return select_stores(stock_levels, stores).drop("month", *ARRIVAL_ORDER)


def price_file_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert any new price files and new price history rows, keeping one price per series and day."""
    prices = LoadedFeeds(spark, data_dir, out_dir, stores).merge_readings(
        "price_history"
    )
    return select_stores(prices, stores).drop("month", *ARRIVAL_ORDER)


def consumption_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Ingest each store's new production delivery and write-off files, dropping implausible quantities."""
    return select_stores(
        LoadedFeeds(spark, data_dir, out_dir, stores).load_consumption(), stores
    )


def positive_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    stores: Sequence[int] | None = None,
    published_in: str | None = None,
) -> DataFrame:
    """Read the forecast files for all or selected stores, and keep the rows with a positive prediction.

    Reads from the landing zone, or from the daily run's output directory if `published_in` is given.
    Directories of other stores and feeds are neither listed nor read.
    """
    files = get_forecast_files(Feeds(spark, data_dir), published_in, stores)
    return read_feed(files, FORECASTS).where("prediction > 0").drop("seq")


def landing_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Quarantine new files and lines that CSV ingestion would reject, with the reason, and return the table."""
    table = Workspace(spark, out_dir).table("landing_quarantine")
    files = Feeds(spark, data_dir).landing(
        *(feed.folder for feed in QUARANTINED_FEEDS), stores=stores
    )
    load_new_files(table, files, refused_lines)
    return table.read().where(in_store_folders(stores))


def format_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read store format names and their base formats from the Excel workbooks."""
    return read_store_formats(Feeds(spark, data_dir).landing(FORMATS_FOLDER))
