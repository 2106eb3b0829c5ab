"""Assortment and item mapping jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import assortment, item_links
from shelfcast.operators.stores import filter_forecast_stores, semi_join_stores
from shelfcast.plans.state import ChainState
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.workspace import Workspace


def assortment_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Sync each store's known assortment with today's export, preserving first-seen dates."""
    state = ChainState(Feeds(spark, data_dir), Workspace(spark, out_dir))
    state.refresh_assortment(run_date, stores)
    return state.known_assortment(stores).drop("seq")


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which items a refresh would add, remove, or keep with an outdated class."""
    listings = Feeds(spark, data_dir).table("assortment")
    return assortment.diff_assortments(
        assortment.select_assortment_snapshot(listings, "known"),
        assortment.select_assortment_snapshot(listings, "current"),
    )


def item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain-wide item master, with one class and name per item."""
    feeds = Feeds(spark, data_dir)
    return assortment.item_master(feeds.table("assortment"), feeds.table("stores"))


def item_root_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each child item to its root parent, and flag cycles in the hierarchy."""
    return item_links.resolve_root_parents(Feeds(spark, data_dir).table("item_links"))


def store_folder_overwrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Publish the known assortments as CSV partitioned by store, then overwrite the forecast stores' with today's.

    Writes `published_assortment` and returns the full table as read back. Later runs overwrite only their partitions.
    """
    feeds = Feeds(spark, data_dir)
    listings = feeds.table("assortment", stores)
    table = Workspace(spark, out_dir).table(
        "published_assortment", "store_id", file_format="csv"
    )
    table.overwrite(listings.where("edition = 'known'"))
    table.overwrite(
        semi_join_stores(
            listings.where("edition = 'current'"),
            filter_forecast_stores(feeds.table("stores")),
        )
    )
    return table.read()
