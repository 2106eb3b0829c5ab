"""Jobs that measure each store's regular and promotional demand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.actions import distinct_values
from shelfcast.operators import demand, episodes, ledger
from shelfcast.operators.stores import (
    average_by_format,
    semi_join_stores,
    filter_planning_stores,
)
from shelfcast.plans.loads import LoadedFeeds
from shelfcast.plans.state import ChainState
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.workspace import Workspace


def read_ledger(
    feeds: Feeds,
    stores: Sequence[int] | None = None,
    state: ChainState | None = None,
    *,
    with_stock: bool = False,
    with_prices: bool = False,
    kept_on: date | None = None,
) -> ledger.Ledger:
    """Build the daily ledger using the promotion calendar from `state`, or from the feed if `state` is None.

    If `kept_on` is set, only promotion calendar days and days that are recent as of that run date need be retained.
    """
    return ledger.build_daily_ledger(
        feeds.table("daily_sales", stores),
        feeds.table("item_links"),
        (
            feeds.table("promo_calendar", stores)
            if state is None
            else state.calendar(stores)
        ),
        feeds.table("stock_levels", stores) if with_stock else None,
        with_prices,
        regular_from=None if kept_on is None else demand.get_recent_start_date(kept_on),
    )


def save_chain_baselines(
    workspace: Workspace, baselines: DataFrame, stores: DataFrame
) -> DataFrame:
    """Save the planning stores' baselines as one table, then save and return their means by format."""
    chain_baselines = workspace.table("chain_baseline").save(
        semi_join_stores(baselines, filter_planning_stores(stores))
    )
    return workspace.table("baseline_by_format").save(
        average_by_format(chain_baselines, stores, "regular_mean")
    )


def gap_free_demand(
    spark: SparkSession, data_dir: str, *, stores: Sequence[int] | None = None
) -> DataFrame:
    """Build dense daily full-price demand for every series, with child items rolled up to their parent."""
    feeds = Feeds(spark, data_dir)
    daily_ledger = ledger.build_daily_ledger(
        feeds.table("daily_sales", stores), feeds.table("item_links"), with_prices=True
    )
    return ledger.build_dense_demand(daily_ledger)


def baseline_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Compute each series' current regular and promotional daily demand, and save it per store."""
    feeds = LoadedFeeds(spark, data_dir, out_dir)
    workspace = feeds.workspace
    daily_ledger = read_ledger(feeds, stores, ChainState(feeds, workspace))
    return workspace.store_table("baseline_demand").save(
        demand.baseline_demand(daily_ledger, run_date), stores
    )


def baseline_by_format(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Average the planning stores' regular demand by store format, as a fallback for stores with no history."""
    feeds = LoadedFeeds(spark, data_dir, out_dir)
    workspace = feeds.workspace
    stores = feeds.table("stores")
    daily_ledger = read_ledger(
        feeds,
        distinct_values(filter_planning_stores(stores), "store_id"),
        ChainState(feeds, workspace),
    )
    return save_chain_baselines(
        workspace, demand.baseline_demand(daily_ledger, run_date), stores
    )


def rolling_demand_history(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the daily rolling regular and promotional demand from which each series' baseline is derived."""
    return demand.add_rolling_demand(
        demand.select_recent_or_promo_days(
            read_ledger(Feeds(spark, data_dir), kept_on=run_date), run_date
        )
    )


def rolling_median_demand(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the rolling median of regular demand alongside the mean, which bulk purchases inflate."""
    return demand.compute_rolling_median(
        demand.select_recent_or_promo_days(
            read_ledger(Feeds(spark, data_dir), kept_on=run_date), run_date
        )
    )


def lost_sales(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate each series' regular and promotional unit sales lost to stockouts."""
    return demand.lost_sales(
        read_ledger(Feeds(spark, data_dir), with_stock=True, kept_on=run_date), run_date
    )


def priced_promo_days(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List each promotion day with its sales, stock, corrected regular price and discount."""
    return episodes.build_priced_promo_days(
        read_ledger(Feeds(spark, data_dir), with_stock=True, with_prices=True), run_date
    )


def promo_in_stock_share(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the series with stockouts during promotions, and their share of days in stock."""
    return episodes.compute_in_stock_share(
        priced_promo_days(spark, data_dir, run_date=run_date)
    )


def promo_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the mean daily sales of every promotion in every store, and save them per store."""
    feeds = LoadedFeeds(spark, data_dir, out_dir)
    workspace = feeds.workspace
    daily_ledger = read_ledger(
        feeds, stores, ChainState(feeds, workspace), with_stock=True, with_prices=True
    )
    return workspace.store_table("promo_episodes").save(
        episodes.promo_episodes(daily_ledger, run_date), stores
    )


def promo_uplift(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each promotion's sales uplift and the post-promotion dip in the following week."""
    daily_ledger = read_ledger(
        Feeds(spark, data_dir), with_stock=True, with_prices=True
    ).computed()
    return episodes.promo_uplift(
        episodes.promo_episodes(daily_ledger, run_date), daily_ledger
    )
