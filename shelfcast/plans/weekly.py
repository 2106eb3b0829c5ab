"""The weekly planning pipeline, from the promotion inbox to the chain-wide planning tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.actions import distinct_values, run_concurrently
from shelfcast.functions.dates import half_month_season
from shelfcast.functions.numbers import snap_to_zero
from shelfcast.operators.demand import baseline_demand
from shelfcast.operators.episodes import is_episode_input_day, promo_episodes
from shelfcast.operators.response import discount_response, build_response_points
from shelfcast.operators.rows import SERIES_KEYS
from shelfcast.operators.stores import filter_planning_stores
from shelfcast.plans.demand import read_ledger, save_chain_baselines
from shelfcast.plans.loads import LoadedFeeds
from shelfcast.plans.planning import PromoPlanningTables, save_tables
from shelfcast.plans.state import ChainState, PromoInbox
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.scratch import checkpoint
from shelfcast.storage.workspace import Workspace


def weekly_planning_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Update promotions, compute each store's demand, then rebuild the chain-wide planning tables and models.

    `stores` defaults to the planning stores. Every stage overwrites its tables idempotently and the inbox is
    marked consumed last, so a run that fails at any point can safely be rerun.

    Returns one row per series in this run's baseline, with its level, current seasonal factor and model.
    """
    feeds = LoadedFeeds(spark, data_dir, out_dir)
    workspace = feeds.workspace
    if stores is None:
        stores = distinct_values(
            filter_planning_stores(feeds.table("stores")), "store_id"
        )
    state = ChainState(feeds, workspace)
    inbox = PromoInbox(feeds, workspace, stores)

    run_concurrently(
        spark,
        lambda: state.refresh_assortment(run_date, stores),
        lambda: state.apply_inbox(inbox),
    )
    save_store_metrics(feeds, workspace, state, run_date, stores)
    save_chain_planning_tables(feeds, workspace)
    inbox.mark_consumed()
    return build_planning_summary(workspace, run_date, stores)


def save_store_metrics(
    feeds: Feeds,
    workspace: Workspace,
    state: ChainState,
    run_date: date,
    stores: Sequence[int] | None,
) -> None:
    """Save baseline demand and promo episodes for the given stores in a single pass over their feeds."""
    ledger = read_ledger(
        feeds, stores, state, with_stock=True, with_prices=True, kept_on=run_date
    )
    with ledger.where(is_episode_input_day(run_date)).held() as input_days:
        run_concurrently(
            workspace.spark,
            lambda: workspace.store_table("baseline_demand").replace(
                baseline_demand(input_days, run_date), stores
            ),
            lambda: workspace.store_table("promo_episodes").replace(
                promo_episodes(input_days, run_date), stores
            ),
        )


def save_chain_planning_tables(feeds: Feeds, workspace: Workspace) -> None:
    """Save the chain-wide tables, built from the output of this and earlier runs for all planning stores."""
    planning_tables = PromoPlanningTables.read(
        feeds, workspace.store_table("promo_episodes").read()
    ).with_saved_items(workspace)
    planning_tables = replace(
        planning_tables, promos=checkpoint(planning_tables.promos)
    )
    run_concurrently(
        workspace.spark,
        lambda: save_tables(workspace, planning_tables.plain_tables()),
        lambda: save_tables(workspace, planning_tables.tables_by_type()),
        lambda: workspace.table("discount_response").replace(
            discount_response(build_response_points(planning_tables.promos))
        ),
        lambda: save_chain_baselines(
            workspace,
            workspace.store_table("baseline_demand").read(),
            planning_tables.stores,
        ),
    )


def build_planning_summary(
    workspace: Workspace, run_date: date, stores: Sequence[int]
) -> DataFrame:
    """Join the saved tables into one row of planning metrics per series."""
    episode_counts_df = (
        workspace.store_table("promo_episodes")
        .read(stores)
        .groupBy(*SERIES_KEYS)
        .count()
    )
    factors_df = (
        workspace.table("seasonal_factors")
        .read()
        .where(F.col("season") == half_month_season(F.lit(run_date)))
    )

    def snap_columns_to_zero(*names: str) -> list:
        return [snap_to_zero(F.col(name)).alias(name) for name in names]

    return (
        workspace.store_table("baseline_demand")
        .read(stores)
        .join(episode_counts_df, list(SERIES_KEYS), "left")
        .join(workspace.table("promo_level").read(), list(SERIES_KEYS), "left")
        .join(factors_df, "item_id", "left")
        .join(workspace.table("discount_response").read(), "item_id", "left")
        .select(
            *SERIES_KEYS,
            *snap_columns_to_zero("regular_mean", "promo_mean"),
            F.coalesce("count", F.lit(0)).alias("episodes"),
            *snap_columns_to_zero("promo_level", "factor", "a", "b", "c"),
        )
    )
