"""Replenishment pipeline that produces order proposals for each store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.actions import run_concurrently
from shelfcast.operators.replenishment import propose_orders
from shelfcast.operators.rows import select_stores
from shelfcast.plans.forecasting import (
    daily_forecast_run,
    resolve_forecast_stores,
    read_published_forecasts,
)
from shelfcast.plans.loads import LoadedFeeds
from shelfcast.plans.production import read_daily_use, read_restated_write_offs
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.streaming.suppliers import stream_supplier_state


def replenishment_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
    models_in: str | None = None,
    propose_only: bool = False,
) -> DataFrame:
    """Run the daily forecast, then save each store's two-week order proposals with supplier and cost.

    `stores` defaults to the enabled stores. Forecasts are read from the run's published files, and pending change
    files are applied to the supplier terms first. With `propose_only`, scoring is skipped and the files from an
    earlier run in `out_dir` are reused; that run must have the same run date.

    Only the selected stores' `order_proposals` partitions are overwritten, so an interrupted run is safe to retry.
    """
    feeds = LoadedFeeds(spark, data_dir, out_dir)
    workspace, out_dir, stores = (
        feeds.workspace,
        feeds.workspace.path,
        resolve_forecast_stores(feeds, stores),
    )

    def get_forecasts() -> DataFrame:
        if propose_only:
            return read_published_forecasts(workspace, stores, run_date)
        return daily_forecast_run(
            spark,
            data_dir,
            out_dir,
            run_date=run_date,
            stores=stores,
            models_in=models_in,
        )

    forecasts, supplier_terms, daily_usage, write_offs = run_concurrently(
        spark,
        get_forecasts,
        lambda: select_stores(stream_supplier_state(spark, data_dir, out_dir), stores),
        lambda: read_daily_use(feeds, run_date, stores),
        lambda: read_restated_write_offs(feeds, run_date, stores),
    )
    orders = propose_orders(
        forecasts,
        daily_usage,
        write_offs,
        feeds.table("stock_levels", stores),
        supplier_terms,
        run_date,
    )
    return workspace.store_table("order_proposals").save(orders, stores)
