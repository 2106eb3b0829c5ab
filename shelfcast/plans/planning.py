"""Chain-wide planning jobs: demand levels, seasonal factors and discount models derived from promotion history."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.actions import run_concurrently
from shelfcast.operators import campaigns, response, season_clusters, seasonality
from shelfcast.operators.assortment import item_master
from shelfcast.operators.level_season_fit import fit_levels_and_seasons
from shelfcast.operators.promo_calendar import upsert_promo_calendar
from shelfcast.operators.rows import in_stores, union_by_name
from shelfcast.operators.stores import (
    average_by_format,
    semi_join_stores,
    filter_planning_stores,
)
from shelfcast.plans.promotions import read_full_inbox
from shelfcast.settings import BACKTEST_START, DEFAULT_RUN_DATE
from shelfcast.sources.feeds import Feeds
from shelfcast.sources.workbooks import FORMATS_FOLDER, read_store_formats
from shelfcast.storage.scratch import checkpoint
from shelfcast.storage.workspace import Workspace

PROMO_TYPE_KEYS = ("promo_type",)


def read_planning_promos(feeds: Feeds, *episodes: DataFrame) -> DataFrame:
    """Read the planning stores' historical promotions, unioned with any newly measured episodes."""
    return semi_join_stores(
        union_by_name(feeds.table("past_promos"), *episodes),
        filter_planning_stores(feeds.table("stores")),
    )


@dataclass(frozen=True)
class PromoPlanningTables:
    """Builds the planning tables from promotions, items and stores."""

    promos: DataFrame
    items: DataFrame
    stores: DataFrame

    @classmethod
    def read(cls, feeds: Feeds, *episodes: DataFrame) -> PromoPlanningTables:
        stores = feeds.table("stores")
        return cls(
            read_planning_promos(feeds, *episodes),
            item_master(feeds.table("assortment"), stores),
            stores,
        )

    def with_saved_items(self, workspace: Workspace) -> PromoPlanningTables:
        """Save the item master and return a copy of this instance that reads it from the saved table."""
        return replace(self, items=workspace.table("item_master").save(self.items))

    def live(self) -> DataFrame:
        """Return the promotions of listed items, excluding campaigns with no sales."""
        return seasonality.aggregate_valid_promotions(self.promos, self.items)

    def cells(self) -> DataFrame:
        """Return mean daily sales per series, year and season, corrected for drift."""
        return seasonality.compute_drift_corrected_cells(self.live())

    def cells_by_type(self) -> DataFrame:
        """Return mean daily sales per series, promotion type and season, pooled across years."""
        return seasonality.aggregate_season_cells(self.live(), "promo_type")

    def factors(self, cells: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
        """Compute the 24 seasonal factors from the output of `cells` or `cells_by_type`."""
        return seasonality.seasonal_factors(
            cells,
            self.items,
            seasonality.compute_class_season_curve(self.stores),
            group_cols,
        )

    def plain_tables(self) -> dict[str, DataFrame]:
        """Return the planning tables across all promotion types, keyed by name. Materializes their shared cells."""
        cells = checkpoint(self.cells())
        levels = seasonality.compute_promo_levels(cells)
        return {
            "last_promo": campaigns.last_promo(self.promos),
            "promo_level": levels,
            "promo_level_by_format": average_by_format(
                levels, self.stores, "promo_level"
            ),
            "seasonal_factors": self.factors(cells),
        }

    def tables_by_type(self) -> dict[str, DataFrame]:
        """Return the planning tables per promotion type, keyed by name. Materializes their shared cells."""
        cells = checkpoint(self.cells_by_type())
        return {
            "last_promo_by_type": campaigns.last_promo(self.promos, by_type=True),
            "promo_level_by_type": seasonality.compute_promo_levels(
                cells, PROMO_TYPE_KEYS
            ),
            "seasonal_factors_by_type": self.factors(cells, PROMO_TYPE_KEYS),
        }


def save_tables(workspace: Workspace, tables: dict[str, DataFrame]) -> None:
    """Fully overwrite the given chain-wide tables, writing them concurrently."""
    run_concurrently(
        workspace.spark,
        *(partial(workspace.table(name).replace, df) for name, df in tables.items()),
    )


def seasonal_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each item's 24 half-month seasonal factors for promotional demand.

    Also saves the item master, the latest promotions and the promotional levels per store and per format.
    """
    workspace = Workspace(spark, out_dir)
    save_tables(
        workspace,
        PromoPlanningTables.read(Feeds(spark, data_dir))
        .with_saved_items(workspace)
        .plain_tables(),
    )
    return workspace.table("seasonal_factors").read()


def seasonal_factors_by_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute 24 half-month seasonal factors for each item and promotion type.

    Also saves the latest promotions and the promotional levels by type.
    """
    workspace = Workspace(spark, out_dir)
    save_tables(
        workspace, PromoPlanningTables.read(Feeds(spark, data_dir)).tables_by_type()
    )
    return workspace.table("seasonal_factors_by_type").read()


def last_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest promotion per series, excluding holiday seasons and atypical discounts."""
    return campaigns.last_promo(read_planning_promos(Feeds(spark, data_dir)))


def last_promo_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest regular promotion per series and promotion type."""
    return campaigns.last_promo(
        read_planning_promos(Feeds(spark, data_dir)), by_type=True
    )


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each campaign across the planning stores, and flag campaigns with no sales."""
    return campaigns.aggregate_campaigns(read_planning_promos(Feeds(spark, data_dir)))


def year_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year drift in each item's promotional demand."""
    return seasonality.compute_year_drift(
        PromoPlanningTables.read(Feeds(spark, data_dir)).live()
    )


def promo_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical daily promotional sales per series, normalized to the latest year."""
    return seasonality.compute_promo_levels(
        PromoPlanningTables.read(Feeds(spark, data_dir)).cells()
    )


def promo_level_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical daily sales per series and promotion type."""
    return seasonality.compute_promo_levels(
        PromoPlanningTables.read(Feeds(spark, data_dir)).cells_by_type(),
        PROMO_TYPE_KEYS,
    )


def promo_level_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the promotional levels by store format, as a fallback for stores that never promoted an item."""
    return average_by_format(
        promo_level(spark, data_dir),
        Feeds(spark, data_dir).table("stores"),
        "promo_level",
    )


def promo_level_by_base_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the levels of all promotion types by base store format, as mapped in the workbooks."""
    formats = read_store_formats(Feeds(spark, data_dir).landing(FORMATS_FOLDER))
    return seasonality.average_levels_by_base_format(
        promo_level_by_type(spark, data_dir), formats
    )


def class_season_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the supplied daily demand curve into half-month coefficients per item class."""
    return seasonality.compute_class_season_curve(
        Feeds(spark, data_dir).table("stores")
    )


def level_season_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal factors jointly with store levels to remove the bias from each store's promotion timing."""
    return fit_levels_and_seasons(read_planning_promos(Feeds(spark, data_dir)))


def item_season_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster items by seasonal profile, and save the assignments and each cluster's mean factors."""
    planning = PromoPlanningTables.read(Feeds(spark, data_dir))
    assignments, cluster_means = season_clusters.cluster_profiles(
        season_clusters.build_season_profiles(planning.factors(planning.cells()))
    )
    workspace = Workspace(spark, out_dir)
    save_tables(
        workspace,
        {"item_season_clusters": assignments, "season_cluster_profiles": cluster_means},
    )
    return workspace.table("item_season_clusters").read()


def seasonal_factor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each item's seasonal factors against its unadjusted levels on later, held-out promotions."""
    planning = PromoPlanningTables.read(Feeds(spark, data_dir))
    is_train = F.col("date_begin") < BACKTEST_START
    cells = checkpoint(
        replace(planning, promos=planning.promos.where(is_train)).cells()
    )
    holdout = planning.promos.where(~is_train)
    return seasonality.compute_planning_errors(
        holdout, seasonality.compute_promo_levels(cells), planning.factors(cells)
    )


def planned_promo_volume(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate sales per series over upcoming promotion days, including those still in the inbox."""
    feeds = Feeds(spark, data_dir)
    input_calendar = feeds.table("promo_calendar")
    batch, affected_stores = read_full_inbox(feeds)
    calendar = union_by_name(
        upsert_promo_calendar(input_calendar, batch, affected_stores),
        input_calendar.where(~in_stores(affected_stores)),
    )
    planning = PromoPlanningTables.read(feeds)
    cells = checkpoint(planning.cells())
    levels = seasonality.compute_promo_levels(cells)
    factors = planning.factors(cells)
    return seasonality.estimate_planned_promo_volume(
        calendar, levels, factors, planning.stores, run_date
    )


def response_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one (discount, demand) observation per chain-wide campaign."""
    return response.build_response_points(read_planning_promos(Feeds(spark, data_dir)))


def ridge_alpha_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out errors used to select each item's ridge penalty."""
    return response.compute_ridge_alpha_errors(response_points(spark, data_dir))


def discount_response(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each item's promotional demand as a function of discount, and save the coefficients."""
    models = response.discount_response(response_points(spark, data_dir))
    return Workspace(spark, out_dir).table("discount_response").save(models)


def discount_scenarios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the saved discount models at discounts of 5% to 60%, fitting them first if none are saved."""
    workspace = Workspace(spark, out_dir)
    model_table = workspace.table("discount_response")
    models = (
        model_table.read()
        if model_table.exists()
        else discount_response(spark, data_dir, workspace.path)
    )
    return response.discount_scenarios(models)


def discount_response_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each item's discount model against a mean baseline on later, held-out campaigns."""
    return response.backtest_response(checkpoint(response_points(spark, data_dir)))
