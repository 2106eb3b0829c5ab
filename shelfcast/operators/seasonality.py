"""Promotional demand levels per series and half-month seasonal factors per item.

All means here are unweighted (means of means), so that neither a large store nor a busy season dominates the
result. `aggregate_valid_promotions` repartitions by item, and all later steps group by keys that include the item,
so they need no further shuffle. At that point each item has at most one row per store, day and promotion type.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    SEASONS_PER_YEAR,
    all_seasons,
    day_of_year_to_date,
    half_month_season,
)
from shelfcast.operators.campaigns import CAMPAIGN_KEYS
from shelfcast.operators.joins import join_lookup, broadcast_join_on_store
from shelfcast.operators.rows import SERIES_KEYS, order_keys_item_first
from shelfcast.operators.stores import average_by_format
from shelfcast.operators.windows import series_window
from shelfcast.settings import SEASON_CURVE_STORE


def aggregate_valid_promotions(promos: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate promotions by series, start date and type, excluding zero-sales campaigns and delisted items."""
    return (
        promos.groupBy(*SERIES_KEYS, "date_begin", "promo_type")
        .agg(F.sum("qty_mean").alias("qty_sum"), F.count("*").alias("promos"))
        .repartition("item_id")
        .join(items.select("item_id"), "item_id", "left_semi")
        .withColumn(
            "campaign_qty", F.sum("qty_sum").over(Window.partitionBy(*CAMPAIGN_KEYS))
        )
        .where("campaign_qty != 0")
        .withColumns(
            {
                "begin_year": F.year("date_begin"),
                "season": half_month_season("date_begin"),
            }
        )
    )


def aggregate_season_cells(valid_promos: DataFrame, group_col: str) -> DataFrame:
    """Compute mean daily sales (`cell`) by series, season and `group_col` ('begin_year' or 'promo_type')."""
    return valid_promos.groupBy(*SERIES_KEYS, group_col, "season").agg(
        F.expr("sum(qty_sum) / sum(promos) AS cell")
    )


def compute_year_drift(valid_promos: DataFrame) -> DataFrame:
    """Compute `year_level` per item and year, and the `coef` that scales it to the item's latest year."""
    cells = _with_drift(aggregate_season_cells(valid_promos, "begin_year")).where(
        F.col("season") != SEASONS_PER_YEAR
    )
    return cells.select("item_id", "begin_year", "year_level", "coef").distinct()


def compute_drift_corrected_cells(valid_promos: DataFrame) -> DataFrame:
    """Return the yearly cells rescaled to the level of the item's latest year."""
    return _with_drift(aggregate_season_cells(valid_promos, "begin_year")).selectExpr(
        *SERIES_KEYS, "season", "cell * coef AS cell"
    )


def _with_drift(cells: DataFrame) -> DataFrame:
    """Add `year_level` and `coef` to yearly cells, using window functions to avoid recomputing the cells.

    To get a year's level, each cell is divided by its series mean, then averaged over stores and over seasons.
    The last season (the run-up to New Year) is excluded because it does not reflect the trend.
    """
    item_window = Window.partitionBy("item_id")
    year_window = Window.partitionBy("item_id", "begin_year")
    season_window = Window.partitionBy("item_id", "begin_year", "season")
    relative_sales = F.try_divide("cell", F.avg("cell").over(series_window()))
    latest_level = F.expr(
        "max_by(year_level, CASE WHEN year_level IS NOT NULL THEN begin_year END)"
    ).over(item_window)
    return (
        cells.withColumn(
            "relative", F.when(F.col("season") != SEASONS_PER_YEAR, relative_sales)
        )
        .withColumn(
            "weight",
            F.when(
                F.col("relative").isNotNull(),
                1 / F.count("relative").over(season_window),
            ),
        )
        .withColumn(
            "year_level",
            F.expr("sum(relative * weight)").over(year_window)
            / F.sum("weight").over(year_window),
        )
        .withColumn(
            "coef", F.coalesce(F.try_divide(latest_level, "year_level"), F.lit(1.0))
        )
    )


def compute_promo_levels(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute typical daily promotional sales as the mean of the cells, by series and any `group_cols`."""
    return cells.groupBy(*SERIES_KEYS, *group_cols).agg(
        F.count("*").alias("cells"), F.avg("cell").alias("promo_level")
    )


def average_levels_by_base_format(levels: DataFrame, formats: DataFrame) -> DataFrame:
    """Average promotional levels by base format and item. A store is counted once for each of its format names."""
    # Only names in the fixed code list have a base format, so the array collected per store is bounded.
    formats_by_store = formats.groupBy("store_id").agg(
        F.collect_list("base_format").alias("base_formats")
    )
    return (
        broadcast_join_on_store(levels, formats_by_store)
        .withColumn("base_format", F.explode("base_formats"))
        .groupBy("base_format", "item_id")
        .agg(
            F.count("*").alias("level_count"), F.avg("promo_level").alias("promo_level")
        )
    )


def compute_class_season_curve(
    stores: DataFrame, source_store_id: int = SEASON_CURVE_STORE
) -> DataFrame:
    """Convert one store's daily demand curve to coefficients by item class and season, with mean 1 per class."""
    totals = (
        stores.where(F.col("store_id") == source_store_id)
        .select(F.inline("season_curve"))
        .where("item_class IS NOT NULL AND dayofyear IS NOT NULL")
        .groupBy(
            "item_class",
            half_month_season(day_of_year_to_date(F.col("dayofyear"))).alias("season"),
        )
        .agg(F.expr("coalesce(sum(y), 0) AS total"))
    )
    coefficient = F.try_divide(
        "total", F.avg("total").over(Window.partitionBy("item_class"))
    )
    return totals.select("item_class", "season", coefficient.alias("class_coeff"))


def compute_seasonal_index(
    cells: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a `factor` for each season in which an item was promoted, normalized to mean 1 over those seasons."""
    relative_sales = F.try_divide(
        "cell",
        F.avg("cell").over(
            Window.partitionBy(*order_keys_item_first(SERIES_KEYS), *group_cols)
        ),
    )
    factor = F.try_divide(
        "mean", F.avg("mean").over(Window.partitionBy("item_id", *group_cols))
    )
    return (
        cells.withColumn("relative", relative_sales)
        .groupBy("item_id", *group_cols, "season")
        .agg(F.avg("relative").alias("mean"))
        .select("item_id", *group_cols, "season", factor.alias("factor"))
    )


def seasonal_factors(
    cells: DataFrame,
    items: DataFrame,
    class_curve: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return all 24 factors per item. Missing seasons fall back to the class coefficient, without renormalizing."""

    def collect_season_map(
        df: DataFrame, keys: Sequence[str], value_col: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(F.struct("season", value_col))).alias(
                value_col
            )
        )

    # The curve comes from a single row of the stores table, so it is small enough to broadcast.
    curves = F.broadcast(collect_season_map(class_curve, ["item_class"], "class_coeff"))
    return (
        collect_season_map(
            compute_seasonal_index(cells, group_cols),
            ["item_id", *group_cols],
            "factor",
        )
        .join(items.select("item_id", "item_class"), "item_id", "left")
        .join(curves, "item_class", "left")
        .withColumn("season", F.explode(all_seasons()))
        .selectExpr(
            "item_id",
            *group_cols,
            "season",
            "coalesce(try_element_at(factor, season), try_element_at(class_coeff, season)) AS factor",
        )
    )


def compute_planning_errors(
    promos: DataFrame, levels: DataFrame, factors: DataFrame
) -> DataFrame:
    """Compute the per-item MAE of the series levels against sales in `promos`, with and without seasonal factors."""
    promos_with_levels = join_lookup(
        promos.withColumn("season", half_month_season("date_begin")),
        levels,
        SERIES_KEYS,
    )
    return (
        join_lookup(promos_with_levels, factors, ["item_id", "season"], "left")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("test_promos"),
            F.expr(
                "avg(abs(qty_mean - promo_level * coalesce(factor, 1))) AS seasonal_mae"
            ),
            F.expr("avg(abs(qty_mean - promo_level)) AS level_mae"),
        )
    )


def estimate_planned_promo_volume(
    calendar: DataFrame,
    levels: DataFrame,
    factors: DataFrame,
    stores: DataFrame,
    run_date: date,
) -> DataFrame:
    """Estimate each series' sales over promotion days on or after `run_date` as level x seasonal factors.

    A store that never promoted the item falls back to its format's mean level. `level_source` records which was used.
    """
    upcoming_promos = (
        calendar.where((F.col("item_id") > 0) & (F.col("promo_date") >= run_date))
        .select(*SERIES_KEYS, "promo_date")
        .distinct()
        .withColumn("season", half_month_season("promo_date"))
        .join(factors, ["item_id", "season"], "left")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("promo_date").alias("first_day"),
            F.count("*").alias("promo_days"),
            F.expr("sum(coalesce(factor, 1)) AS weighted_days"),
        )
    )
    store_levels = levels.selectExpr(*SERIES_KEYS, "promo_level AS own_level")
    format_levels = average_by_format(levels, stores, "promo_level").withColumnRenamed(
        "promo_level", "format_level"
    )
    return (
        broadcast_join_on_store(
            upcoming_promos, stores.select("store_id", "store_format"), "left"
        )
        .join(store_levels, list(SERIES_KEYS), "left")
        .join(format_levels, ["store_format", "item_id"], "left")
        .selectExpr(
            *SERIES_KEYS,
            "first_day",
            "promo_days",
            "CASE WHEN own_level IS NOT NULL THEN 'store' WHEN format_level IS NOT NULL THEN 'format' ELSE 'none' END"
            " AS level_source",
            "coalesce(own_level, format_level) * weighted_days AS planned_qty",
        )
    )
