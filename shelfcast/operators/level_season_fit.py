"""Alternating fit of seasonal factors and store levels, modeled as cell = store level x seasonal factor.

A store that promotes only in strong seasons has an inflated simple mean, which flattens the naive factors.
Alternating between the two (iterative proportional fitting; Deming and Stephan, 1940) removes that bias.

An item has at most one cell per store and season, so its whole matrix fits in one row, indexed both by store and by
season. All iterations then run inside one expression instead of requiring two shuffles each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import all_seasons, half_month_season
from shelfcast.operators.rows import SERIES_KEYS

FIT_ITERATIONS = 10


def fit_levels_and_seasons(
    promos: DataFrame, num_iterations: int = FIT_ITERATIONS
) -> DataFrame:
    """Fit a `factor` per item and season with sales, normalized to mean 1 per item. `cells` is the store count."""
    initial_factors = F.transform(all_seasons(), lambda _: F.lit(1.0)).cast(
        "array<double>"
    )
    fitted = F.aggregate(
        F.array_repeat(F.lit(0), num_iterations),
        initial_factors,
        lambda factors, _: _estimate_season_factors(_estimate_store_levels(factors)),
    )
    # Scaling the factors only scales the levels inversely, so normalizing once at the end is enough.
    normalized = F.col("factors") / F.avg("factors").over(Window.partitionBy("item_id"))
    return (
        _collect_item_arrays(promos)
        .withColumn("factors", fitted)
        .select("item_id", F.inline(F.arrays_zip("seasons", "factors")))
        .where("size(seasons.members) > 0")
        .select(
            "item_id",
            "seasons.season",
            F.expr("bigint(size(seasons.members)) AS cells"),
            normalized.alias("factor"),
        )
    )


def _collect_item_arrays(promos: DataFrame) -> DataFrame:
    """Return one row per item with the arrays `stores` (totals and cells) and `seasons` (totals and store indices)."""
    store_struct = "struct(sum(cell) AS total, map_from_entries(collect_list(struct(season, cell))) AS cells) AS store"
    stores = F.col("stores")

    def build_season_struct(season: Column) -> Column:
        store_indices = F.filter(
            F.sequence(F.lit(0), F.size(stores) - 1),
            lambda i: stores[i].cells[season].isNotNull(),
        )
        total = _array_sum(store_indices, lambda i: stores[i].cells[season])
        return F.struct(
            season.alias("season"), store_indices.alias("members"), total.alias("total")
        )

    return (
        promos.groupBy(*SERIES_KEYS, half_month_season("date_begin").alias("season"))
        .agg(F.avg("qty_mean").alias("cell"))
        .where("cell > 0")
        .repartition("item_id")
        .groupBy(*SERIES_KEYS)
        .agg(F.expr(store_struct))
        .groupBy("item_id")
        .agg(F.collect_list("store").alias("stores"))
        .withColumn("seasons", F.transform(all_seasons(), build_season_struct))
    )


def _estimate_store_levels(factors: Column) -> Column:
    """Divide each store's total by the summed factors of the seasons in which it promoted."""
    return F.transform(
        "stores",
        lambda store: store.total
        / _array_sum(F.map_keys(store.cells), lambda season: factors[season - 1]),
    )


def _estimate_season_factors(levels: Column) -> Column:
    """Divide each season's total by the summed levels of the stores that promoted in it."""

    def compute_factors(store_levels: Column) -> Column:
        return F.transform(
            "seasons",
            lambda season: F.try_divide(
                season.total, _array_sum(season.members, lambda i: store_levels[i])
            ),
        )

    # Wrap the levels in a one-element array so they are evaluated once, not once per season.
    return F.transform(F.array(levels), compute_factors)[0]


def _array_sum(values: Column, term_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + term_fn(x))
