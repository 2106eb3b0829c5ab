"""Per-item models of daily promotional demand as a function of discount: y = a + b * x1 + c * x2.

MLlib fits one model per job, but each item needs its own. With two features, ridge regression (Hoerl and
Kennard, 1970) and its leave-one-out error (Allen, 1974) both have closed forms, so all items and penalties are
fitted with aggregations over a single shuffle. An item has at most one data point per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import snap_to_zero
from shelfcast.operators.campaigns import (
    CAMPAIGN_KEYS,
    aggregate_campaigns,
    filter_by_discount_range,
    exclude_seasons,
)
from shelfcast.operators.rows import dedupe_ordered
from shelfcast.settings import BACKTEST_START

MIN_CAMPAIGN_STORES = 11
# Candidate ridge penalties (alpha), in tenths.
ALPHA_TENTHS = tuple(range(1, 10))
SCENARIO_PERCENTS = tuple(range(5, 61, 5))


def build_response_points(
    promos: DataFrame, min_stores: int = MIN_CAMPAIGN_STORES
) -> DataFrame:
    """Build one data point per non-seasonal, chain-wide campaign with positive sales.

    `y` is daily sales per store, `x1` is the discount rounded to a whole percent and `x2` is the exact discount squared.
    """
    campaigns = aggregate_campaigns(exclude_seasons(promos)).where(
        f"store_count >= {min_stores} AND qty_sum > 0"
    )
    return filter_by_discount_range(campaigns).selectExpr(
        *CAMPAIGN_KEYS,
        "store_count",
        "qty_sum / store_count AS y",
        "rint(discount * 100) / 100 AS x1",
        "discount * discount AS x2",
    )


def fit_ridge_models(
    points: DataFrame, alpha_tenths: Sequence[int] = ALPHA_TENTHS
) -> DataFrame:
    """Fit a model per alpha for each item with at least two points, reporting R-squared and leave-one-out error.

    `u`, `v` and `t` are the mean-centred `x1`, `x2` and `y`, so the intercept is not penalised. A point's
    leave-one-out error is its residual divided by one minus its leverage.
    """
    item_window = Window.partitionBy("item_id")
    centred = (
        points.withColumns(
            {"points": F.count("*").over(item_window)}
            | {
                f"mean_{name}": F.avg(name).over(item_window)
                for name in ("x1", "x2", "y")
            }
        )
        .where("points >= 2")
        .selectExpr("*", "x1 - mean_x1 AS u", "x2 - mean_x2 AS v", "y - mean_y AS t")
        .withColumns(
            {
                p + q: F.expr(f"sum({p} * {q})").over(item_window)
                for p, q in ("uu", "uv", "vv", "ut", "vt")
            }
        )
    )
    fitted = (
        centred.withColumn("alpha_tenths", F.explode(F.lit(list(alpha_tenths))))
        .withColumns(
            {name: F.expr(f"{name} + alpha_tenths / 10") for name in ("uu", "vv")}
        )
        .selectExpr("*", "uu * vv - uv * uv AS det")
        .selectExpr(
            "*",
            "(vv * ut - uv * vt) / det AS b",
            "(uu * vt - uv * ut) / det AS c",
            "1 / points + (vv * u * u - 2 * uv * u * v + uu * v * v) / det AS leverage",
        )
        .selectExpr("*", "t - b * u - c * v AS residual")
    )
    is_constant_target = "max(y) - min(y) <= 1e-13 * max(abs(y))"
    return fitted.groupBy("item_id", "alpha_tenths", "points").agg(
        F.expr("avg(pow(residual / (1 - leverage), 2)) AS loo_mse"),
        F.expr("first(mean_y - b * mean_x1 - c * mean_x2) AS a"),
        F.expr("first(b) AS b"),
        F.expr("first(c) AS c"),
        F.expr(
            f"IF({is_constant_target}, 1, 1 - try_divide(sum(residual * residual), sum(t * t))) AS score"
        ),
    )


def compute_ridge_alpha_errors(points: DataFrame) -> DataFrame:
    """Compute the leave-one-out error for each item and candidate alpha."""
    errors = fit_ridge_models(points).select(
        "item_id", "alpha_tenths", "points", "loo_mse"
    )
    return errors.withColumn("loo_mse", snap_to_zero(F.col("loo_mse")))


def select_ridge_alpha(models: DataFrame) -> DataFrame:
    """Select each item's lowest-error model, breaking ties within floating-point tolerance by the smallest alpha."""
    min_error = F.min("loo_mse").over(Window.partitionBy("item_id"))
    best_models = models.withColumn("least", min_error).where(
        "loo_mse <= least * (1 + 1e-9) + 1e-12"
    )
    return dedupe_ordered(best_models, ["item_id"], "alpha_tenths").selectExpr(
        "item_id", "points", "alpha_tenths / 10 AS alpha", "a", "b", "c", "score"
    )


def clip_coefficients(models: DataFrame) -> DataFrame:
    """Clip negative slopes to 0 so a larger discount never predicts lower demand. Other coefficients are not refitted."""
    return models.withColumns(
        {name: F.greatest(name, F.lit(0.0)) for name in ("b", "c")}
    )


def discount_response(points: DataFrame) -> DataFrame:
    """Fit one discount response model per item."""
    models = clip_coefficients(select_ridge_alpha(fit_ridge_models(points)))
    return models.withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("a", "b", "c", "score")}
    )


def discount_scenarios(
    models: DataFrame, discount_percents: Sequence[int] = SCENARIO_PERCENTS
) -> DataFrame:
    """Predict daily units per store at each discount, and revenue as a multiple of the regular price."""
    return (
        models.withColumn("discount_pct", F.explode(F.lit(list(discount_percents))))
        .withColumn("d", F.col("discount_pct") / 100)
        .withColumn("expected_qty", F.expr("a + b * d + c * d * d"))
        .selectExpr(
            "item_id",
            "discount_pct",
            "expected_qty",
            "expected_qty * (1 - d) AS revenue_index",
        )
    )


def backtest_response(
    points: DataFrame, test_start: date = BACKTEST_START
) -> DataFrame:
    """Train on campaigns starting before `test_start` and compare MAE on the rest with a training-mean baseline."""
    is_training = F.col("date_begin") < test_start
    models = discount_response(points.where(is_training)).withColumnRenamed(
        "points", "train_points"
    )
    train_mean = F.avg(F.when(is_training, F.col("y"))).over(
        Window.partitionBy("item_id")
    )
    return (
        points.withColumn("earlier_mean", train_mean)
        .where(~is_training)
        .join(models, "item_id")
        .groupBy("item_id", "train_points", "alpha")
        .agg(
            F.count("*").alias("test_points"),
            snap_to_zero(F.expr("avg(abs(y - (a + b * x1 + c * x2)))")).alias(
                "model_mae"
            ),
            snap_to_zero(F.expr("avg(abs(y - earlier_mean))")).alias("naive_mae"),
        )
        .select(
            "item_id", "train_points", "test_points", "alpha", "model_mae", "naive_mae"
        )
    )
