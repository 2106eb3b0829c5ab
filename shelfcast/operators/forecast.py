"""Forecast daily demand with a linear model of ln(1 + units) on recent levels, promotions and calendar features.

The forecast *origin* is the last date whose sales a forecast may use. Training uses rolling origins every two weeks
over the full history. A single ridge regression is fitted across all stores, and its weights are then rescaled
per store to reduce that store's errors. Each model is stored as a table row.

`history` has any number of rows per series and `sale_date`, with `qty` and a `usable` flag that is false when
the day's sales do not reflect demand. Missing days after a series' first row are treated as zero sales.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.rows import SERIES_KEYS, union_by_name
from shelfcast.operators.sales import SALE_DAY_KEYS
from shelfcast.operators.stores import with_holidays
from shelfcast.operators.windows import series_window
from shelfcast.storage.scratch import materialize_lookup

HORIZON_DAYS = 14
# A series is forecast if it has a row in the ACTIVE_DAYS up to the origin; its levels use LEVEL_LOOKBACK_DAYS.
ACTIVE_DAYS = 28
LEVEL_LOOKBACK_DAYS = 112

# Regularization strengths in units of squared error: these shrink the weights toward 0 and store scales toward 1.
RIDGE_PENALTY = 2.5
CHAIN_PRIOR = 200.0

# Each day's residual from the series' `base` level is a weighted sum of these. Multiplying demand by a factor shifts
# ln(1 + units) by `response` times the factor's logarithm, which is why effects are scaled by `response`.
FEATURES = {
    "base": "base",
    "week_trend": "week_level - base",
    "month_trend": "month_level - base",
    "promo": "IF(discount IS NULL, 0, response)",
    "own_promo_lift": "IF(discount IS NULL, 0, promo_lift)",
    "discount": "coalesce(discount, 0) * response",
    "holiday": "IF(holiday, response, 0)",
    "eve": "IF(before_holiday, response, 0)",
    **{
        f"weekday_{day}": f"IF(weekday(forecast_date) = {day}, response, 0)"
        for day in range(7)
    },
}


def build_forecast_inputs(
    history: DataFrame,
    promos: DataFrame,
    store_end_dates: DataFrame,
    origin: date,
    for_training: bool,
) -> DataFrame:
    """Build each active series' levels and horizon days at `origin`, and at the training origins if `for_training`.

    `store_end_dates` holds each store's `last_day` of known sales, at most `origin`. Levels and targets end there,
    and later sales are excluded. The result is materialized eagerly, since training and scoring both read it.
    """
    aggregates = _aggregate_by_origin(
        _explode_days_by_origin(history, promos, store_end_dates, origin, for_training)
    )
    # Shrink each level toward a broader one using a few pseudo-observations, to stabilize it when data is sparse.
    return materialize_lookup(
        aggregates.where("is_active")
        .withColumn(
            "overall",
            F.expr("(long_sum + promo_sum) / greatest(long_days + promo_days, 1)"),
        )
        .withColumn("long_level", F.expr("(long_sum + overall) / (long_days + 1)"))
        .selectExpr(
            *SERIES_KEYS,
            "origin",
            "ahead",
            "(week_sum + 3 * long_level) / (week_days + 3) AS week_level",
            "(month_sum + 3 * long_level) / (month_days + 3) AS month_level",
            "(promo_sum - promo_days * long_level) / (promo_days + 3) AS promo_lift",
            "long_level",
        )
        .withColumn("base", F.expr("(month_level + long_level) / 2"))
        .withColumn("response", F.expr("1 - exp(-base)"))
    )


def train_models(
    forecast_inputs: DataFrame, stores: DataFrame, origin: date
) -> DataFrame:
    """Train one model per row of `stores` on the forecast inputs before `origin`.

    With little or no training data, a model falls back to the base level.
    """
    features = _build_horizon_features(
        forecast_inputs.where(F.col("origin") < origin), stores
    )
    examples = features.where("target IS NOT NULL")
    weights = dict.fromkeys(("intercept", *FEATURES), 0.0) | _fit_residual_model(
        examples
    )
    weights["base"] += 1

    fitted_sql = " + ".join(
        [
            f"{weights['intercept']}D",
            *(f"{weights[name]}D * {name}" for name in FEATURES),
        ]
    )
    store_scales = (
        examples.withColumn("fitted", F.expr(f"greatest({fitted_sql}, 0)"))
        .groupBy("store_id")
        .agg(
            F.expr(
                f"(sum(fitted * target) + {CHAIN_PRIOR}) / (sum(fitted * fitted) + {CHAIN_PRIOR}) AS scale"
            )
        )
    )
    scaled_weights_sql = ", ".join(
        f"{weight}D * coalesce(scale, 1) AS {name}" for name, weight in weights.items()
    )
    return broadcast_join_on_store(stores, store_scales, "left").select(
        "store_id",
        F.lit(origin).alias("trained_until"),
        F.expr(f"struct({scaled_weights_sql}) AS weights"),
    )


def predict_demand(
    models: DataFrame, forecast_inputs: DataFrame, stores: DataFrame, origin: date
) -> DataFrame:
    """Predict units for each active series and each day of the forecast horizon after `origin`."""
    log_prediction_sql = " + ".join(
        ["weights.intercept", *(f"weights.{name} * {name}" for name in FEATURES)]
    )
    scoring_rows = broadcast_join_on_store(
        _build_horizon_features(
            forecast_inputs.where(F.col("origin") == origin), stores
        ),
        models,
    )
    # The upper bound only prevents the exponential from overflowing.
    return scoring_rows.selectExpr(
        *SERIES_KEYS,
        "forecast_date",
        f"expm1(least(greatest({log_prediction_sql}, 0), 700)) AS prediction",
    )


def _fit_residual_model(examples: DataFrame) -> dict[str, float]:
    """Fit a ridge regression to the residuals from the base level and return its intercept and weights.

    A constant feature, such as the holiday flag in a period without holidays, gets zero weight.
    """
    gram, has_variance = _compute_gram_matrix(examples)
    varying_indices = 2 + np.flatnonzero(has_variance[2:])
    if not has_variance[1] or not len(varying_indices):
        return {}
    means = gram[0] / gram[0, 0]
    centered_gram = gram - np.outer(gram[0], means)
    regularized_gram = centered_gram[
        np.ix_(varying_indices, varying_indices)
    ] + RIDGE_PENALTY * np.eye(len(varying_indices))
    weights = np.zeros(len(means))
    weights[varying_indices] = np.linalg.solve(
        regularized_gram, centered_gram[varying_indices, 1]
    )
    return {
        "intercept": float(means[1] - means @ weights),
        **dict(zip(FEATURES, weights[2:].tolist())),
    }


def _compute_gram_matrix(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix of the constant 1, the residual and `FEATURES`, and a mask of the non-constant terms.

    These are sufficient statistics for the regression. On a given weekday, that weekday's feature equals `response`
    and the other six are 0, so grouping by weekday more than halves the number of aggregate expressions.
    """
    terms = [
        "1D",
        "(target - base)",
        *(name for name in FEATURES if not name.startswith("weekday_")),
        "response",
    ]
    row_indices, col_indices = np.triu_indices(len(terms))
    stat_exprs = {
        "sums": (
            f"sum({terms[i]} * {terms[j]})" for i, j in zip(row_indices, col_indices)
        ),
        "lows": (f"min({term})" for term in terms),
        "highs": (f"max({term})" for term in terms),
    }
    agg_exprs = (
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in stat_exprs.items()
    )
    names = [*terms[:2], *FEATURES]
    gram = np.zeros((len(names), len(names)))
    bounds = []
    for stats in sorted(
        examples.groupBy(F.weekday("forecast_date").alias("weekday"))
        .agg(*agg_exprs)
        .collect()
    ):
        term_indices = np.array(
            [names.index(name) for name in (*terms[:-1], f"weekday_{stats.weekday}")]
        )
        weekday_gram = np.zeros_like(gram)
        weekday_bounds = np.zeros((2, len(names)))
        weekday_gram[term_indices[row_indices], term_indices[col_indices]] = (
            weekday_gram[term_indices[col_indices], term_indices[row_indices]]
        ) = stats.sums
        weekday_bounds[:, term_indices] = stats.lows, stats.highs
        gram += weekday_gram
        bounds.extend(weekday_bounds)
    return gram, np.ptp(bounds or np.zeros((1, len(names))), axis=0) != 0


def _explode_days_by_origin(
    history: DataFrame,
    promos: DataFrame,
    store_end_dates: DataFrame,
    origin: date,
    for_training: bool,
) -> DataFrame:
    """Explode each sale or promotion day into one row per origin that uses it, with its `age` at that origin.

    Training origins step back from the store's last day. Days between that and `origin` are unobserved and excluded.
    """
    discounts = promos.selectExpr(
        *SERIES_KEYS,
        "promo_date AS sale_date",
        "least(coalesce(discount, 0), 1) AS discount",
    )
    is_future_promo = F.col("usable").isNull() & F.datediff(
        "sale_date", F.lit(origin)
    ).between(1, HORIZON_DAYS)
    series_start_date = F.expr("min(CASE WHEN has_row THEN sale_date END)").over(
        series_window()
    )
    age_at_latest_origin = F.datediff(
        F.when(F.col("sale_date") > origin, origin).otherwise(F.col("last_day")),
        "sale_date",
    )
    min_origin_index = F.greatest(
        F.ceil((age_at_latest_origin - LEVEL_LOOKBACK_DAYS + 1) / HORIZON_DAYS),
        F.lit(0),
    )
    max_origin_index = (
        F.floor(age_at_latest_origin / HORIZON_DAYS) + 1 if for_training else F.lit(0)
    )
    offset_days = (F.col("fortnights_back") * HORIZON_DAYS).cast("int")
    return (
        broadcast_join_on_store(
            union_by_name(history.select(*SALE_DAY_KEYS, "qty", "usable"), discounts),
            store_end_dates,
        )
        .where((F.col("sale_date") <= F.col("last_day")) | is_future_promo)
        .groupBy(*SALE_DAY_KEYS, "last_day")
        .agg(
            F.expr(
                "IF(bool_or(NOT usable), NULL, ln(1 + greatest(sum(qty), 0))) AS level"
            ),
            F.expr("count(usable) > 0 AS has_row"),
            F.max("discount").alias("discount"),
        )
        .withColumn("first_row", series_start_date)
        .where(
            (F.col("sale_date") >= F.col("first_row"))
            & (min_origin_index <= max_origin_index)
        )
        .withColumn(
            "fortnights_back", F.explode(F.sequence(min_origin_index, max_origin_index))
        )
        .withColumns(
            {
                "origin": F.when(offset_days == 0, origin).otherwise(
                    F.date_sub("last_day", offset_days)
                ),
                "age": age_at_latest_origin - offset_days,
                "first_age": F.datediff("last_day", "first_row") - offset_days,
            }
        )
    )


def _aggregate_by_origin(days: DataFrame) -> DataFrame:
    """Aggregate regular and promotional level sums, day counts and horizon days (`ahead`) per series and origin."""

    def build_regular_aggs(prefix: str, window_days: int) -> list[str]:
        in_window = f"age BETWEEN 0 AND {window_days - 1}"
        excluded_day_count = (
            f"count_if({in_window} AND (level IS NULL OR discount IS NOT NULL))"
        )
        return [
            f"coalesce(sum(level) FILTER (WHERE {in_window} AND discount IS NULL), 0) AS {prefix}_sum",
            f"least(max(first_age) + 1, {window_days}) - {excluded_day_count} AS {prefix}_days",
        ]

    def build_horizon_struct(step: int) -> str:
        # Levels are never negative, so the sentinel -1 distinguishes "not usable" from "no row" after `max`.
        day_filter = f"FILTER (WHERE age = {-step})"
        target = f"nullif(coalesce(max(coalesce(level, -1)) {day_filter}, 0), -1)"
        return f"struct({step} AS step, max(discount) {day_filter} AS discount, {target} AS target)"

    agg_exprs = [
        *build_regular_aggs("week", 7),
        *build_regular_aggs("month", 28),
        *build_regular_aggs("long", LEVEL_LOOKBACK_DAYS),
        "coalesce(sum(level) FILTER (WHERE age >= 0 AND discount IS NOT NULL), 0) AS promo_sum",
        "count(level) FILTER (WHERE age >= 0 AND discount IS NOT NULL) AS promo_days",
        f"bool_or(has_row AND age BETWEEN 0 AND {ACTIVE_DAYS - 1}) AS is_active",
        f"array({', '.join(map(build_horizon_struct, range(1, HORIZON_DAYS + 1)))}) AS ahead",
    ]
    return days.groupBy(*SERIES_KEYS, "origin").agg(*map(F.expr, agg_exprs))


def _build_horizon_features(forecast_inputs: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per series, origin and horizon day, with its `FEATURES` and, if known and usable, its `target`."""
    days = forecast_inputs.select("*", F.inline("ahead")).withColumn(
        "forecast_date", F.date_add("origin", "step")
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    days = with_holidays(days, stores, "forecast_date")
    return days.selectExpr(
        *SERIES_KEYS, "forecast_date", "target", "response", *feature_exprs
    )
