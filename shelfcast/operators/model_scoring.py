"""Forecasting with the stores' stored models, for the coming fortnight or for every past one.

Recent means end on the store's last day with clean sales, so the days that a store has not reported yet never count
as days without. A past fortnight is forecast from the sales and stock before its first day, its `start`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_seq_sort_key
from shelfcast.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from shelfcast.operators.forecast import HORIZON_DAYS
from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.rows import SERIES_KEYS, union_by_name
from shelfcast.operators.stock import latest_stock
from shelfcast.operators.stores import semi_join_stores, with_holidays
from shelfcast.operators.tree_models import TreeModel, predict_units
from shelfcast.operators.windows import series_window, cumulative_frame
from shelfcast.sizing import estimate_num_tasks

MEAN_WINDOW_DAYS = (7, 28, 112)
_DAILY_QTY_COLUMNS = [f"qty_{day}" for day in range(HORIZON_DAYS)]
_FORTNIGHT_KEYS = [*SERIES_KEYS, "start"]


def forecast_fortnight(
    models: Mapping[int, TreeModel],
    items: DataFrame,
    spans: DataFrame,
    store_ends: DataFrame,
    promos: DataFrame,
    stock: DataFrame,
    stores: DataFrame,
    start: date,
) -> DataFrame:
    """A prediction for each series in `items` and each day from `start`, given the spans of its clean sales.

    `store_ends` has each store's `last_day`. A store without one has sold nothing, and is left out.
    """
    means = (
        broadcast_join_on_store(spans, store_ends)
        .groupBy(*SERIES_KEYS)
        .agg(*map(_trailing_mean_from_spans, MEAN_WINDOW_DAYS))
    )
    counts = latest_stock(stock.where(F.col("stock_date") < start)).select(
        *SERIES_KEYS, "stock_qty"
    )
    series = semi_join_stores(items, store_ends).select(*SERIES_KEYS)
    series = series.join(means, list(SERIES_KEYS), "left").join(
        counts, list(SERIES_KEYS), "left"
    )
    end = start + timedelta(days=HORIZON_DAYS - 1)
    ahead = series.withColumn(
        "forecast_date", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    described = _with_day_features(
        ahead, promos.where(F.col("promo_date").between(start, end)), stores
    )
    return described.select(
        *SERIES_KEYS, "forecast_date", predict_units(models).alias("prediction")
    )


def aggregate_past_fortnights(spans: DataFrame, run_date: date) -> DataFrame:
    """A row for each series and fortnight before the run date in which it has clean sales, given their spans.

    It has the `start`, the `last_sale` and each day's total, null for a day without clean rows. Spans are only cut
    where a fortnight ends, so an empty day never has a row of its own.
    """
    last = F.least("until", F.lit(run_date - timedelta(days=1)))
    starts = F.sequence(
        _fortnight_start("sale_date", run_date),
        last,
        F.expr(f"INTERVAL {HORIZON_DAYS} DAYS"),
    )
    totals = (
        F.expr(
            f"sum(CASE WHEN opens = {day} THEN qty WHEN opens < {day} AND closes >= {day} THEN 0 END) AS {name}"
        )
        for day, name in enumerate(_DAILY_QTY_COLUMNS)
    )
    return (
        spans.where(F.col("sale_date") < run_date)
        .withColumn("start", F.explode(starts))
        .withColumns(
            {
                "opens": F.datediff("sale_date", "start"),
                "closes": F.datediff("until", "start"),
            }
        )
        .groupBy(*_FORTNIGHT_KEYS)
        .agg(
            F.max(F.least("until", F.date_add("start", HORIZON_DAYS - 1))).alias(
                "last_sale"
            ),
            *totals,
        )
    )


def build_labeled_examples(
    fortnights: DataFrame,
    promos: DataFrame,
    stock: DataFrame,
    stores: DataFrame,
    run_date: date,
) -> DataFrame:
    """The days of `past_fortnights`, each with its `qty` and the features known at its `start`.

    A day counts if its series had sales rows before the day's fortnight began. All features are joined to whole
    fortnights, whose days are spelled out after the last shuffle.
    """
    counts = stock.groupBy(
        *SERIES_KEYS,
        F.date_add(_fortnight_start("stock_date", run_date), HORIZON_DAYS).alias(
            "start"
        ),
    )
    counted = F.struct(
        F.max_by("stock_qty", date_seq_sort_key("stock_date")).alias("stock_qty")
    ).alias("counted")
    offer = F.struct(
        "promo_date", F.struct(*promos.drop(*SERIES_KEYS, "promo_date").columns)
    )
    offers = F.map_from_entries(F.collect_list(offer)).alias("offers")
    promoted = promos.groupBy(
        *SERIES_KEYS, _fortnight_start("promo_date", run_date).alias("start")
    ).agg(offers)

    # One sort by series hands each fortnight the latest count before it.
    running = cumulative_frame(series_window("start", F.asc_nulls_first("last_sale")))
    carried = {
        "counted": F.last("counted", ignorenulls=True).over(running),
        "sold": F.min("last_sale").over(running),
    }
    tested = (
        union_by_name(fortnights, counts.agg(counted))
        .withColumns(carried)
        .where("last_sale IS NOT NULL AND sold < start")
        .join(_compute_trailing_means(fortnights), _FORTNIGHT_KEYS, "left")
        .join(promoted, _FORTNIGHT_KEYS, "left")
        .select("*", F.posexplode(F.array(*_DAILY_QTY_COLUMNS)).alias("day", "qty"))
        .where("qty IS NOT NULL")
        .withColumn("forecast_date", F.date_add("start", "day"))
        .withColumn("offer", F.try_element_at("offers", "forecast_date"))
        .select(
            *_FORTNIGHT_KEYS,
            "forecast_date",
            "qty",
            "counted.*",
            *(f"mean_{days}" for days in MEAN_WINDOW_DAYS),
            "offer.*",
        )
    )
    return _with_calendar_features(tested, stores)


def backtest(models: Mapping[int, TreeModel], examples: DataFrame) -> DataFrame:
    """Each store's mean absolute error over the examples, beside that of the 28-day mean."""
    return (
        examples.withColumn("prediction", predict_units(models))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("test_days"),
            snap_to_zero(F.expr("avg(abs(prediction - qty))")).alias("model_mae"),
            snap_to_zero(F.expr("avg(abs(coalesce(mean_28, 0) - qty))")).alias(
                "naive_mae"
            ),
        )
        .withColumn(
            "accepted", F.col("naive_mae") - F.col("model_mae") > ZERO_TOLERANCE
        )
    )


def _fortnight_start(day: str, run_date: date) -> Column:
    return F.date_sub(
        day, F.pmod(F.datediff(day, F.lit(run_date)), F.lit(HORIZON_DAYS))
    )


def _compute_trailing_means(fortnights: DataFrame) -> DataFrame:
    """Each series' means as known at each `start`, over the clean days that there are; null without any."""
    ends = fortnights.groupBy("store_id", "start").agg(
        F.max("last_sale").alias("last_sale")
    )
    ends = ends.withColumn(
        "last_day",
        F.lag("last_sale").over(Window.partitionBy("store_id").orderBy("start")),
    )
    skipped = f"(datediff(start, last_day) - 1) DIV {HORIZON_DAYS}"
    reach = math.ceil(max(MEAN_WINDOW_DAYS) / HORIZON_DAYS) + 1
    back = f"explode(sequence({skipped} + 1, {skipped} + {reach})) AS back"
    # Stores and calendar days bound this: a fortnight lies in the recent past of about nine others.
    recent = ends.selectExpr("*", back).selectExpr(
        "store_id",
        "start AS origin",
        "last_day",
        f"date_sub(start, int(back * {HORIZON_DAYS})) AS start",
    )

    def mean(length: int) -> Column:
        days = [
            (name, f"age < {length + day} AND {name} IS NOT NULL")
            for day, name in enumerate(_DAILY_QTY_COLUMNS)
        ]
        total = " + ".join(f"IF({counts}, {name}, 0)" for name, counts in days)
        number = " + ".join(f"int({counts})" for _, counts in days)
        return F.expr(f"try_divide(sum({total}), sum({number})) AS mean_{length}")

    # Placed by series first, a fortnight is shuffled once and not once for each start that looks back on it.
    placed = fortnights.repartition(
        estimate_num_tasks(fortnights.sparkSession, reach * fortnights.count()),
        *SERIES_KEYS,
    )
    aged = placed.join(F.broadcast(recent), ["store_id", "start"])
    aged = aged.withColumn("age", F.datediff("last_day", "start"))
    return aged.groupBy(*SERIES_KEYS, F.col("origin").alias("start")).agg(
        *map(mean, MEAN_WINDOW_DAYS)
    )


def _trailing_mean_from_spans(length: int) -> Column:
    """The same mean over the `length` days up to `last_day`, with the days counted and not spelled out."""
    since = f"date_sub(last_day, {length - 1})"
    days = f"IF(closes_day AND until >= {since}, datediff(until, greatest(sale_date, {since})) + 1, 0)"
    return F.expr(
        f"try_divide(sum(IF(sale_date >= {since}, qty, 0)), sum({days})) AS mean_{length}"
    )


def _with_day_features(
    days: DataFrame, promos: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add the features of the `forecast_date`. Off promotion, those of the promotion are missing."""
    promoted = days.join(
        promos.withColumnRenamed("promo_date", "forecast_date"),
        [*SERIES_KEYS, "forecast_date"],
        "left",
    )
    return _with_calendar_features(promoted, stores)


def _with_calendar_features(days: DataFrame, stores: DataFrame) -> DataFrame:
    return with_holidays(days, stores, "forecast_date").withColumn(
        "weekday", F.weekday("forecast_date")
    )
