"""Tests for run-length encoded clean sales, including data that is heavily skewed by day."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import clean_sales
from shelfcast.operators.assortment import select_assortment_snapshot
from shelfcast.operators.clean_sales import (
    build_clean_spans,
    drop_price_code_days,
    explode_sales_runs,
)
from shelfcast.operators.rows import SERIES_KEYS
from shelfcast.plans.forecasting import daily_forecast_run, read_labeled_examples
from shelfcast.sources.feeds import Feeds
from tests.comparison import assert_same_rows, get_expected_rows
from tests.tables import day


@pytest.fixture
def crowded_chain(chain, monkeypatch) -> str:
    """Build skewed sales (zero to hundreds of rows a day) with price codes expiring before, during and after those days."""
    monkeypatch.setattr(clean_sales, "_SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(clean_sales, "_LANE_ROWS", 50)
    rng = random.Random(2)
    sales = []
    prices = []
    listings = []
    for series_key in (
        {"store_id": store, "item_id": item}
        for store in (1, 561, 571)
        for item in range(1, 13)
    ):
        dates = [day("2022-07-01") + timedelta(days=offset) for offset in range(40)]
        listings.append(series_key | {"edition": "current"})
        if series_key["item_id"] % 2:
            listings.append(series_key | {"edition": "known", "first_seen": dates[9]})
        for date in dates:
            channels = ["till"] * rng.choice([0, 0, 0, 0, 1, 1, 2, 7, 8, 9, 200]) + [
                "markdown",
                "online",
            ] * 2
            for channel in channels[: -rng.randint(1, 4)]:
                sales.append(
                    series_key
                    | {"sale_date": date, "channel": channel, "qty": rng.randrange(9)}
                )
            if rng.random() < 0.25:
                prices.append(
                    series_key
                    | {
                        "price_date": date,
                        "price": 5,
                        "price_code": rng.choice([None, 1, 3, 3]),
                    }
                )
    rng.shuffle(sales)
    splits = [
        {"feature": f"mean_{window}", "border": 1.3**exponent}
        for window in (7, 28, 112)
        for exponent in range(25)
    ]
    models = [
        {
            "store_id": 1,
            "bias": 0,
            "trees": [{"splits": [split], "leaves": [0, 1]} for split in splits],
        }
    ]
    stores = [{"store_id": 1, "forecast_on": True}]
    return chain(
        daily_sales=sales,
        price_history=prices,
        assortment=listings,
        stores=stores,
        forecast_models=models,
    )


def test_salting_preserves_rows_and_spans_preserve_aggregates(spark, crowded_chain):
    feeds = Feeds(spark, crowded_chain)
    runs = read_labeled_examples(
        feeds, select_assortment_snapshot(feeds.table("assortment"), "known"), None
    )
    assert runs.where("lane != 0").count() > runs.count() / 2
    daily_sales = drop_price_code_days(explode_sales_runs(runs))
    assert_same_rows(daily_sales, get_expected_rows(crowded_chain, "clean_daily_sales"))

    daily_to_span_exprs = {
        "sum(qty) AS qty": "sum(qty) AS qty",
        "count(*) AS n_rows": "sum(datediff(until, sale_date) + 1) AS n_rows",
        "count(DISTINCT sale_date) AS n_days": "sum(IF(closes_day, datediff(until, sale_date) + 1, 0)) AS n_days",
        "max(sale_date) AS last_day": "max(until) AS last_day",
    }
    span_aggregates = (
        build_clean_spans(runs)
        .groupBy(*SERIES_KEYS)
        .agg(*map(F.expr, daily_to_span_exprs.values()))
    )
    assert_same_rows(
        span_aggregates,
        daily_sales.groupBy(*SERIES_KEYS).agg(*map(F.expr, daily_to_span_exprs)),
    )


def test_forecast_from_span_means_matches_forecast_from_daily_means(
    spark, crowded_chain
):
    assert_same_rows(
        daily_forecast_run(spark, crowded_chain),
        get_expected_rows(crowded_chain, "daily_forecast_run"),
    )
