"""Tests for scoring with stored per-store tree models, and for publishing and monitoring the forecasts."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pytest

from shelfcast.operators.tree_models import TreeModel
from shelfcast.plans.forecasting import (
    daily_forecast_run,
    forecast_run_report,
    stored_model_backtest,
)
from shelfcast.plans.ingest import positive_forecasts
from shelfcast.plans.reports import forecast_accuracy, forecast_freshness
from tests.comparison import get_expected_rows, values
from tests.tables import counts, day, document, read_table, make_sales_rows


def make_tree(leaves: list[float], **borders: float) -> dict:
    return {
        "splits": [
            {"feature": name, "border": border} for name, border in borders.items()
        ],
        "leaves": leaves,
    }


# Predicts 10 a day if the item is in stock and its 7-day mean exceeds 9.5, otherwise almost 0. A promotion adds 5.
MODEL = {
    "bias": 1e-7,
    "trees": [
        make_tree([0, 0, 0, 10], mean_7=9.5, stock_qty=0.5),
        make_tree([0, 5], discount=0.1),
    ],
}


@pytest.fixture
def lagging_chain(chain) -> str:
    lag_days = {1: 0, 2: 7, 3: 30, 4: 0, 5: 0, 7: 0, 8: 0}
    return chain(
        stores=[
            {"store_id": store_id, "forecast_on": store_id != 9}
            for store_id in range(1, 10)
        ],
        forecast_models=[
            MODEL | {"store_id": store_id} for store_id in (1, 2, 3, 6, 7, 8, 9)
        ]
        + [{"store_id": 5}],
        daily_sales=[
            row
            for store_id in lag_days
            for row in make_sales_rows(
                "2022-06-01", [10] * (96 - lag_days[store_id]), store_id=store_id
            )
        ],
        stock_levels=[
            row | {"store_id": store_id}
            for store_id in (1, 2, 3)
            for row in counts("2022-07-01", [0, 4])
        ],
        assortment=[
            {"edition": "current", "store_id": store_id, "item_id": 1}
            for store_id in (1, 2, 3, 4, 5, 8)
        ],
        promo_docs=[document("2022-09-12", "2022-09-30")],
    )


def test_each_store_is_scored_from_its_latest_sales_or_has_skip_reason(
    spark, lagging_chain, out_dir
):
    report_df = forecast_run_report(spark, lagging_chain, out_dir)
    assert values(
        report_df,
        "store_id",
        "status",
        "lag_days",
        "files",
        "forecast_lines",
        "positive_lines",
    ) == [
        (1, "scored", 0, 1, 14, 14),
        (2, "scored", 7, 1, 14, 14),
        (3, "scored", 30, 1, 14, 14),
        (4, "no_model", 0, 0, 0, 0),
        (5, "bad_model", 0, 0, 0, 0),
        (6, "no_sales", None, 0, 0, 0),
        (7, "no_items", 0, 0, 0, 0),
        (8, "scored", 0, 1, 14, 14),
    ]
    totals = dict(values(report_df.where("files > 0"), "store_id", "predicted_qty"))
    assert totals == pytest.approx({1: 175, 2: 140, 3: 140, 8: 14e-7})

    paths_before = set(Path(out_dir).rglob("*"))
    report_only_df = forecast_run_report(
        spark, lagging_chain, out_dir, report_only=True
    )
    assert values(report_only_df, *report_only_df.columns) == values(
        report_df, *report_df.columns
    )
    assert set(Path(out_dir).rglob("*")) == paths_before


def test_writes_no_file_for_store_with_items_but_no_sales(spark, chain):
    data_dir = chain(
        stores=[{"store_id": 1, "forecast_on": True}],
        forecast_models=[MODEL | {"store_id": 1}],
        assortment=[{"edition": "current", "store_id": 1, "item_id": 1}],
    )
    assert values(forecast_run_report(spark, data_dir), "status", "files") == [
        ("no_sales", 0)
    ]


def test_monitoring_jobs_read_forecasts_published_by_daily_run(
    spark, lagging_chain, out_dir
):
    forecast_df = daily_forecast_run(
        spark, lagging_chain, out_dir, run_date=day("2022-09-01"), stores=[1, 4]
    )
    positive_df = positive_forecasts(spark, lagging_chain, published_in=out_dir)
    assert values(positive_df, *forecast_df.columns) == values(
        forecast_df, *forecast_df.columns
    )
    freshness_df = forecast_freshness(
        spark, lagging_chain, stores=[1, 4], published_in=out_dir
    )
    assert values(freshness_df, "store_id", "status") == [(1, "fresh"), (4, "missing")]
    accuracy = values(
        forecast_accuracy(spark, lagging_chain, published_in=out_dir),
        "store_id",
        "forecasts",
        "mae",
    )
    assert accuracy == [(1, 4, pytest.approx(1e-7))]


@pytest.mark.parametrize(
    "trees",
    [
        None,
        [None],
        [{"splits": None, "leaves": [1]}],
        [make_tree([1], mean_7=1)],
        [make_tree([1, None], mean_7=1)],
        [make_tree([1, 2], Mean_7=1)],
        [make_tree([1, 2], mean_7=None)],
    ],
)
def test_parse_returns_none_for_malformed_model(trees):
    assert TreeModel.parse(1.0, trees) is None


def compute_reference_prediction(model: dict, features: dict) -> float:
    def get_leaf_index(splits: list[dict]) -> int:
        split_inputs = [
            (level, features.get(split["feature"]), split["border"])
            for level, split in enumerate(splits)
        ]
        return sum(
            2**level
            for level, value, border in split_inputs
            if value is not None and value > border
        )

    return max(
        model["bias"]
        + sum(
            tree["leaves"][get_leaf_index(tree["splits"])] for tree in model["trees"]
        ),
        0,
    )


def test_backtest_matches_reference_implementation(spark, awkward_chain):
    def get_store_rows(name: str, store_id: int) -> list[dict]:
        return get_expected_rows(
            awkward_chain, name, f"store_id = {store_id}"
        ).to_pylist()

    models = {
        model["store_id"]: model
        for model in read_table(awkward_chain, "forecast_models").to_pylist()
    }
    results = stored_model_backtest(spark, awkward_chain).collect()
    assert len(results) >= 3
    for store_id, test_days, model_mae, naive_mae, accepted in results:
        sales_by_item, errors = defaultdict(lambda: defaultdict(float)), []
        for row in get_store_rows("clean_daily_sales", store_id):
            sales_by_item[row["item_id"]][row["sale_date"]] += row["qty"]
        promos = {
            (row["item_id"], row["promo_date"]): row
            for row in get_store_rows("promo_features", store_id)
        }
        holidays = {
            row["cal_date"]: row for row in get_store_rows("holiday_calendar", store_id)
        }
        stock_counts = sorted(
            get_store_rows("last_stock_counts", store_id),
            key=lambda row: row["stock_date"],
        )
        for cutoff in (
            day("2022-08-22") - timedelta(days=14 * fold) for fold in range(60)
        ):
            last_sale_date = max(
                (
                    date
                    for daily_qty in sales_by_item.values()
                    for date in daily_qty
                    if date < cutoff
                ),
                default=None,
            )
            for item_id, daily_qty in (
                (item_id, daily_qty)
                for item_id, daily_qty in sales_by_item.items()
                if min(daily_qty) < cutoff
            ):
                history_features = {}
                for row in stock_counts:
                    history_features = (
                        row
                        if row["item_id"] == item_id and row["stock_date"] < cutoff
                        else history_features
                    )
                for window_days in (7, 28, 112):
                    window_sales = [
                        qty
                        for date, qty in daily_qty.items()
                        if 0 <= (last_sale_date - date).days < window_days
                    ]
                    history_features = history_features | {
                        f"mean_{window_days}": (
                            fmean(window_sales) if window_sales else None
                        )
                    }
                for date in (
                    date for date in daily_qty if 0 <= (date - cutoff).days < 14
                ):
                    calendar_features = (
                        promos.get((item_id, date), {})
                        | holidays.get(date, {})
                        | {"weekday": date.weekday()}
                    )
                    features = history_features | calendar_features
                    predictions = (
                        compute_reference_prediction(models[store_id], features),
                        history_features["mean_28"] or 0,
                    )
                    errors.append(
                        [
                            abs(prediction - daily_qty[date])
                            for prediction in predictions
                        ]
                    )
        assert [test_days, model_mae, naive_mae] == pytest.approx(
            [len(errors), *map(fmean, zip(*errors))]
        )
        assert accepted == (model_mae < naive_mae)
