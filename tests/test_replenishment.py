"""Tests for retraining store models and generating orders from forecasts. The supplier file is synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from shelfcast.operators.model_scoring import backtest
from shelfcast.operators.tree_models import read_models
from shelfcast.plans.forecasting import (
    daily_forecast_run,
    read_past_examples,
    store_model_training,
    stored_model_backtest,
)
from shelfcast.plans.replenishment import replenishment_run
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.workspace import Workspace
from tests.comparison import values
from tests.stops import stopped_before_saving
from tests.tables import counts, day, files, make_sales_rows

TWO_STORES = [{"store_id": store, "forecast_on": True} for store in (1, 2)]


def test_trained_models_outperform_naive_baseline_on_holdout(spark, sample_chain):
    models_df = store_model_training(spark, sample_chain)
    models = read_models(models_df)
    assert all(model and np.isfinite(model.leaves).all() for model in models.values())
    examples = read_past_examples(
        Feeds(spark, sample_chain), sorted(models), DEFAULT_RUN_DATE
    )
    errors = backtest(models, examples.where("start = DATE '2022-08-22'")).collect()
    assert sorted(row[:2] for row in errors) == values(
        models_df.where("test_days > 0"), "store_id", "test_days"
    )
    assert (
        sum(row.test_days * (row.model_mae - 0.95 * row.naive_mae) for row in errors)
        < 0
    )


def test_saved_models_exclude_holdout_and_are_used_by_daily_run_and_backtest(
    spark, chain, out_dir
):
    def make_dataset(train_qty: float, test_qty: float) -> str:
        rows = [
            row
            for store in (1, 2)
            for row in make_sales_rows(
                "2022-07-11", [train_qty] * 42 + [test_qty] * 14, store_id=store
            )
        ]
        listings = [{"edition": "current", "store_id": 1, "item_id": 1}]
        return chain(
            stores=TWO_STORES,
            daily_sales=rows,
            assortment=listings,
            forecast_models=[{"store_id": 1}],
        )

    data_dir = make_dataset(4, 90)
    models_df = store_model_training(spark, data_dir, out_dir)
    assert values(models_df, "store_id", "train_days", "test_days") == [
        (1, 28, 14),
        (2, 28, 14),
    ]
    store_model_training(spark, make_dataset(5, 5), out_dir, stores=[2])
    assert (
        values(daily_forecast_run(spark, data_dir, models_in=out_dir), "prediction")
        == [4] * 14
    )
    errors = values(
        stored_model_backtest(spark, data_dir, models_in=out_dir),
        "store_id",
        "model_mae",
    )
    assert errors == [(1, pytest.approx(86 / 3)), (2, pytest.approx(87 / 3))]


def test_order_covers_sales_production_and_write_offs_net_of_stock(
    spark, chain, out_dir
):
    def make_usage_row(use_date: str, qty: float, operation_code: int) -> dict:
        usage_fields = {
            "use_date": day(use_date),
            "qty": qty,
            "entity_type": 1,
            "operation_code": operation_code,
        }
        return {"store_id": 1, "item_id": 1} | usage_fields

    store_items = [(1, 1), (1, 2), (2, 1)]
    tables = {
        "stores": TWO_STORES,
        "forecast_models": [
            {"store_id": store, "bias": 2, "trees": []} for store in (1, 2)
        ],
        "daily_sales": make_sales_rows("2022-09-04", [1])
        + make_sales_rows("2022-09-04", [1], store_id=2),
        "assortment": [
            {"edition": "current", "store_id": store, "item_id": item}
            for store, item in store_items
        ],
        "consumption": [
            make_usage_row("2022-09-01", 2, 1),
            make_usage_row("2022-08-21", 50, 2),
            *[make_usage_row("2022-08-22", 1.5, 2)] * 2,
        ],
        "landing_files": files(
            {
                "provider/1/insert/2022-01-01 00:00:00.000000.csv": "Item,Supplier,Cost\n1,Луч,10"
            }
        ),
    }
    data_dir = chain(
        **tables,
        stock_levels=counts("2022-09-03", [99, 8, 99])
        + counts("2022-09-01", [40], item=2),
    )
    with stopped_before_saving("order_proposals"):
        replenishment_run(spark, data_dir, out_dir)
    forecast_paths = set(Path(out_dir, "forecasts").rglob("*"))
    assert sorted(
        replenishment_run(spark, data_dir, out_dir, propose_only=True).collect()
    ) == [
        (1, 1, 28, 7, 3, 8, 30, "Луч", None, 10, 300),
        (1, 2, 28, 0, 0, 40, 0, None, None, None, None),
        (2, 1, 28, 0, 0, 0, 28, None, None, None, None),
    ]

    replenishment_run(spark, chain(**tables), out_dir, stores=[1], propose_only=True)
    orders = Workspace(spark, out_dir).table("order_proposals").read()
    assert values(orders, "store_id", "item_id", "order_qty") == [
        (1, 1, 38),
        (1, 2, 28),
        (2, 1, 28),
    ]
    assert set(Path(out_dir, "forecasts").rglob("*")) == forecast_paths
    with pytest.raises(ValueError, match="do not begin on 2022-09-06"):
        replenishment_run(
            spark, data_dir, out_dir, run_date=day("2022-09-06"), propose_only=True
        )
