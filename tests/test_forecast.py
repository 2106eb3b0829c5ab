"""Tests for the forecast: accuracy on a two-week holdout, data leakage and the daily run."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.plans.forecasting import daily_forecast_run, demand_forecast
from shelfcast.plans.state import PromoInbox
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.workspace import Workspace
from tests.comparison import assert_same_rows, get_expected_rows, run_sql, values
from tests.stops import stopped_before_saving
from tests.tables import (
    day,
    make_date_range,
    document,
    make_promotion_rows,
    read_table,
    make_sales_rows,
)

HELD_OUT_DAYS = """
WITH days AS (
    SELECT store_id, item_id, sale_date AS forecast_date, coalesce(sum(qty), 0) AS sold
    FROM daily_sales JOIN stores USING (store_id) WHERE channel = 'till' AND forecast_on GROUP BY ALL
),
means AS (
    SELECT store_id, item_id, sum(sold) / 28 AS recent_mean
    FROM days WHERE forecast_date BETWEEN '2022-07-25' AND '2022-08-21' GROUP BY ALL
)
SELECT store_id, item_id, forecast_date, recent_mean, coalesce(sold, 0) AS target
FROM (SELECT *, DATE '2022-08-22' + unnest(range(14))::int AS forecast_date FROM means)
LEFT JOIN days USING (store_id, item_id, forecast_date)
"""

run_forecast_with_training = partial(daily_forecast_run, train_missing=True)


def sum_squared_log_error(predicted, actual) -> float:
    return (
        (np.log1p(predicted.clip(lower=0)) - np.log1p(actual.clip(lower=0))) ** 2
    ).sum()


@pytest.mark.parametrize("data", ["small_chain", "sample_chain"])
def test_forecast_beats_recent_mean_baseline_on_holdout(request, spark, data):
    data_dir = request.getfixturevalue(data)
    predictions_pdf = demand_forecast(spark, data_dir).toPandas()
    eval_pdf = (
        run_sql(data_dir, HELD_OUT_DAYS)
        .to_pandas()
        .merge(predictions_pdf, how="outer", validate="1:1")
    )
    assert eval_pdf.notna().all(axis=None)
    assert np.isfinite(eval_pdf.prediction).all() and (eval_pdf.prediction >= 0).all()
    assert sum_squared_log_error(
        eval_pdf.prediction, eval_pdf.target
    ) < sum_squared_log_error(eval_pdf.recent_mean, eval_pdf.target)


def test_daily_run_backtest_beats_recent_mean_of_clean_sales(
    spark, sample_chain, tmp_path
):
    dir_without_models = str(tmp_path)
    for table_path in set(Path(sample_chain).iterdir()) - {
        Path(sample_chain, "forecast_models.parquet")
    }:
        (tmp_path / table_path.name).symlink_to(table_path)
    series_keys = ["store_id", "item_id"]
    run_date = day("2022-08-22")
    sales_pdf = (
        get_expected_rows(sample_chain, "clean_daily_sales")
        .to_pandas()
        .rename(columns={"sale_date": "forecast_date"})
    )
    sales_pdf = sales_pdf.groupby(
        [*series_keys, "forecast_date"], as_index=False
    ).qty.sum()
    recent_pdf = sales_pdf[
        sales_pdf.forecast_date.between(day("2022-07-25"), run_date, inclusive="left")
    ]
    baseline_pdf = recent_pdf.groupby(series_keys, as_index=False).agg(
        recent_mean=("qty", "mean")
    )
    eval_pdf = (
        daily_forecast_run(spark, dir_without_models, run_date=run_date)
        .toPandas()
        .merge(sales_pdf)
        .merge(baseline_pdf)
    )
    assert len(eval_pdf) > 5000
    assert sum_squared_log_error(
        eval_pdf.prediction, eval_pdf.qty
    ) < sum_squared_log_error(eval_pdf.recent_mean, eval_pdf.qty)


def test_holdout_sales_do_not_leak_into_forecast(spark, chain, awkward_chain):
    tables = {
        name: read_table(awkward_chain, name).to_pylist()
        for name in ("stores", "promo_calendar", "daily_sales")
    }
    tables["daily_sales"] = [
        row for row in tables["daily_sales"] if row["sale_date"] <= day("2022-08-21")
    ]
    assert_same_rows(
        demand_forecast(spark, chain(**tables)), demand_forecast(spark, awkward_chain)
    )


def test_history_too_short_for_training_still_produces_forecast(spark, chain):
    data_dir = chain(
        stores=[{"store_id": 1, "forecast_on": True}],
        daily_sales=make_sales_rows("2022-08-15", [5] * 7),
    )
    predictions = values(demand_forecast(spark, data_dir), "prediction")
    assert len(predictions) == 14 and all(
        0 < prediction <= 5 for prediction in predictions
    )


def test_constant_sales_produce_matching_forecast(spark, chain):
    data_dir = chain(
        stores=[{"store_id": 1, "forecast_on": True}],
        daily_sales=make_sales_rows("2022-04-01", [5] * 150),
    )
    assert values(demand_forecast(spark, data_dir), "prediction") == pytest.approx(
        [5] * 14, rel=0.02
    )


def test_holiday_effect_is_learned_from_old_history(spark, chain):
    history_dates = make_date_range("2021-01-01", 598)
    upcoming_holiday = day("2022-08-25")
    holidays = [*history_dates[30:330:25], upcoming_holiday]
    calendar = [
        {"cal_date": date, "holiday": 1, "before_holiday": 0} for date in holidays
    ]
    data_dir = chain(
        stores=[{"store_id": 1, "forecast_on": True, "holidays": calendar}],
        daily_sales=make_sales_rows(
            "2021-01-01", [40 if date in holidays else 10 for date in history_dates]
        ),
    )
    predictions = dict(
        values(demand_forecast(spark, data_dir), "forecast_date", "prediction")
    )
    assert predictions.pop(upcoming_holiday) > 25
    assert list(predictions.values()) == pytest.approx([10] * 13, rel=0.05)


def test_stores_with_late_data_are_forecast_from_reported_days(spark, chain):
    lags = (0, 7, 30)
    data_dir = chain(
        stores=[{"store_id": lag, "forecast_on": True} for lag in lags],
        daily_sales=[
            row
            for lag in lags
            for row in make_sales_rows("2022-03-01", [10] * (188 - lag), store_id=lag)
        ],
    )
    assert values(
        run_forecast_with_training(spark, data_dir), "prediction"
    ) == pytest.approx([10] * 42, rel=0.02)


@pytest.fixture
def promoted_chain(chain) -> str:
    """Create three stores selling 4 units a day (12 on promotion), with store 1's next promotion in the inbox."""
    start_dates = ("2022-06-20", "2022-07-12", "2022-07-29", "2022-08-10", "2022-08-27")
    calendar = [
        row
        for store in (1, 2, 3)
        for start in start_dates
        for row in make_promotion_rows(start, 5, store_id=store)
    ]
    promo_dates = {row["promo_date"] for row in calendar}
    quantities = [
        12 if date in promo_dates else 4 for date in make_date_range("2022-05-01", 127)
    ]
    return chain(
        stores=[{"store_id": store, "forecast_on": store != 3} for store in (1, 2, 3)],
        daily_sales=[
            row
            for store in (1, 2, 3)
            for row in make_sales_rows("2022-05-01", quantities, store_id=store)
        ],
        promo_calendar=calendar,
        promo_docs=[document("2022-09-12", "2022-09-18", doc_id="B", price_promo=80.0)],
    )


def test_daily_run_applies_inbox_promotions_and_consumes_them_after_saving(
    spark, promoted_chain, out_dir
):
    def list_pending() -> list:
        return list(
            PromoInbox(
                Feeds(spark, promoted_chain), Workspace(spark, out_dir)
            ).waiting()
        )

    with stopped_before_saving("forecasts"):
        run_forecast_with_training(spark, promoted_chain, out_dir)
    assert list_pending()
    forecast = values(
        run_forecast_with_training(spark, promoted_chain, out_dir),
        "store_id",
        "forecast_date",
        "prediction",
    )
    assert not list_pending()

    assert [row[:2] for row in forecast] == [
        (store, date) for store in (1, 2) for date in make_date_range("2022-09-05", 14)
    ]
    assert [row[2] for row in forecast] == pytest.approx(
        [4] * 7 + [12] * 7 + [4] * 14, rel=0.1
    )
    assert (
        sorted(path.parent.name for path in Path(out_dir).rglob("*.csv"))
        == ["store_id=1"] * 2 + ["store_id=2"] * 2
    )


def test_daily_run_reuses_saved_models_and_trains_only_missing_ones(
    spark, promoted_chain, out_dir
):
    run_forecast_with_training(spark, promoted_chain, out_dir, stores=[2])
    model_table = Workspace(spark, out_dir).store_table("forecast_models")
    model_table.replace(
        model_table.read().withColumn(
            "weights", F.col("weights").withField("intercept", F.lit(-99.0))
        )
    )

    def get_stores_with_positive_forecast(**kwargs) -> set[int]:
        forecast_df = run_forecast_with_training(
            spark, promoted_chain, out_dir, **kwargs
        )
        return set(values(forecast_df.where("prediction > 0"), "store_id"))

    assert get_stores_with_positive_forecast() == {1}
    assert get_stores_with_positive_forecast(retrain=True) == {1, 2}
