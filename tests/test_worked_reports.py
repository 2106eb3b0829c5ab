"""Tests for reports and streaming jobs on small inputs with hand-calculated results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pytest import approx

from shelfcast.plans import forecasting, reports, suppliers
from shelfcast.streaming import sales as sales_streams
from shelfcast.streaming.stock import stream_latest_stock
from tests.comparison import values
from tests.tables import (
    counts,
    day,
    make_date_range,
    files,
    make_promotion_rows,
    make_sales_rows,
)

CHEESE = [{"edition": "current", "store_id": 1, "item_id": 1, "item_class": "Сыр"}]


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            reports.sales_feed_health,
            "channel row_count missing_days late_rows repeated_rows null_qty_rows negative_rows",
            [
                ("markdown", 1, 0, 0, 0, 0, 0),
                ("online", 2, 0, 0, 0, 0, 1),
                ("till", 4, 1, 1, 1, 1, 0),
            ],
        ),
        (
            reports.channel_mix_rollup,
            "grain till_qty markdown_qty online_qty markdown_share",
            [(grain, 12, 3, 1, 0.25) for grain in ("chain", "format", "store")],
        ),
        (
            reports.till_price_audit,
            "till_rows unchecked_rows mismatched_rows max_gap",
            [(4, 1, 1, 10)],
        ),
        (
            reports.forecast_accuracy,
            "forecasts predicted_qty actual_qty mae wape",
            [(2, 6, 6, 1, 2 / 6)],
        ),
        (reports.stockout_spells, "out_days restocked", [(1, True), (2, True)]),
        (
            reports.stock_cover,
            "regular_mean stock_qty lead_days cover_days reorder",
            [(2.75, 6, 3, 6 / 2.75, True)],
        ),
        (suppliers.supplier_history, "lead_days ended_by", [(1, "delete"), (3, None)]),
        (
            sales_streams.stream_net_daily_sales,
            "till_qty markdown_qty online_qty net_qty",
            [(2, 3, 1, 1), (4, None, 0, 4), (6, None, 0, 6)],
        ),
        (
            sales_streams.stream_recent_demand,
            "frame_days mean_qty std_qty",
            [(4, 3, approx((20 / 3) ** 0.5))],
        ),
        (
            sales_streams.stream_promo_sales,
            "doc_id till_rows qty takings",
            [("A", 3, 10, 600)],
        ),
        (stream_latest_stock, "stock_qty out_of_stock reports", [(6, False, 6)]),
    ],
)
def test_job_outputs_for_single_item_over_four_days(
    spark, chain, job, columns, expected
):
    # Daily POS sales are 2, 4, missing and 6. On day 1, markdowns offset all POS sales and one unit is sold online.
    data_dir = chain(
        daily_sales=[
            *make_sales_rows("2022-08-01", [2, 4]),
            *make_sales_rows("2022-08-04", [6], sum_total=600.0),
            *make_sales_rows(
                "2022-08-04", [None], price_base=90.0, loaded_at=datetime(2022, 8, 6)
            ),
            *make_sales_rows("2022-08-01", [3], channel="markdown"),
            *make_sales_rows("2022-08-01", [1, -5], channel="online"),
        ],
        promo_calendar=(
            make_promotion_rows("2022-08-02", 3)
            if job is sales_streams.stream_promo_sales
            else []
        ),
        stock_levels=counts("2022-08-01", [0, None, 4, 9, 6])
        + counts("2022-08-04", [-1]),
        price_history=[
            {
                "store_id": 1,
                "item_id": 1,
                "price_date": day("2022-08-02"),
                "price": 100.0,
            }
        ],
        landing_files=files(
            {
                "predictions/1/a.csv": "date,Item,prediction\n2022-08-03,1,9\n2022-08-04,1,5\n2022-08-05,1,9",
                "predictions/1/b.csv": "date,Item,prediction\n2022-08-03,1,1",
                "provider/1/insert/2022-01-03 00:00:00.000000.csv": "Item,LeadDays\n1,3",
                "provider/1/insert/2022-01-01 00:00:00.000000.csv": "Item,LeadDays\n1,1",
                "provider/1/delete/2022-01-02 00:00:00.000000.csv": "Item\n1",
            }
        ),
    )
    assert values(job(spark, data_dir), *columns.split()) == expected


def test_null_flag_counts_as_holiday_and_lift_is_per_trading_day(spark, chain):
    flags = [(0, 0), (0, 0), (0, 1), (None, 1), (1, 1)]
    dates = [*make_date_range("2022-01-01", 4), day("2022-01-01")]
    holidays = [
        {"cal_date": date, "holiday": is_holiday, "before_holiday": is_eve}
        for date, (is_holiday, is_eve) in zip(dates, flags)
    ]
    store = {"store_id": 1, "planning_pos": 1, "holidays": holidays}
    data_dir = chain(
        stores=[store],
        assortment=CHEESE,
        daily_sales=make_sales_rows("2022-01-01", [1, 3, 8, 1]),
    )
    calendar = values(
        forecasting.holiday_calendar(spark, data_dir), "cal_date", "holiday"
    )
    assert calendar == list(zip(dates, [False, False, False, True]))
    lifts = values(
        reports.holiday_lift(spark, data_dir), "day_kind", "trading_days", "lift"
    )
    assert lifts == [("eve", 1, 4), ("holiday", 1, 0.5), ("ordinary", 2, 1)]


@pytest.mark.parametrize(
    "days, expected", [(29, []), (30, [(30, approx(-2), approx(-1))])]
)
def test_weather_sensitivity_requires_thirty_days(spark, chain, days, expected):
    weather = [
        {"obs_date": date, "temp_c": temp_c}
        for temp_c, date in enumerate(make_date_range("2022-01-01", days))
    ]
    store = {"store_id": 1, "planning_pos": 1, "city": "Юг", "weather": weather}
    data_dir = chain(
        stores=[store],
        assortment=CHEESE,
        daily_sales=make_sales_rows("2022-01-01", range(100, 20, -2)),
    )
    assert (
        values(
            reports.weather_sensitivity(spark, data_dir),
            "day_count",
            "slope",
            "correlation",
        )
        == expected
    )
