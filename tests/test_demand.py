"""Tests for demand, promo episodes and sales cleaning against hand-computed results."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from shelfcast.plans import demand, forecasting
from shelfcast.storage.workspace import Workspace
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.tables import (
    make_arrow_table,
    counts,
    day,
    append_table_file,
    make_promotion_rows,
    make_sales_rows,
)


def test_rolling_means_separate_regular_and_promo_days_and_fill_gaps(spark, chain):
    data_dir = chain(
        daily_sales=make_sales_rows("2022-08-01", [2, 4, 10, 20, 6]),
        promo_calendar=make_promotion_rows("2022-08-03", 2),
    )
    history = (
        demand.rolling_demand_history(spark, data_dir).orderBy("sale_date").toPandas()
    )
    assert list(history.regular_mean) == [2, 3, 3, 3, 4]
    assert list(history.promo_mean) == [10, 10, 10, 15, 15]
    assert list(history.promo_std) == pytest.approx([math.sqrt(50)] * 5)


def test_baseline_window_includes_days_without_sales(spark, chain):
    data_dir = chain(
        daily_sales=make_sales_rows("2022-08-01", [100, 7])
        + make_sales_rows("2022-08-15", [21])
    )
    assert values(
        demand.baseline_demand(spark, data_dir), "regular_mean", "promo_mean"
    ) == [(2, None)]


def test_run_date_determines_lookback_window(spark, chain):
    data_dir = chain(daily_sales=make_sales_rows("2021-01-01", [9, 3]))
    assert values(
        demand.baseline_demand(spark, data_dir, run_date=day("2021-06-30")),
        "regular_mean",
    ) == [3]


def test_child_item_rolls_up_to_parent_with_zero_fill_before_first_sale(spark, chain):
    data_dir = chain(
        daily_sales=make_sales_rows("2021-03-11", [2], item_id=7, price_base=-5.0)
        + make_sales_rows("2021-03-12", [3], price_base=-9.0),
        item_links=[{"link_kind": "parent", "entity_id": 7, "item_id": 1}],
    )
    rows = (
        demand.gap_free_demand(spark, data_dir)
        .orderBy("sale_date")
        .select("item_id", "qty", "price_base")
        .collect()
    )
    assert rows == [(1, 0, None), (1, 0, None), (1, 2, -5), (1, 3, 0)]


def test_drops_stockout_days_only_when_in_stock_rate_exceeds_80_percent(spark, chain):
    data_dir = chain(
        daily_sales=make_sales_rows("2022-08-01", [4, 0, 4, 4, 3])
        + make_sales_rows("2022-08-01", [4, 0, 4, 4, 4, 4], item_id=2),
        promo_calendar=make_promotion_rows("2022-08-01", 5)
        + make_promotion_rows("2022-08-01", 6, item_id=2),
        stock_levels=counts("2022-08-01", [1, 0, 1, 1, 1])
        + counts("2022-08-01", [1, 0, 1, 1, 1, 1], item=2),
    )
    assert values(demand.promo_episodes(spark, data_dir), "item_id", "qty_mean") == [
        (1, 3),
        (2, 4),
    ]


def test_zero_sales_day_shortens_episode_for_fast_moving_item(spark, chain):
    data_dir = chain(
        daily_sales=make_sales_rows("2022-08-01", [12, 9, 0]),
        promo_calendar=make_promotion_rows("2022-08-01", 3),
    )
    episodes = values(
        demand.promo_episodes(spark, data_dir), "date_begin", "date_end", "qty_mean"
    )
    assert episodes == [(day("2022-08-01"), day("2022-08-02"), 10.5)]


@pytest.mark.parametrize("job", [demand.baseline_demand, demand.promo_episodes])
def test_partial_run_overwrites_only_selected_stores(
    spark, awkward_chain, empty_chain, out_dir, job
):
    result_df = job(spark, awkward_chain, out_dir, stores=[57, 571, 2000])
    assert_same_rows(
        result_df,
        get_expected_rows(awkward_chain, job.__name__, "store_id IN (57, 571, 2000)"),
    )
    job(spark, empty_chain, out_dir, stores=[57])
    saved_df = Workspace(spark, out_dir).store_table(job.__name__).read()
    assert_same_rows(
        saved_df,
        get_expected_rows(awkward_chain, job.__name__, "store_id IN (571, 2000)"),
    )


def test_special_price_forward_fills_seven_rows_or_until_next_price_code(spark, chain):
    price_changes = [(1, "2022-08-01", 3), (2, "2022-08-01", 3), (2, "2022-08-04", 1)]
    data_dir = chain(
        daily_sales=make_sales_rows("2022-08-01", [1] * 10)
        + make_sales_rows("2022-08-01", [1] * 10, item_id=2),
        price_history=[
            {"store_id": 1, "item_id": i, "price_date": day(d), "price_code": c}
            for i, d, c in price_changes
        ],
    )
    rows = values(
        forecasting.clean_daily_sales(spark, data_dir), "item_id", "sale_date"
    )
    assert [(item, date.day) for item, date in rows] == [
        (1, 9),
        (1, 10),
        *((2, day_num) for day_num in range(4, 11)),
    ]


def test_successor_store_inherits_sales_in_single_store_run(spark, awkward_chain):
    successor_df = forecasting.clean_daily_sales(spark, awkward_chain, stores=[571])
    assert_same_rows(
        successor_df,
        get_expected_rows(awkward_chain, "clean_daily_sales", "store_id = 571"),
    )


def test_price_code_forward_fill_can_end_between_rows_of_same_day(spark, chain):
    same_day_rows = [
        row for qty in range(10, 30) for row in make_sales_rows("2022-08-04", [qty])
    ]
    data_dir = chain(
        daily_sales=make_sales_rows("2022-08-01", [1, 2, 3])
        + same_day_rows
        + make_sales_rows("2022-08-05", [4]),
        price_history=[
            {
                "store_id": 1,
                "item_id": 1,
                "price_date": day("2022-08-01"),
                "price_code": 3,
            }
        ],
    )
    assert values(forecasting.clean_daily_sales(spark, data_dir), "qty") == [
        4,
        *range(15, 30),
    ]


def test_missing_price_feed_yields_null_columns_but_missing_sales_feed_raises(
    spark, tmp_path: Path
):
    append_table_file(tmp_path, "assortment", make_arrow_table("assortment", []))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        forecasting.clean_daily_sales(spark, str(tmp_path))
    append_table_file(
        tmp_path,
        "daily_sales",
        make_arrow_table("daily_sales", make_sales_rows("2022-08-01", [5])),
    )
    cleaned_df = forecasting.clean_daily_sales(spark, str(tmp_path))
    assert values(cleaned_df, "qty", "price", "price_code") == [(5, None, None)]
