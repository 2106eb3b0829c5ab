"""Tests for planning and promotion jobs on small inputs with hand-calculated results."""

from __future__ import annotations

import pytest
from pytest import approx

from shelfcast.plans import demand, items, planning, promotions, weekly
from tests.comparison import values
from tests.tables import counts, day, document, make_promotion_rows, make_sales_rows

# Season 1 totals 1 + 1 because day 366 wraps to 1 January, and season 3 totals 6. Their mean is 4.
CURVE = [
    {"item_class": "Сыр", "dayofyear": day_of_year, "y": y}
    for day_of_year, y in [(1, 1), (366, 1), (32, 6), (33, None)]
]
PLANNING = {
    "stores": [
        {"store_id": 1, "planning_pos": 1, "store_format": "A"},
        {"store_id": 2, "planning_pos": 2},
        {"store_id": 1354, "store_format": "A", "season_curve": CURVE},
    ],
    "assortment": [
        {"edition": "current", "store_id": 1, "item_id": 1, "item_class": "Сыр"}
    ],
}


def make_past_promo_row(start_date: str, qty_mean: float, **overrides) -> dict:
    defaults = {
        "store_id": 1,
        "item_id": 1,
        "promo_type": 5,
        "price_before": 100.0,
        "price_promo": 80.0,
    }
    return (
        defaults
        | {
            "date_begin": day(start_date),
            "date_end": day(start_date),
            "qty_mean": qty_mean,
        }
        | overrides
    )


def test_weekly_plan_uses_promo_measured_in_same_run(spark, chain):
    # The pending document adds a promotion on 1-2 September that averaged 30 a day. With January's 10, the level is 20.
    data_dir = chain(
        **PLANNING,
        daily_sales=make_sales_rows("2022-08-30", [3, 5, 20, 40])
        + make_sales_rows("2022-08-30", [9], store_id=1354),
        promo_docs=[document("2022-09-01", "2022-09-02")],
        past_promos=[make_past_promo_row("2022-01-03", 10)],
    )
    assert weekly.weekly_planning_run(spark, data_dir).collect() == [
        (1, 1, 4, 30, 1, 20, 1.5, None, None, None)
    ]


def test_seasonal_factors_are_per_promo_type_with_class_curve_fallback(spark, chain):
    other_type_promo = make_past_promo_row("2019-02-01", 7, promo_type=6)
    promos = [
        make_past_promo_row("2019-01-01", 5),
        make_past_promo_row("2020-01-15", 15),
        make_past_promo_row("2019-01-16", 40),
        other_type_promo,
    ]
    data_dir = chain(**PLANNING, past_promos=promos)
    assert values(
        planning.class_season_curve(spark, data_dir), "season", "class_coeff"
    ) == [(1, 0.5), (3, 1.5)]
    factors = values(
        planning.seasonal_factors_by_type(spark, data_dir),
        "promo_type",
        "season",
        "factor",
    )
    assert len(factors) == 48
    assert [row for row in factors if row[2]] == [
        (5, 1, 0.4),
        (5, 2, 1.6),
        (5, 3, 1.5),
        (6, 1, 0.5),
        (6, 3, 1),
    ]


def test_response_point_requires_campaign_in_eleven_stores(spark, chain):
    promos = (
        [make_past_promo_row("2019-01-01", 2)] * 10
        + [make_past_promo_row("2019-02-01", 2)] * 10
        + [make_past_promo_row("2019-02-01", 13, price_promo=None)]
    )
    data_dir = chain(
        **PLANNING,
        past_promos=[
            *promos,
            make_past_promo_row("2019-03-01", 0),
            make_past_promo_row("2019-01-01", 2, store_id=1354),
        ],
    )
    totals = values(
        planning.campaign_totals(spark, data_dir),
        "store_count",
        "qty_sum",
        "price_promo",
        "is_dead",
    )
    assert totals == [(1, 0, 80, True), (10, 20, 80, False), (11, 33, 80, False)]
    assert planning.response_points(spark, data_dir).collect() == [
        (1, day("2019-02-01"), 11, 3, 0.2, approx(0.04))
    ]


def test_backtests_split_train_and_test_sets_at_2020(spark, chain):
    # Both training campaigns have the same discount, so the discount model can only predict their mean, 20.
    data_dir = chain(
        **PLANNING,
        past_promos=[
            make_past_promo_row("2019-01-01", 10),
            make_past_promo_row("2019-01-16", 30),
            make_past_promo_row("2020-01-16", 32),
        ]
        * 11,
    )
    backtest_df = planning.discount_response_backtest(spark, data_dir)
    assert values(
        backtest_df, "train_points", "test_points", "model_mae", "naive_mae"
    ) == [(2, 1, approx(12), 12)]
    # The absolute error is 12 for the level of 20 alone, and 2 after applying the seasonal factor of 1.5.
    [metrics] = planning.seasonal_factor_backtest(spark, data_dir).collect()
    assert sorted(metrics) == [1, 2, 11, 12]


def test_last_promo_excludes_atypical_promos(spark, chain):
    atypical_promos = [
        make_past_promo_row("2019-04-16", 3),
        make_past_promo_row("2019-06-01", 4, price_promo=95.0),
        make_past_promo_row("2019-07-01", 5, price_promo=39.0),
    ]
    data_dir = chain(
        **PLANNING,
        past_promos=[
            make_past_promo_row("2019-04-15", 1),
            make_past_promo_row("2019-04-15", 2),
            *atypical_promos,
        ],
    )
    assert values(planning.last_promo(spark, data_dir), "qty_mean") == [2]


def test_joint_fit_does_not_confound_store_size_with_seasonality(spark, chain):
    promos = [
        make_past_promo_row("2019-01-01", 10),
        make_past_promo_row("2019-01-16", 10),
        make_past_promo_row("2019-01-16", 20, store_id=2),
    ]
    factors = values(
        planning.level_season_fit(spark, chain(**PLANNING, past_promos=promos)),
        "season",
        "cells",
        "factor",
    )
    assert factors == [(1, 1, approx(1, abs=1e-4)), (2, 2, approx(1, abs=1e-4))]


def test_planned_volume_falls_back_from_store_level_to_format_level(spark, chain):
    calendar = [
        row
        for store_id in (1, 2, 1354)
        for row in make_promotion_rows("2022-09-15", 2, store_id=store_id)
    ]
    data_dir = chain(
        **PLANNING,
        promo_calendar=calendar,
        past_promos=[
            make_past_promo_row("2019-01-01", 10),
            make_past_promo_row("2019-09-01", 30),
        ],
    )
    planned_volumes = values(
        planning.planned_promo_volume(spark, data_dir),
        "store_id",
        "level_source",
        "planned_qty",
    )
    assert planned_volumes == [
        (1, "store", 20 * 1.5 + 20),
        (2, "none", None),
        (1354, "format", 20 * 1.5 + 20),
    ]


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            demand.rolling_median_demand,
            "frame_days regular_median",
            [(1, 1), (2, 5), (3, 2), (4, 2)],
        ),
        (
            demand.priced_promo_days,
            "episode_day qty price_before stock_qty",
            [(1, 14, 100, 5), (2, 10, 100, 0)],
        ),
        (
            demand.promo_in_stock_share,
            "promo_days out_days in_stock_share",
            [(2, 1, 0.5)],
        ),
        (
            demand.promo_uplift,
            "qty_mean before_mean after_mean uplift after_ratio",
            [(12, 4, 2, 3, 0.5)],
        ),
        (
            demand.lost_sales,
            "out_days lost_regular lost_promo",
            [(2, 3.5 - 2, 12 - 10)],
        ),
    ],
)
def test_demand_metrics_for_two_day_promo_with_stockout(
    spark, chain, job, columns, expected
):
    data_dir = chain(
        daily_sales=make_sales_rows("2022-08-01", [1, 9, 2, 14, 10, 2]),
        promo_calendar=make_promotion_rows("2022-08-04", 2, price_before=0.0),
        stock_levels=counts("2022-08-04", [5, 0, -1]),
    )
    assert values(job(spark, data_dir), *columns.split()) == expected


def test_calendar_diff_reports_changes_for_shifted_promo_dates(spark, chain):
    data_dir = chain(
        promo_calendar=make_promotion_rows("2022-09-01", 2),
        promo_docs=[document("2022-09-02", "2022-09-03")],
    )
    changes = values(
        promotions.calendar_update_diff(spark, data_dir),
        "change_kind",
        "old_price_promo",
        "new_price_promo",
    )
    assert changes == [("added", None, 70), ("changed", 80, 70), ("removed", 80, None)]


def test_promo_docs_are_merged_validated_and_checked_for_overlaps(spark, chain):
    data_dir = chain(
        promo_docs=[
            document(
                "2020-01-01",
                "2020-01-10",
                feed="legacy",
                promo_label="1+1",
                doc_id=None,
            ),
            document("2020-01-01 00:00:00", "2020-01-10", feed="current"),
            document("2020-01-08", "2020-01-20", feed="current", price_promo=120.0),
            document("2020-01-09", "2020-01-02", feed="current"),
            document("soon", "2020-01-02", feed="current"),
        ]
    )
    merged_docs = values(
        promotions.merged_promo_docs(spark, data_dir), "seq", "promo_code", "doc_id"
    )
    assert merged_docs == [(1, 12, "0"), (3, 2, "A"), (4, 2, "A")]
    conflicts = promotions.promo_overlap_conflicts(spark, data_dir).collect()
    assert conflicts == [(3, 1, 1, 1, day("2020-01-08"), day("2020-01-10"), True)]
    validation_errors = values(
        promotions.promo_doc_validation(spark, data_dir), "seq", "reason"
    )
    assert validation_errors == [
        (3, "bad_regular_price"),
        (4, "reversed"),
        (5, "bad_date"),
    ]


def test_promo_features_impute_invalid_prices_and_skip_excluded_type(spark, chain):
    overrides = [
        {"price_before": 0, "price_promo": 75},
        {"price_promo": 110, "promo_type": None},
        {"promo_type": 28},
    ]
    calendar = [
        row | override
        for row, override in zip(make_promotion_rows("2022-08-01", 3), overrides)
    ]
    features_df = promotions.promo_features(
        spark,
        chain(promo_calendar=calendar, daily_sales=make_sales_rows("2022-07-01", [1])),
    )
    assert values(features_df, "promo_day", "promo_type", "discount") == [
        (1, 5, 0.25),
        (2, 0, 0.2),
    ]


def test_assortment_changes_exclude_unchanged_items(spark, chain):
    classes_by_edition = {
        "known": {1: "a", 2: "a", 3: "a"},
        "current": {1: "a", 2: "b", 4: "a"},
    }
    listings = [
        {
            "edition": edition,
            "store_id": 1,
            "item_id": item_id,
            "item_class": item_class,
        }
        for edition, item_classes in classes_by_edition.items()
        for item_id, item_class in item_classes.items()
    ]
    changes = values(
        items.assortment_changes(spark, chain(assortment=listings)),
        "item_id",
        "change_kind",
    )
    assert changes == [(2, "reclassified"), (3, "delisted"), (4, "new")]
