"""Tests for the shared row, window and join helpers against plain Python reference results."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast import actions
from shelfcast.operators.joins import join_on_dates
from shelfcast.operators.rows import (
    SERIES_KEYS,
    dedupe_ordered,
    deduplicate_keep_first,
    deduplicate_keep_last,
    add_global_row_number,
)
from shelfcast.operators.windows import fill_forward_backward, series_window
from tests.comparison import values
from tests.tables import day


def test_deduplication_keeps_entire_row_including_nulls(spark):
    rows = [(1, None, 1, None, 1), (1, None, 2, 2, 2), (1, None, 3, 3, None)]
    duplicates_df = spark.createDataFrame(
        rows, "store_id long, item_id long, seq long, x int, y int"
    )
    assert values(
        deduplicate_keep_first(duplicates_df, SERIES_KEYS, "x", "y"), "x", "y"
    ) == [(None, 1)]
    assert values(
        deduplicate_keep_last(duplicates_df, SERIES_KEYS, "x", "y"), "x", "y"
    ) == [(3, None)]
    assert values(
        dedupe_ordered(duplicates_df, SERIES_KEYS, F.desc("seq")), "x", "y"
    ) == [(3, None)]


def test_forward_fills_then_backfills_within_each_series(spark):
    rows = [
        *((1, 1, seq, x) for seq, x in enumerate([None, 5, None, 7, None])),
        (1, 2, 5, None),
    ]
    df = spark.createDataFrame(rows, "store_id long, item_id long, seq long, x int")
    filled_df = df.withColumn("x", fill_forward_backward("x", series_window("seq")))
    assert [x for _, x in values(filled_df, "seq", "x")] == [5, 5, 5, 7, 7, None]


@pytest.mark.parametrize("stretch_days", [1, 7, 1000])
def test_date_range_join_returns_each_match_once_for_any_bucket_size(
    spark, stretch_days
):
    randint = random.Random(0).randint

    def random_date():
        return day("1970-01-01") + timedelta(days=randint(-30, 30))

    points = [(1, randint(1, 3), i, random_date()) for i in range(80)]
    intervals = [(1, randint(1, 2), i, random_date(), random_date()) for i in range(20)]
    joined_df = join_on_dates(
        spark.createDataFrame(
            points, "store_id long, item_id long, point int, point_date date"
        ),
        "point_date",
        spark.createDataFrame(
            intervals, "store_id long, item_id long, period int, since date, until date"
        ),
        "since",
        "until",
        "left",
        stretch_days,
    )
    expected = []
    for _, item, point, point_date in points:
        periods = [
            period
            for _, period_item, period, start, end in intervals
            if period_item == item and start <= point_date <= end
        ]
        expected += [(point, period) for period in periods or [None]]
    assert values(joined_df, "point", "period") == expected


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(1000, numPartitions=5).selectExpr(
        "id * 7919 % 1000 AS key"
    )
    numbered_df = add_global_row_number(unsorted_df, ["key"], "number", first=-3)
    assert (
        len(
            actions.distinct_values(
                numbered_df.withColumn("part", F.spark_partition_id()), "part"
            )
        )
        > 1
    )
    assert values(numbered_df, "key", "number") == [
        (key, key - 3) for key in range(1000)
    ]


def test_distinct_values_raises_above_limit_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(actions, "MAX_LISTED", 3)
    assert actions.distinct_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3"):
        actions.distinct_values(spark.range(4), "id")
