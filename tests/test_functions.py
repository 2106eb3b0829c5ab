"""Edge-case tests for column functions."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions import codes, dates, numbers, prices, quantities, text
from tests.tables import day


def apply_column_function(spark, function, column_types: str, inputs: list) -> list:
    """Apply `function` to each input and collect the results. Pass tuples for multi-column functions."""
    fields = [f"c{index} {dtype}" for index, dtype in enumerate(column_types.split())]
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], ", ".join(fields)
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


CASES = {
    "seasons turn on the 16th": (
        dates.half_month_season,
        "date",
        {
            day("2022-01-15"): 1,
            day("2022-01-16"): 2,
            day("2022-01-31"): 2,
            day("2022-04-16"): 8,
            day("2022-12-31"): 24,
        },
    ),
    "day 366 wraps to the first season": (
        lambda day_of_year: dates.half_month_season(
            dates.day_of_year_to_date(day_of_year)
        ),
        "int",
        {1: 1, 59: 4, 60: 5, 365: 24, 366: 1},
    ),
    "a reversed interval has no days": (
        dates.date_spine,
        "date date",
        {
            (day("2022-03-13"), day("2022-03-14")): [
                day("2022-03-13"),
                day("2022-03-14"),
            ],
            (day("2022-03-14"), day("2022-03-13")): None,
        },
    ),
    "only the markdown is floored": (
        quantities.net_quantity,
        "double double double",
        {
            (10.0, 3.0, 2.0): 9,
            (2.0, 5.0, None): 0,
            (-1.0, None, None): -1,
            (None, -3.0, 1.0): 1,
        },
    ),
    "an exact five percent cut is below the band": (
        lambda regular_price, promo_price: prices.discount_depth(
            regular_price, promo_price
        ).between(0.05, 0.6),
        "double double",
        {
            (100.0, 95.0): False,
            (100.0, 40.0): True,
            (None, 40.0): None,
            (-0.00001, 1.0): None,
        },
    ),
    "a price rise counts as the assumed discount": (
        prices.plausible_discount,
        "double double",
        {
            (100.0, 70.0): 0.3,
            (100.0, 120.0): 0.2,
            (0.0, 5.0): 0.2,
            (0.0, 0.0): None,
            (None, 5.0): None,
        },
    ),
    "bad regular prices are repaired": (
        prices.repair_regular_price,
        "double double double",
        {
            (9.0, 5.0, 7.0): 9,
            (4.0, 5.0, 7.0): 7,
            (0.0, None, 7.0): 7,
            (None, 5.0, None): None,
            (9.0, None, 7.0): 9,
        },
    ),
    "labels match exactly": (
        codes.promo_label_to_code,
        "string",
        {"удар": 2, "Удар": None, "1+1 ": None, None: None},
    ),
    "codes without a type give null": (
        codes.promo_code_to_type,
        "int",
        {12: 1, 9: 5, 28: 28, 5: None},
    ),
    "only listed formats drop their suffix": (
        codes.canonical_format,
        "string",
        {
            "Premium1 Москва": "Premium1",
            "Формат-2 Мини": "Формат-2",
            "Формат-3 Москва": None,
            "Гурме": "Гурме",
        },
    ),
    "item ids are positive integers": (
        text.parse_item_id,
        "string",
        {"12": 12, "012.0": 12, "9007199254740993": 9007199254740993}
        | dict.fromkeys(
            ["0", "00.0", "-1", "+1", "12.00", "1e3", "12\r", "9" * 19, None]
        ),
    ),
    "decimals are plain": (
        text.parse_decimal,
        "string",
        {"-1.50": -1.5, "007": 7}
        | dict.fromkeys(["1.", ".5", "1e3", "NaN", "1,5", "+1", "1d"]),
    ),
    "dates are strict": (
        text.parse_date,
        "string",
        {"2020-02-29": day("2020-02-29")}
        | dict.fromkeys(["2021-02-29", "2022-9-1", "2022", "0000-01-01"]),
    ),
    "times ignore the session's zone": (
        text.parse_timestamp,
        "string",
        {
            "2022-03-13 02:30:00.000001": datetime(2022, 3, 13, 2, 30, 0, 1),
            "2022-03-13 24:00:00.000000": None,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    function, column_types, expected = CASES[case]
    assert apply_column_function(spark, function, column_types, list(expected)) == list(
        expected.values()
    )


def test_sort_key_orders_by_date_then_seq_without_collisions(spark):
    seqs = (-(2**63), -1, 0, 2**63 - 2, 2**63 - 1)
    rows = [
        (day(date), seq)
        for date in ("1969-12-31", "1970-01-01", "9999-12-30", "9999-12-31")
        for seq in seqs
    ]
    keys_df = spark.createDataFrame(rows, "sale_date date, seq long").select(
        dates.date_seq_sort_key("sale_date")
    )
    keys = [key for (key,) in keys_df.collect()]
    assert keys == sorted(set(keys))


def test_nearest_hundredth_matches_python_round_on_ties_and_adjacent_floats(spark):
    ties = [step / 200 for step in range(-2001, 2001, 2)]
    inputs = [
        value
        for tie in ties
        for value in (math.nextafter(tie, -99), tie, math.nextafter(tie, 99))
    ]
    assert apply_column_function(
        spark, numbers.nearest_hundredth, "double", inputs
    ) == [round(value, 2) for value in inputs]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"яa\\;', max_size=6), min_size=2, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_csv_writer_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = apply_column_function(
        spark,
        lambda line: F.transform(text.split_fields(line), text.field_text),
        "string",
        lines,
    )
    assert parsed == [
        [field.strip(" ") or None for field in record] for record in records
    ]
