"""Date helpers for the planning calendar: half-month seasons and date ranges."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASONS_PER_YEAR = 24

# Demand curve day numbers are resolved against this non-leap year, so day 366 wraps to 1 January.
CURVE_YEAR_START = date(2019, 1, 1)


def half_month_season(day: Column | str) -> Column:
    """Return the season (1 to 24) of a date. The second half of a month starts on the 16th."""
    return F.month(day) * 2 - (F.dayofmonth(day) < 16).cast("int")


def all_seasons() -> Column:
    """Return an array of all season numbers, in order."""
    return F.sequence(F.lit(1), F.lit(SEASONS_PER_YEAR))


def day_of_year_to_date(day_of_year: Column) -> Column:
    """Convert a demand curve's 1-based day of year to a date."""
    return F.date_add(F.lit(CURVE_YEAR_START), day_of_year - 1)


def date_spine(first: Column, last: Column) -> Column:
    """Return all dates from `first` to `last` inclusive. A reversed range gives null, which explodes to no rows."""
    return F.when(first <= last, F.sequence(first, last))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, which is independent of the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_seq_sort_key(day: str) -> Column:
    """Build a decimal sort key that orders rows by date, then by `seq`, whose range is less than 10 ** 20.

    Ordering by a struct of the two forces a sort-based aggregation; a numeric key avoids the sort.
    """
    return F.expr(f"unix_date({day}) * {10**20}BD + seq")
