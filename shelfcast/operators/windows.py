"""Window helpers partitioned by series.

A window sorts all rows of a series in a single task. Reduce a feed to one row per series and day before applying
one, so that the partition size is bounded by the number of days, however many rows the feed has for that series.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.rows import SERIES_KEYS, order_keys_item_first


def series_window(*order_cols: Column | str) -> WindowSpec:
    """Return a window partitioned by series and ordered by `order_cols`, if any."""
    return Window.partitionBy(*order_keys_item_first(SERIES_KEYS)).orderBy(*order_cols)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame over the whole partition. The ordering is kept to share a sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def fill_forward_backward(column: Column | str, window: WindowSpec) -> Column:
    """Forward-fill nulls in `column`, then backward-fill any leading nulls."""
    forward_filled = F.last(column, ignorenulls=True).over(cumulative_frame(window))
    return F.coalesce(
        forward_filled, F.first(column, ignorenulls=True).over(unbounded_frame(window))
    )
