"""Column expressions for sales channel quantities and stock counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel_quantities() -> dict[str, Column]:
    """Return expressions that pivot `qty` into one column per channel for summing, null for the other channels.

    Till rows are never null, so a null sum means there were no till rows. Online returns do not count as demand.
    """
    return {
        "till_qty": F.expr("CASE WHEN channel = 'till' THEN coalesce(qty, 0) END"),
        "markdown_qty": F.expr("CASE WHEN channel = 'markdown' THEN qty END"),
        "online_qty": F.expr("CASE WHEN channel = 'online' AND qty > 0 THEN qty END"),
    }


def net_quantity(till: Column, markdown: Column, online: Column) -> Column:
    """Compute full-price demand: till sales minus markdowns, plus online sales.

    Only the subtraction is floored at 0, so a day of returns without a markdown stays negative.
    """
    zero = F.lit(0.0)
    net_till_qty = F.when(till < markdown, zero).otherwise(till - markdown)
    return F.coalesce(net_till_qty, till, zero) + F.coalesce(online, zero)


def is_out_of_stock(stock_qty: Column | str) -> Column:
    """Return true where the stock count is null, zero or negative."""
    return F.coalesce(stock_qty, F.lit(0.0)) <= 0
