"""Order proposals: each store's requirements for the next two weeks, net of stock on hand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_seq_sort_key
from shelfcast.functions.numbers import snap_to_zero
from shelfcast.operators.forecast import HORIZON_DAYS
from shelfcast.operators.rows import SERIES_KEYS, union_by_name
from shelfcast.operators.suppliers import SUPPLIER_TERM_COLUMNS


def propose_orders(
    forecasts: DataFrame,
    usage: DataFrame,
    write_offs: DataFrame,
    stock: DataFrame,
    supplier_terms: DataFrame,
    run_date: date,
) -> DataFrame:
    """Propose an order per forecast series: two weeks of sales, production usage and write-offs, minus the latest stock.

    Production usage is projected at its latest daily rate, and write-offs are assumed to match the previous two weeks.
    Missing or negative usage, write-offs and stock count as 0. Series without supplier terms are kept with a null cost.

    The four inputs are unioned and aggregated together, which needs a single shuffle of one row per series and task.
    """
    in_lookback = F.col("use_date").between(
        run_date - timedelta(days=HORIZON_DAYS), run_date - timedelta(days=1)
    )
    combined = union_by_name(
        forecasts.select(*SERIES_KEYS, "prediction"),
        usage.select(*SERIES_KEYS, "use_date", "daily_qty"),
        write_offs.where(in_lookback).select(*SERIES_KEYS, "restated_qty"),
        stock.where(F.col("stock_date") < run_date),
    )
    qty_aggs = {
        "forecast_qty": F.sum("prediction"),
        "production_qty": F.max_by("daily_qty", "use_date") * HORIZON_DAYS,
        "write_off_qty": F.sum("restated_qty"),
        "stock_qty": F.max_by("stock_qty", date_seq_sort_key("stock_date")),
    }
    non_negative_aggs = (
        snap_to_zero(F.greatest(qty, F.lit(0.0))).alias(name)
        for name, qty in qty_aggs.items()
    )
    shortfall = F.expr(
        "greatest(forecast_qty + production_qty + write_off_qty - stock_qty, 0)"
    )
    return (
        combined.groupBy(*SERIES_KEYS)
        .agg(F.count("prediction").alias("forecast_days"), *non_negative_aggs)
        .where("forecast_days > 0")
        .select(*SERIES_KEYS, *qty_aggs, snap_to_zero(shortfall).alias("order_qty"))
        .join(
            supplier_terms.select(*SERIES_KEYS, *SUPPLIER_TERM_COLUMNS),
            list(SERIES_KEYS),
            "left",
        )
        .withColumn("order_cost", snap_to_zero(F.col("order_qty") * F.col("cost")))
    )
