"""Tests that the approximate reports stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import sales_reports
from shelfcast.plans import reports
from tests.comparison import run_sql, values
from tests.tables import read_table

EXACT_ACTIVE_ITEMS = """
WITH sold AS (
    SELECT store_id, item_id, date_trunc('month', sale_date)::date AS sale_month
    FROM daily_sales WHERE channel = 'till' AND qty > 0
)
SELECT m.store_id, m.sale_month, count(*) FILTER (s.sale_month = m.sale_month) AS till_rows,
       count(DISTINCT item_id) FILTER (s.sale_month = m.sale_month) AS in_month, count(DISTINCT item_id) AS in_quarter
FROM (SELECT DISTINCT store_id, sale_month FROM sold) m
JOIN sold s ON m.store_id = s.store_id AND s.sale_month BETWEEN m.sale_month - INTERVAL 2 MONTH AND m.sale_month
GROUP BY m.store_id, m.sale_month
"""


@pytest.mark.parametrize("data", ["sample_chain", "awkward_chain"])
def test_approx_quantiles_are_observed_values_within_rank_error(request, spark, data):
    data_dir = request.getfixturevalue(data)
    groups = (
        read_table(data_dir, "daily_sales")
        .to_pandas()
        .query("qty > 0")
        .groupby(["store_id", "channel"])
        .qty
    )
    report = reports.approx_demand_quantiles(spark, data_dir).collect()
    assert len(report) == groups.ngroups
    for row in report:
        sorted_qty = np.sort(groups.get_group((row.store_id, row.channel)))
        assert row.row_count == len(sorted_qty)
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = np.flatnonzero(sorted_qty == value) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_qty)).min()
                <= 0.001 * len(sorted_qty) + 1
            )


@pytest.mark.parametrize("data", ["sample_chain", "awkward_chain"])
def test_approx_distinct_item_counts_are_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = run_sql(data_dir, EXACT_ACTIVE_ITEMS).to_pandas()
    joined = (
        reports.approx_active_items(spark, data_dir)
        .toPandas()
        .merge(exact_counts, how="outer", validate="1:1")
    )
    for estimate, exact in [
        (joined.month_items, joined.in_month),
        (joined.quarter_items, joined.in_quarter),
    ]:
        assert ((estimate - exact).abs() <= np.maximum(0.05 * exact, 2)).all()


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    sales = spark.range(1, 300_001, numPartitions=16).selectExpr(
        "1L AS store_id",
        "'till' AS channel",
        "id AS item_id",
        "double(id * 7919 % 300000 + 1) AS qty",
    )
    sales = sales.withColumn(
        "sale_date", F.expr("add_months(DATE '2021-12-01', int(item_id % 3))")
    )
    [quantiles] = values(
        sales_reports.compute_quantity_quantiles(sales), "p50", "p90", "p99"
    )
    assert quantiles == pytest.approx((150_000, 270_000, 297_000), abs=301)
    assert values(
        sales_reports.estimate_active_item_counts(sales), "quarter_items"
    ) == pytest.approx([1e5, 2e5, 3e5], rel=0.05)
