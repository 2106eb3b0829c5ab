"""Tests that streaming results do not depend on input order, batch boundaries or restarts."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.plans.suppliers import get_change_archive
from shelfcast.storage.workspace import Workspace
from shelfcast.streaming import runner, sales, stock, suppliers
from shelfcast.streaming.promotions import stream_promo_calendar
from tests.comparison import assert_same_rows, get_expected_rows
from tests.stops import stopped_before_saving
from tests.tables import (
    make_arrow_table,
    counts,
    append_table_file,
    make_promotion_rows,
    read_table,
)
from tests.tables import make_sales_rows as till_rows

# (streaming job, source table, output table)
STREAMS = [
    (sales.stream_net_daily_sales, "daily_sales", "net_daily_sales"),
    (sales.stream_recent_demand, "daily_sales", "recent_demand"),
    (sales.stream_promo_sales, "daily_sales", "promo_sales"),
    (stock.stream_latest_stock, "stock_levels", "latest_stock"),
    (suppliers.stream_supplier_state, "landing_files", "live_supplier_terms"),
]


@pytest.mark.parametrize("job, source, table", STREAMS)
def test_out_of_order_input_with_restart_matches_batch_result(
    spark, awkward_chain, tmp_path, out_dir, job, source, table
):
    rows = read_table(awkward_chain, source)
    chunks = [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(rows.num_rows), 3
        )
    ]
    append_table_file(
        tmp_path, "promo_calendar", read_table(awkward_chain, "promo_calendar")
    )
    for chunk in chunks[:2]:
        append_table_file(tmp_path, source, chunk)
    with stopped_before_saving(table, after=1):
        job(spark, str(tmp_path), out_dir, files_per_batch=1)

    append_table_file(tmp_path, source, rows.slice(0, 0))
    append_table_file(tmp_path, source, chunks[2])
    result_df = job(spark, str(tmp_path), out_dir, files_per_batch=1)
    assert_same_rows(result_df, get_expected_rows(awkward_chain, job.__name__))
    if source == "landing_files":
        archive_df = get_change_archive(Workspace(spark, out_dir)).read()
        assert_same_rows(
            archive_df, get_expected_rows(awkward_chain, "supplier_change_archive")
        )


def test_replay_of_saved_but_uncheckpointed_batch_is_idempotent(
    spark, awkward_chain, out_dir
):
    original_catch_up = runner.catch_up

    def failing_catch_up(stream_df, checkpoint_dir, process_batch):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        original_catch_up(stream_df, checkpoint_dir, process_batch_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(runner, "catch_up", failing_catch_up)
        sales.stream_net_daily_sales(spark, awkward_chain, out_dir)
    resumed_df = sales.stream_net_daily_sales(spark, awkward_chain, out_dir)
    assert_same_rows(
        resumed_df, get_expected_rows(awkward_chain, "stream_net_daily_sales")
    )


def test_late_file_with_old_modification_time_is_processed(
    spark, awkward_chain, tmp_path, out_dir
):
    rows = read_table(awkward_chain, "stock_levels")
    append_table_file(tmp_path, "stock_levels", rows.slice(100))
    stock.stream_latest_stock(spark, str(tmp_path), out_dir)
    os.utime(
        append_table_file(tmp_path, "stock_levels", rows.slice(0, 100)), (0, 86400)
    )
    latest_stock_df = stock.stream_latest_stock(spark, str(tmp_path), out_dir)
    assert_same_rows(
        latest_stock_df, get_expected_rows(awkward_chain, "stream_latest_stock")
    )


@pytest.mark.parametrize("job, source, table", STREAMS[:4])
def test_single_row_batch_writes_only_one_row(
    spark, awkward_chain, tmp_path, out_dir, job, source, table
):
    late_rows = {
        "daily_sales": till_rows("2020-01-01", [5]),
        "stock_levels": counts("2020-01-01", [5]),
    }[source]
    append_table_file(
        tmp_path, "promo_calendar", read_table(awkward_chain, "promo_calendar")
    )
    append_table_file(
        tmp_path,
        "promo_calendar",
        make_arrow_table("promo_calendar", make_promotion_rows("2020-01-01", 1)),
    )
    append_table_file(tmp_path, source, read_table(awkward_chain, source))
    physical_row_counts = []
    for _ in range(2):
        append_table_file(tmp_path, source, make_arrow_table(source, late_rows))
        job(spark, str(tmp_path), out_dir)
        physical_row_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in Path(out_dir, table).rglob("*.parquet")
            )
        )
    assert physical_row_counts[1] - 1 == physical_row_counts[0] > 50
    assert (
        Workspace(spark, out_dir).table(table).read().count() == physical_row_counts[0]
    )


@pytest.mark.parametrize("data", ["awkward_chain", "small_chain"])
def test_promo_calendar_stream_matches_sequential_batch_updates(
    request, spark, chain, tmp_path, out_dir, data
):
    data_dir = request.getfixturevalue(data)
    documents = read_table(data_dir, "promo_docs")
    expected = read_table(data_dir, "promo_calendar")
    batch_numbers = sorted(pc.unique(documents["batch_no"]).drop_null().to_pylist())
    for batch_no in batch_numbers:
        batch_documents = documents.filter(pc.field("batch_no") == batch_no).to_pylist()
        expected = get_expected_rows(
            chain(promo_calendar=expected.to_pylist(), promo_docs=batch_documents),
            "updated_calendar",
        )

    for table_name in ("promo_calendar", "assortment"):
        append_table_file(tmp_path, table_name, read_table(data_dir, table_name))
    is_last_batch = pc.equal(documents["batch_no"], batch_numbers[-1]).fill_null(False)
    append_table_file(
        tmp_path, "promo_docs", documents.filter(pc.invert(is_last_batch))
    )
    with stopped_before_saving("promo_calendar", after=1):
        stream_promo_calendar(spark, str(tmp_path), out_dir)
    append_table_file(tmp_path, "promo_docs", documents.filter(is_last_batch))
    stream_promo_calendar(spark, str(tmp_path), out_dir)

    journal_paths = set(Path(out_dir).glob("*/_journal/*"))
    assert_same_rows(
        stream_promo_calendar(spark, str(tmp_path), out_dir),
        expected.drop_columns("seq"),
    )
    assert set(Path(out_dir).glob("*/_journal/*")) == journal_paths
    known_assortment_df = (
        Workspace(spark, out_dir).store_table("known_assortment").read().drop("seq")
    )
    assert_same_rows(
        known_assortment_df, get_expected_rows(data_dir, "assortment_refresh")
    )
