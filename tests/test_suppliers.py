"""Tests for supplier terms: merge rules, change file ingestion and failure recovery."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from shelfcast.plans.suppliers import (
    get_change_archive,
    supplier_state_merge,
    supplier_state_replay,
)
from shelfcast.storage.workspace import Workspace
from shelfcast.streaming.suppliers import stream_supplier_state
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.stops import stopped_before_saving


def make_change_file_row(
    operation: str, change_date: str, *lines: str, arrived: str = "2022-07-01"
) -> dict:
    return {
        "file_path": f"provider/1/{operation}/{change_date} 00:00:00.000000.csv",
        "body": "\n".join(["Item,Supplier", *lines]),
        "modified_at": datetime.fromisoformat(arrived),
    }


def test_merge_takes_latest_non_null_term_across_operations(spark, chain):
    changes = [
        make_change_file_row("insert", "2022-01-01", "1,a", "2,a", "3,a"),
        make_change_file_row("delete", "2022-01-02", "1,b", "3,a"),
        make_change_file_row("insert", "2022-01-03", "1,", "2,"),
    ]
    terms_df = supplier_state_merge(spark, chain(landing_files=changes))
    assert values(terms_df, "item_id", "supplier") == [(1, "b"), (2, None)]


def test_out_of_order_insert_restores_deleted_item_only_in_replay(spark, chain):
    late_insert = make_change_file_row(
        "insert", "2022-01-01", "1,a", arrived="2022-08-01"
    )
    data_dir = chain(
        landing_files=[make_change_file_row("delete", "2022-01-02", "1,"), late_insert]
    )
    assert values(supplier_state_replay(spark, data_dir), "item_id") == [1]
    assert supplier_state_merge(spark, data_dir).isEmpty()
    assert stream_supplier_state(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "table, after",
    [("supplier_terms", 1), ("supplier_terms", 0), ("supplier_changes", 1)],
)
def test_merge_recovers_from_failure_and_is_noop_without_new_files(
    spark, awkward_chain, out_dir, table, after
):
    with stopped_before_saving(table, after):
        supplier_state_replay(spark, awkward_chain, out_dir)
    supplier_state_replay(spark, awkward_chain, out_dir)
    paths_before = set(Path(out_dir).rglob("*"))
    terms_df = supplier_state_merge(spark, awkward_chain, out_dir)

    assert set(Path(out_dir).rglob("*")) == paths_before
    assert_same_rows(
        terms_df, get_expected_rows(awkward_chain, "supplier_state_replay")
    )
    archive_df = get_change_archive(Workspace(spark, out_dir)).read()
    assert_same_rows(
        archive_df, get_expected_rows(awkward_chain, "supplier_change_archive")
    )
