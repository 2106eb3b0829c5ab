"""Tests that files are processed exactly once and their rows reach downstream jobs. All files are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfcast.plans import ingest, items, promotions, suppliers
from shelfcast.storage.workspace import Workspace
from tests.comparison import values
from tests.stops import stopped_before_saving
from tests.tables import INBOX_HEADER, day, files, make_sales_rows

POS_CSV_TEMPLATE = "DateFact,Item,Qnty\n2022-09-01,{},1"
CHANGE_PATH_TEMPLATE = "provider/1/insert/2022-01-0{} 00:00:00.000000.csv"


@pytest.mark.parametrize(
    "job, table, path, body, column",
    [
        (
            ingest.till_file_ingest,
            "till_lines",
            "check/1/{}.csv",
            POS_CSV_TEMPLATE,
            "item_id",
        ),
        (
            ingest.landed_sales_rows,
            "loaded_daily_sales",
            "online/1/{}.csv",
            POS_CSV_TEMPLATE,
            "item_id",
        ),
        (
            ingest.consumption_file_ingest,
            "loaded_consumption",
            "consumption/1/{}.csv",
            POS_CSV_TEMPLATE,
            "item_id",
        ),
        (
            ingest.stock_file_upsert,
            "loaded_stock_levels",
            "stock/1/{}.csv",
            "DateEnd,Item\n2022-09-01,{}",
            "item_id",
        ),
        (
            ingest.price_file_upsert,
            "loaded_price_history",
            "price_history/1/{}.csv",
            "2022-09-01,{},5,3.0",
            "item_id",
        ),
        (
            ingest.landing_quarantine,
            "landing_quarantine",
            "markdown/1/{}.csv",
            "{}",
            "line",
        ),
        (
            suppliers.supplier_change_archive,
            "supplier_changes",
            CHANGE_PATH_TEMPLATE,
            "Item\n{}",
            "item_id",
        ),
        (
            suppliers.supplier_state_merge,
            "supplier_terms",
            CHANGE_PATH_TEMPLATE,
            "Item\n{}",
            "item_id",
        ),
    ],
)
def test_load_parses_only_new_files_and_recovers_from_failure(
    spark, chain, out_dir, job, table, path, body, column
):
    def load(*contents: str) -> list[int]:
        landing_rows = files(
            {path.format(index): content for index, content in enumerate(contents, 1)}
        )
        return list(
            map(
                int,
                values(job(spark, chain(landing_files=landing_rows), out_dir), column),
            )
        )

    # Change the contents of already processed files so that any reprocessing shows up in the output.
    assert load(body.format(1), "") == [1]
    with stopped_before_saving(table):
        load(*map(body.format, (91, 92, 3)))
    assert load(*map(body.format, (91, 92, 3))) == [1, 3]
    paths_before = set(Path(out_dir).rglob("*"))
    assert load(*map(body.format, (91, 92, 93))) == [1, 3]
    assert set(Path(out_dir).rglob("*")) == paths_before


def test_ingested_sales_continue_seq_in_arrival_order(spark, chain):
    data_dir = chain(
        daily_sales=make_sales_rows("2022-08-01", [1, 1]),
        landing_files=files(
            {
                "markdown/1/a.csv": "2022-09-01,7,100,60,2\nx",
                "check/1/a.csv": POS_CSV_TEMPLATE.format(7),
            }
        ),
    )
    assert values(
        ingest.landed_sales_rows(spark, data_dir),
        "seq",
        "channel",
        "qty",
        "price_base",
        "sum_total",
    ) == [
        (3, "markdown", 2, 100, 120),
        (4, "till", 1, None, None),
    ]
    markdowns_df = ingest.markdown_file_ingest(spark, data_dir)
    assert values(markdowns_df, "line_no", "price_normal", "price", "qty") == [
        (1, 100, 60, 2)
    ]


def test_calendar_is_built_from_exports_and_updated_incrementally_from_inbox(
    spark, chain, out_dir
):
    def load_calendar(bodies: dict[str, str], **kwargs) -> list[tuple]:
        data_dir = chain(stores=[{"store_id": 1}], feed_files=files(bodies))
        calendar_df = promotions.promo_files_to_calendar(
            spark, data_dir, out_dir, **kwargs
        )
        rows = values(calendar_df, "promo_date", "doc_id", "promo_type")
        return [(date.day, *rest) for date, *rest in rows]

    bodies = {
        "promo_legacy/a.csv": "удар;2022-09-01;2022-09-02;1;1;100;80\n удар;2022-09-09;2022-09-09;1;1;100;80",
        "promo_current/a.csv": "1,1,12.0,2022-09-02,2022-09-03,100,70,B,",
        "promo_inbox/a.csv": f"{INBOX_HEADER}\n1,1,4,2022-09-05,2022-09-05,100,60,C",
    }
    assert load_calendar(bodies) == [
        (1, "0", 5),
        (2, "B", 1),
        (3, "B", 1),
        (5, "C", 7),
        (9, "0", None),
    ]
    cancellation = {"promo_inbox/b.csv": f"{INBOX_HEADER}\n1,-1,,,,,,B"}
    with stopped_before_saving("file_promo_calendar"):
        load_calendar(cancellation, inbox_only=True)
    assert load_calendar(cancellation, inbox_only=True) == [
        (1, "0", 5),
        (5, "C", 7),
        (9, "0", None),
    ]


def test_republishing_overwrites_only_selected_store_partitions(spark, chain, out_dir):
    def publish(name: str, **kwargs) -> list[tuple]:
        listings = [
            {"edition": "known", "store_id": store, "item_id": 1, "item_name": name}
            for store in (1, 2)
        ]
        published_df = items.store_folder_overwrite(
            spark, chain(assortment=listings), out_dir, **kwargs
        )
        return values(published_df, "store_id", "item_name")

    publish("old")
    folders_before = (
        Workspace(spark, out_dir).table("published_assortment").current_folders([2])
    )
    assert publish("new", stores=[1]) == [(1, "new"), (2, "old")]
    assert (
        Workspace(spark, out_dir).table("published_assortment").current_folders([2])
        == folders_before
    )
