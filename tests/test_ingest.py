"""Tests for ingesting CSV feeds, workbooks and exports. The malformed lines and files are synthetic."""

from __future__ import annotations

import html
import io
import os
import re
import tracemalloc
import zipfile
from datetime import datetime
from pathlib import Path

import pytest

from shelfcast.plans import ingest, reports, suppliers
from shelfcast.sources import csv_feeds, file_text
from shelfcast.sources.feeds import Feeds
from shelfcast.sources.promo_exports import read_promo_exports
from shelfcast.sources.xlsx import read_columns
from shelfcast.streaming.suppliers import stream_supplier_state
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.tables import (
    make_arrow_table,
    day,
    append_table_file,
    files,
    read_table,
    make_workbook,
)


def test_each_line_is_loaded_or_quarantined_with_its_first_error(spark, chain):
    lines = [
        "Qnty,Till,Item,DateFact",
        '"2.5","a,b", 7.0 ,2022-01-31',
        "",
        "1,a,7",
        "x,a,-7,x",
        "x,a,7,2022-02-31",
        '"1,5",a,7,2022-01-31',
        ",,7,2022-01-31",
    ]
    data_dir = chain(
        landing_files=files(
            {"check/57/a.csv": "\r\n".join(lines), "check/57x/a.csv": "\n".join(lines)}
        )
    )
    loaded = values(
        ingest.till_file_ingest(spark, data_dir),
        "line_no",
        "store_id",
        "item_id",
        "qty",
        "price_base",
    )
    assert loaded == [(2, 57, 7, 2.5, None), (8, 57, 7, None, None)]
    assert values(
        ingest.landing_quarantine(spark, data_dir), "line_no", "reason", "line"
    ) == [
        (0, "bad_path", None),
        (4, "field_count", lines[3]),
        (5, "bad_item", lines[4]),
        (6, "bad_date", lines[5]),
        (7, "bad_number", lines[6]),
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.till_file_ingest,
        ingest.landing_quarantine,
        suppliers.supplier_change_archive,
        ingest.stock_file_upsert,
    ],
)
def test_overlapping_incremental_loads_match_full_load(
    spark, chain, awkward_chain, out_dir, job
):
    landing_rows = read_table(awkward_chain, "landing_files").to_pylist()
    stock_rows = read_table(awkward_chain, "stock_levels").to_pylist()
    job(
        spark,
        chain(landing_files=landing_rows[60:], stock_levels=stock_rows[:5000]),
        out_dir,
    )
    result_df = job(
        spark, chain(landing_files=landing_rows[:120], stock_levels=stock_rows), out_dir
    )
    assert_same_rows(result_df, get_expected_rows(awkward_chain, job.__name__))


@pytest.mark.parametrize(
    "table, feed, body, measures",
    [
        (
            "price_history",
            csv_feeds.PRICE_HISTORY,
            "2022-01-31,7,9.5,3\nx,7,1,1",
            [9.5, 3],
        ),
        (
            "consumption",
            csv_feeds.CONSUMPTION,
            "Item,Type,CodeOperation,Qnty,DateFact\n7,2,1,4,2022-01-31",
            [4, 2, 1],
        ),
        (
            "write_off_coefs",
            csv_feeds.WRITE_OFF_COEFS,
            "date,item_id,coef\n2022-01-31,7.0,1.25\n",
            [1.25],
        ),
    ],
)
def test_parsed_feed_matches_table_schema(spark, chain, table, feed, body, measures):
    feeds = Feeds(spark, chain(landing_files=files({f"{feed.folder}/57/a.csv": body})))
    table_df = feeds.table(table).drop("seq")
    parsed_df = csv_feeds.read_feed(feeds.table("landing_files"), feed).select(
        table_df.columns
    )
    assert parsed_df.dtypes == table_df.dtypes
    assert parsed_df.collect() == [(57, 7, day("2022-01-31"), *measures)]


def test_splitting_large_files_preserves_rows(spark, awkward_chain, monkeypatch):
    monkeypatch.setattr(file_text, "LINES_TOGETHER", 2)
    assert_same_rows(
        ingest.till_file_ingest(spark, awkward_chain),
        get_expected_rows(awkward_chain, "till_file_ingest"),
    )


def test_forecast_store_filter_does_not_match_on_id_prefix(spark, chain):
    body = "date,Item,prediction\n2022-01-01,1,2\n2022-01-02,1,0\n"
    data_dir = chain(
        landing_files=files(
            {"predictions/57/a.csv": body, "predictions/571/a.csv": body}
        )
    )
    assert values(
        ingest.positive_forecasts(spark, data_dir, stores=[57]),
        "store_id",
        "prediction",
    ) == [(57, 2)]


@pytest.mark.parametrize("shared_strings", [True, False])
def test_workbook_ingest_reads_by_header_and_skips_corrupt_files(
    spark, chain, shared_strings
):
    rows = [
        ["Формат", "Город", "Код объекта"],
        ["Premium2 Москва", None, 1],
        ["Premium2 Москва", "Юг", "001"],
        [None, "Юг", 2.0],
        ["Гурме ", None, "3"],
        ["Все", None, 4],
        *(["Гурме", None, code] for code in (5.5, "6.0", "семь", True, None)),
    ]
    other_workbook = make_workbook([["Код объекта", "Формат"], [8, "Гурме"]])
    workbooks = {
        "formats/a.xlsx": make_workbook(rows, shared_strings),
        "formats/no formats.xlsx": make_workbook(
            [["Код объекта"], [9]], shared_strings
        ),
        "formats/torn.xlsx": other_workbook[:-40],
        "formats/garbled.xlsx": other_workbook[:60] + bytes(40) + other_workbook[100:],
        "formats/empty.xlsx": b"",
        "formats/none.xlsx": None,
        "formats/old/a.xlsx": other_workbook,
    }
    data_dir = chain(
        landing_files=[
            {"file_path": path, "workbook": content}
            for path, content in workbooks.items()
        ]
    )
    assert values(
        ingest.format_workbook_ingest(spark, data_dir),
        "store_id",
        "format_name",
        "base_format",
    ) == [
        (1, "Premium2 Москва", "Premium2"),
        (2, None, None),
        (3, "Гурме ", None),
        (9, None, None),
    ]


@pytest.mark.parametrize("shared_strings", [True, False])
def test_reading_large_sheet_uses_bounded_memory(shared_strings):
    def measure_peak_memory(n_rows: int) -> int:
        content = make_workbook(
            [["Код", "Заметка"], *([n, f"{n} " * 100] for n in range(n_rows))],
            shared_strings,
        )
        tracemalloc.start()
        total = sum(int(code) for code, _ in read_columns(content, ["Код", "Формат"]))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert total == sum(range(n_rows))
        return peak

    assert 1.5 * measure_peak_memory(1000) > measure_peak_memory(12_000)


def test_truncated_sheet_returns_no_partial_results():
    valid_archive = zipfile.ZipFile(
        io.BytesIO(make_workbook([["Код"], *([n] for n in range(5000))]))
    )
    corrupt_buffer = io.BytesIO()
    with zipfile.ZipFile(corrupt_buffer, "w") as archive:
        for name in valid_archive.namelist():
            archive.writestr(
                name,
                valid_archive.read(name)[
                    : -40 if name.endswith("sheet2.xml") else None
                ],
            )
    assert list(read_columns(corrupt_buffer.getvalue(), ["Код"])) == []


def test_sample_workbook_ingest_matches_regex_reference_parser(spark, sample_chain):
    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<.*?>", "", markup))

    expected = set()
    for content in (
        read_table(sample_chain, "landing_files")["workbook"].drop_null().to_pylist()
    ):
        archive = zipfile.ZipFile(io.BytesIO(content))
        shared_strings = re.findall(
            "<si>(.*?)</si>", archive.read("xl/sharedStrings.xml").decode()
        )
        header, *rows = [
            {
                column: extract_text(
                    shared_strings[int(extract_text(value))]
                    if 't="s"' in attrs
                    else value
                )
                for column, attrs, value in re.findall(
                    r'<c r="([A-Z]+)\d+"(.*?)>(.*?)</c>', row
                )
            }
            for row in re.findall(
                "<row.*?</row>", archive.read("xl/worksheets/sheet1.xml").decode()
            )
        ]
        records = [
            {header[column]: value for column, value in row.items()} for row in rows
        ]
        expected |= {
            (int(row["Код объекта"]), row.get("Формат"))
            for row in records
            if "Код объекта" in row
        }
    pairs = values(
        ingest.format_workbook_ingest(spark, sample_chain), "store_id", "format_name"
    )
    assert len(pairs) == len(set(pairs)) > 100
    assert set(pairs) == {pair for pair in expected if pair[1] != "Все"}


def test_drop_folder_can_replace_landing_table(spark, tmp_path: Path):
    contents = {
        "provider/57/insert/2022-03-13 02:30:00.000001.csv": "Item,Supplier\n7,Луч\n".encode(
            "utf-8-sig"
        ),
        "formats/все 100%+.xlsx": make_workbook(
            [["Код объекта", "Формат"], [57, "Гурме"]]
        ),
    }
    data_dir = tmp_path / "drop folder"
    for name, content in contents.items():
        path = data_dir / "landing" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (0, 86400))
    manifest = values(
        reports.landing_manifest(spark, str(data_dir)), "file_path", "modified_at"
    )
    assert manifest == [(name, datetime(1970, 1, 2)) for name in sorted(contents)]
    assert values(
        ingest.format_workbook_ingest(spark, str(data_dir)), "store_id", "base_format"
    ) == [(57, "Гурме")]
    for job in (suppliers.supplier_change_archive, stream_supplier_state):
        changes = values(
            job(spark, str(data_dir)), "item_id", "supplier", "change_time"
        )
        assert changes == [(7, "Луч", datetime(2022, 3, 13, 2, 30, 0, 1))]


def test_tasks_list_and_read_hidden_and_empty_files_in_mounted_folder(
    spark, tmp_path: Path
):
    contents = {
        ".top": "one",
        "a b/_10:30%20.csv": "два",
        "a b/empty.csv": "",
        "a b/plain.csv": "3",
        "_old/x": "4",
    }
    for name, content in contents.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
        os.utime(path, ns=(0, 1_600_000_000_123_456_789))
    listing_df = Feeds(spark, str(tmp_path)).landing()
    chunks_df = file_text.read_text_chunks(listing_df).select("file_path", "text")
    actual = values(
        listing_df.join(chunks_df, "file_path", "left").fillna(""),
        "file_path",
        "text",
        "seq",
    )
    assert actual == [
        (name, content, 1_600_000_000_123_000)
        for name, content in sorted(contents.items())
    ]


def test_jobs_list_and_load_empty_and_hidden_files_in_drop_folder(
    spark, tmp_path: Path, out_dir
):
    csv_template = "DateFact,Item,Qnty\n2022-09-01,7,{}\n"
    contents = {
        "check/57/a.csv": csv_template.format(1),
        "check/57/_a.csv": csv_template.format(2),
        "check/57/.a.csv": csv_template.format(3),
        "check/_old/a.csv": csv_template.format(4),
        "predictions/57/empty.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_text(content)
    append_table_file(
        tmp_path,
        "stores",
        make_arrow_table("stores", [{"store_id": 57, "forecast_on": True}]),
    )
    data_dir = str(tmp_path)
    manifest = values(
        reports.landing_manifest(spark, data_dir), "file_path", "size_bytes"
    )
    assert manifest == [
        (name, len(content)) for name, content in sorted(contents.items())
    ]
    assert values(reports.forecast_freshness(spark, data_dir), "status") == ["fresh"]
    assert values(
        ingest.landing_quarantine(spark, data_dir), "file_path", "reason"
    ) == [("check/_old/a.csv", "bad_path")]
    assert values(ingest.till_file_ingest(spark, data_dir, out_dir), "qty") == [1, 2, 3]
    (tmp_path / "landing/check/57/b.csv").write_text(csv_template.format(5))
    assert values(ingest.till_file_ingest(spark, data_dir, out_dir), "qty") == [
        1,
        2,
        3,
        5,
    ]


def test_promo_exports_are_read_by_position_and_invalid_dates_become_null(
    spark, tmp_path: Path
):
    (tmp_path / "legacy.csv").write_text(
        ' Удар ;скоро;2020-01-05;7;57;100;80\n"a;b";2020-01-01;нет;8;57;;1\n', "utf-8"
    )
    (tmp_path / "current.csv").write_text(
        "57,9,2,2020-02-01 00:00:00,2020-02-05,100,70,007,2020-01-30 10:00:00\n"
        "57,10,2,1969-12-31 23:59:59.999999999,2020-02-05,100,70,8,2020-01-30 10:00:00\n"
    )
    exports_df = read_promo_exports(
        spark, str(tmp_path / "legacy.csv"), str(tmp_path / "current.csv")
    )
    assert values(
        exports_df, "item_id", "feed", "promo_label", "date_begin", "date_end", "doc_id"
    ) == [
        (7, "legacy", " Удар ", None, day("2020-01-05"), None),
        (8, "legacy", "a;b", day("2020-01-01"), None, None),
        (9, "current", None, day("2020-02-01"), day("2020-02-05"), "007"),
    ]
