"""Real drop folders: listed in tasks, pruned before they are opened, and read by byte range. The files are made up."""

from __future__ import annotations

import io
import os
import subprocess
import sys
import tracemalloc
import zipfile
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from shelfcast.actions import run_concurrently
from shelfcast.plans import ingest, reports, suppliers
from shelfcast.plans.loads import get_forecast_files, get_published_forecast_table
from shelfcast.sources import file_systems, file_text
from shelfcast.sources.csv_feeds import FORECASTS, read_feed
from shelfcast.sources.drop_folders import list_drop_folder
from shelfcast.sources.feeds import Feeds
from shelfcast.sources.file_text import iter_range_chunks, read_text_chunks
from shelfcast.sources.xlsx import StorageError, read_columns
from shelfcast.storage.workspace import Workspace
from shelfcast.streaming.suppliers import stream_supplier_state
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.stops import stopped_before_saving
from tests.tables import (
    make_arrow_table,
    append_table_file,
    files,
    read_table,
    make_workbook,
)

FORECAST = "date,Item,prediction\n2022-09-05,7,2\n"


def write_landing_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        path = folder / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def make_fake_object_store(objects: dict[str, bytes], log: Path):
    """Connects to a flat store of keys, without real folders, that logs each request and the process that made it."""

    def record(request: str) -> None:
        with log.open("a") as lines:
            lines.write(f"{os.getpid()} {request}\n")

    def list_prefix(_, selector: fs.FileSelector) -> list[fs.FileInfo]:
        record(f"list {selector.base_dir}")
        prefix = f"{selector.base_dir}/"
        names = {
            prefix + key.removeprefix(prefix).partition("/")[0]
            for key in objects
            if key.startswith(prefix)
        }
        found = [
            fs.FileInfo(key, fs.FileType.File, mtime=0, size=len(objects[key]))
            for key in names & objects.keys()
        ]
        return found + [
            fs.FileInfo(name, fs.FileType.Directory) for name in names - objects.keys()
        ]

    def get(_, key: str) -> pa.BufferReader:
        record(f"get {key}")
        return pa.BufferReader(objects[key])

    def connect(bucket: str, _) -> tuple[fs.FileSystem, str]:
        served = {"get_file_info_selector": list_prefix, "open_input_file": get}
        unused = dict.fromkeys(fs.FileSystemHandler.__abstractmethods__)
        return (
            fs.PyFileSystem(type("Store", (fs.FileSystemHandler,), unused | served)()),
            bucket,
        )

    return connect


def read_logged_requests(log: Path) -> set[str]:
    processes, _, requests = zip(
        *(line.partition(" ") for line in log.read_text().splitlines())
    )
    assert str(os.getpid()) not in processes
    return set(requests)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.text("aя\r\n", min_size=1, max_size=40),
    st.integers(1, 50),
    st.integers(1, 9),
    st.sampled_from(["", "-sig"]),
)
def test_any_ranges_give_every_line_once_under_its_number(
    text, range_bytes, piece_bytes, mark
):
    data, read = text.encode(f"utf-8{mark}"), b""
    for start in range(0, len(data), range_bytes):
        bounds = (
            len(data),
            start,
            min(start + range_bytes, len(data)),
            data[:start].count(b"\n"),
        )
        for first_line, lines_before, piece in iter_range_chunks(
            io.BytesIO(data + b"late\n"), *bounds, piece_bytes
        ):
            assert (first_line.decode(), lines_before) == (
                text.partition("\n")[0],
                read.count(b"\n"),
            )
            assert read[-1:] in (b"", b"\n")
            read += piece
    assert read.decode() == text


def test_a_file_that_shrank_since_it_was_listed_fails_the_load():
    with pytest.raises(EOFError):
        list(iter_range_chunks(io.BytesIO(b"a\nb\n"), 9, 0, 9, 0))


def test_tiny_ranges_give_the_rows_and_refusals_of_whole_files(
    spark, chain, awkward_chain, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_text, "RANGE_BYTES", 61)
    monkeypatch.setattr(file_text, "PIECE_BYTES", 17)
    landed = read_table(awkward_chain, "landing_files").to_pylist()
    landed = [
        row
        for row in landed
        if row["file_path"] == str(Path(row["file_path"].lstrip("/")))
    ]
    data = write_landing_files(
        tmp_path, {row["file_path"]: row["body"] or "" for row in landed}
    )
    for job in (
        ingest.till_file_ingest,
        ingest.markdown_file_ingest,
        ingest.landing_quarantine,
    ):
        assert_same_rows(
            job(spark, data),
            get_expected_rows(chain(landing_files=landed), job.__name__),
        )


def test_one_long_file_is_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_text, "RANGE_BYTES", 20_000)
    lines = ["Item,DateFact", *(f"{number},2022-09-01" for number in range(2, 50_001))]
    data = write_landing_files(tmp_path, {"check/1/long.csv": "\r\n".join(lines)})
    pieces = read_text_chunks(Feeds(spark, data).landing())
    shares = values(
        pieces.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("text")).alias("share")
        ),
        "share",
    )
    assert max(shares) < sum(shares) / 3
    loaded = ingest.till_file_ingest(spark, data)
    assert loaded.agg(
        F.count("*"), F.count_if(F.expr("line_no = item_id"))
    ).first() == (49_999, 49_999)


def test_the_tasks_of_a_load_grow_in_number_with_its_bytes_and_not_in_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_text, "RANGE_BYTES", 500)
    monkeypatch.setattr(file_systems, "TASK_BYTES", 4000)
    monkeypatch.setattr(file_systems, "OPEN_BYTES", 0)
    feeds = Feeds(
        spark,
        write_landing_files(
            tmp_path,
            {f"check/{store}/a.csv": "123456789\n" * 4000 for store in (1, 2, 3)},
        ),
    )

    for stores in ([1], [1, 2, 3]):
        pieces = read_text_chunks(feeds.landing("check", stores=stores))
        by_task = pieces.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("text"))
        )
        sizes = [size for _, size in by_task.collect()]
        assert (len(sizes), sum(sizes)) == (10 * len(stores), 40_000 * len(stores))
        assert max(sizes) <= 2 * 4000


def test_a_crowded_mounted_folder_is_listed_without_being_held(spark, tmp_path):
    write_landing_files(
        tmp_path,
        {
            f"check/{count}/{number}.csv": ""
            for count in (50, 5000)
            for number in range(count)
        },
    )
    access = file_systems.FileAccess.of(spark)

    def peak_of_listing(count: int) -> int:
        tracemalloc.start()
        try:
            assert (
                sum(1 for _ in access.entries(f"file:{tmp_path}/landing/check/{count}"))
                == count
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    few = peak_of_listing(50)
    many = peak_of_listing(5000)
    assert many < few + 10 * 5000
    assert not list(access.entries(f"file:{tmp_path}/landing/missing"))


def test_one_stores_manifest_covers_every_feed_in_a_folder_as_in_a_table(
    spark, chain, tmp_path, monkeypatch
):
    own = ["check/1/a.csv", "provider/1/insert/b.csv", "stock/01/c.csv"]
    paths = [
        *own,
        "check/2/a.csv",
        "check/1.csv",
        "provider/2/insert/b.csv",
        "loose.csv",
    ]
    table = chain(landing_files=files(dict.fromkeys(paths, "x")))
    folder = write_landing_files(tmp_path, dict.fromkeys(paths, "x"))
    for data in (table, folder):
        assert (
            values(reports.landing_manifest(spark, data, stores=[1]), "file_path")
            == own
        )

    store = make_fake_object_store(
        {f"chain/in/{path}": b"x" for path in paths}, tmp_path / "log"
    )
    monkeypatch.setitem(file_systems.FILE_SYSTEMS, "s3a", store)
    assert (
        values(list_drop_folder(spark, "s3a://chain/in", stores=[1]), "file_path")
        == own
    )
    assert not [
        request for request in read_logged_requests(tmp_path / "log") if "/2" in request
    ]


def test_tasks_list_an_object_store_and_a_one_store_run_touches_no_other(
    spark, tmp_path, monkeypatch
):
    paths = [
        "predictions/57/a.csv",
        "predictions/057/_b.csv",
        "predictions/571/a.csv",
        "stock/57/a.csv",
    ]
    store = make_fake_object_store(
        {f"chain/in/{path}": FORECAST.encode() for path in paths}, tmp_path / "log"
    )
    monkeypatch.setitem(file_systems.FILE_SYSTEMS, "s3a", store)

    listing = list_drop_folder(spark, "s3a://chain/in/", [FORECASTS.folder], [57])
    assert values(read_feed(listing, FORECASTS), "store_id", "prediction") == [
        (57, 2),
        (57, 2),
    ]
    listed = {f"list chain/in/predictions{folder}" for folder in ("", "/57", "/057")}
    assert read_logged_requests(tmp_path / "log") == listed | {
        f"get chain/in/{path}" for path in paths[:2]
    }
    everything = values(
        list_drop_folder(spark, "s3a://chain/in"),
        "file_path",
        "size_bytes",
        "modified_at",
    )
    assert everything == [
        (path, len(FORECAST), datetime(1970, 1, 1)) for path in sorted(paths)
    ]


def test_jobs_open_only_the_files_that_they_load(spark, tmp_path, out_dir, monkeypatch):
    data = write_landing_files(tmp_path, {"mounted": ""})
    till = b"DateFact,Item\n2022-09-01,1"
    objects = {
        f"{data}/landing/predictions/{store}/a.csv": FORECAST.encode()
        for store in (1, 2)
    }
    append_table_file(tmp_path, "stores", make_arrow_table("stores", []))

    def opened_by(job, *arguments, **options) -> set[str]:
        log = tmp_path / f"log-{job.__name__}-{len(objects)}"
        monkeypatch.setitem(
            file_systems.FILE_SYSTEMS, "file", make_fake_object_store(objects, log)
        )
        assert job(spark, data, *arguments, **options).collect()
        return {
            request.partition("/landing/")[2]
            for request in read_logged_requests(log)
            if request.startswith("get")
        }

    for name in ("check/1/a.csv", "check/1/b.csv"):
        objects[f"{data}/landing/{name}"] = till
        assert opened_by(ingest.till_file_ingest, out_dir) == {name}
    assert opened_by(ingest.positive_forecasts, stores=[1]) == {"predictions/1/a.csv"}
    assert (
        opened_by(reports.landing_manifest)
        == opened_by(reports.forecast_freshness)
        == set()
    )


def test_one_store_is_caught_up_alone_and_the_others_files_go_on_waiting(
    spark, tmp_path, monkeypatch
):
    bodies = {
        "check/{}/a.csv": "DateFact,Item,Qnty\n2022-09-01,1,3\nno date,1,3",
        "markdown/{}/a.csv": "2022-09-01,1,9,8,1",
        "stock/{}/a.csv": "DateEnd,Item,StockQuantity\n2022-09-01,1,3",
        "price_history/{}/a.csv": "2022-09-01,1,9,1",
        "consumption/{}/a.csv": "DateFact,Item,Qnty,Type,CodeOperation\n2022-09-01,1,3,1,1",
        "provider/{}/insert/2022-09-01 00:00:00.000000.csv": "Item,Supplier\n1,A",
    }
    data = write_landing_files(tmp_path, {"mounted": ""})
    log = tmp_path / "log"
    objects = {
        f"{data}/landing/{path.format(store)}": bodies[path].encode()
        for path in bodies
        for store in (57, 571)
    }
    monkeypatch.setitem(
        file_systems.FILE_SYSTEMS, "file", make_fake_object_store(objects, log)
    )
    for name in ("daily_sales", "stock_levels", "price_history"):
        append_table_file(tmp_path, name, make_arrow_table(name, []))
    loads = (
        ingest.till_file_ingest,
        ingest.stock_file_upsert,
        ingest.price_file_upsert,
        ingest.landed_sales_rows,
    )
    loads += (
        ingest.consumption_file_ingest,
        suppliers.supplier_state_merge,
        suppliers.supplier_change_archive,
    )

    def stores_loaded(stores: list[int] | None) -> list[list[int]]:
        def run(job) -> list[int]:
            return values(
                job(spark, data, str(tmp_path / job.__name__), stores=stores),
                "store_id",
            )

        return list(run_concurrently(spark, *(partial(run, job) for job in loads)))

    lines = [2 if job is ingest.landed_sales_rows else 1 for job in loads]
    assert stores_loaded([57]) == [[57] * count for count in lines]
    assert values(
        ingest.markdown_file_ingest(spark, data, stores=[57]), "store_id"
    ) == [57]
    assert values(ingest.landing_quarantine(spark, data, stores=[57]), "file_path") == [
        "check/57/a.csv"
    ]
    assert not [
        request
        for request in read_logged_requests(log)
        if "/571" in request.partition("/landing/")[2]
    ]
    assert stores_loaded(None) == [[57] * count + [571] * count for count in lines]


def test_a_large_stores_published_forecast_is_read_by_many_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_text, "RANGE_BYTES", 20_000)
    out_dir = str(tmp_path / "the plans")
    columns = ("DATE '2022-09-05' AS date", "id AS Item", "1.5 AS prediction")
    forecasts = spark.range(1, 50_001).selectExpr(
        "IF(id = 1, 2L, 1L) AS store_id", *columns
    )
    get_published_forecast_table(Workspace(spark, out_dir)).replace(forecasts)
    published = get_forecast_files(Feeds(spark, tmp_path), out_dir)
    assert values(published, "store_id") == [1, 2]
    shares = (
        read_text_chunks(published)
        .groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("text")).alias("share"))
    )
    assert shares.agg(F.max("share") / F.sum("share")).first()[0] < 1 / 3
    lines = ingest.positive_forecasts(spark, tmp_path, stores=[1], published_in=out_dir)
    assert (
        values(lines, "line_no") == values(lines, "item_id") == list(range(2, 50_001))
    )


def test_a_stored_workbook_is_read_in_place_and_a_failing_storage_is_not_taken_for_damage():
    class Metered(io.BytesIO):
        allowance = 100_000

        def read(self, size: int = -1) -> bytes:
            self.allowance -= len(part := super().read(size))
            if self.allowance < 0:
                raise ConnectionResetError("the storage went away")
            return part

    content = io.BytesIO(make_workbook([["store"], [57]]))
    with zipfile.ZipFile(content, "a") as archive:
        archive.writestr("xl/media/photo.bmp", bytes(5_000_000))
    file = Metered(content.getvalue())
    assert list(read_columns(file, ["store"])) == [["57"]]
    for file.allowance in (0, 1000):
        with pytest.raises(StorageError):
            list(read_columns(file, ["store"]))


def test_damaged_workbooks_in_a_folder_are_passed_over(spark, tmp_path):
    whole = make_workbook([["Код объекта", "Формат"], [57, "Гурме"]])
    other = make_workbook([["Код объекта", "Формат"], [58, "Гурме"]])
    contents = (whole, b"", b"PK", other[:-30], other[200:], b"not a workbook" * 10)
    data = write_landing_files(
        tmp_path,
        {f"formats/{number}.xlsx": content for number, content in enumerate(contents)},
    )
    assert values(ingest.format_workbook_ingest(spark, data), "store_id") == [57]


def test_a_folder_behind_a_mount_table_is_loaded_together_with_a_table_of_files(
    spark, tmp_path
):
    write_landing_files(
        tmp_path, {"check/1/a.csv": "DateFact,Item,Qnty\n2022-09-01,1,3"}
    )
    append_table_file(
        tmp_path,
        "feed_files",
        make_arrow_table(
            "feed_files", files({"online/1/a.csv": "DateFact,Item\n2022-09-01,1"})
        ),
    )
    append_table_file(tmp_path, "daily_sales", make_arrow_table("daily_sales", []))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.chain.link./data", tmp_path.as_uri()
    )
    rows = ingest.landed_sales_rows(spark, "viewfs://chain/data")
    assert values(rows, "channel", "qty") == [("online", None), ("till", 3)]


def test_the_stream_consumes_the_files_of_the_batch_merge_and_one_change_writes_one_row(
    spark, tmp_path, out_dir
):
    def change(operation: str, day: int, *items: int) -> dict[str, str]:
        lines = "".join(f"\n{item},{operation} {day}" for item in items)
        return {
            f"provider/1/{operation}/2022-01-0{day} 00:00:00.000000.csv": f"Item,Supplier{lines}"
        }

    def written(table: str) -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(out_dir, table).glob("version=*/**/*.parquet")
        )

    data = write_landing_files(
        tmp_path,
        change("insert", 1, *range(1, 41))
        | change("_undo", 2, 1)
        | change(".undo", 2, 2),
    )
    with stopped_before_saving("live_supplier_terms", after=1):
        stream_supplier_state(spark, data, out_dir, files_per_batch=2)
    assert values(stream_supplier_state(spark, data, out_dir), "item_id") == list(
        range(3, 41)
    )

    tables = ("live_supplier_terms", "last_supplier_changes", "supplier_changes")
    before = list(map(written, tables))
    write_landing_files(tmp_path, change("delete", 3, 40))
    assert_same_rows(
        stream_supplier_state(spark, data, out_dir),
        suppliers.supplier_state_merge(spark, data),
    )
    assert list(map(written, tables)) == [rows + 1 for rows in before]
    archive = suppliers.get_change_archive(Workspace(spark, out_dir)).read()
    assert_same_rows(archive, suppliers.supplier_change_archive(spark, data))


def test_workers_need_no_copy_of_the_package(tmp_path):
    formats = make_workbook([["Код объекта", "Формат"], [57, "Гурме"]])
    data = write_landing_files(
        tmp_path, {"predictions/1/_a.csv": FORECAST, "formats/a.xlsx": formats}
    )
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from shelfcast.jobs import JOBS
from shelfcast.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
jobs = ("landing_manifest", "positive_forecasts", "format_workbook_ingest")
print([JOBS[job](spark, {data!r}).count() for job in jobs])
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    run = subprocess.run(
        [sys.executable, "-c", script],
        cwd=data,
        env=environment,
        capture_output=True,
        timeout=300,
    )
    assert run.stdout.split(b"\n")[-2:] == [b"[2, 1, 1]", b""], run.stderr[-2000:]
