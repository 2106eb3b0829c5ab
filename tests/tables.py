"""Helpers for building small input tables for tests. Columns omitted from a row default to null."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import TABLE_SCHEMAS

day = date.fromisoformat

INBOX_HEADER = "store_id,Item,PromoTypeCode,DateBegin,DateEnd,SalePriceBeforePromo,SalePriceTimePromo,doc_id"


def make_date_range(first: str, num_days: int) -> list[date]:
    return [day(first) + timedelta(days=offset) for offset in range(num_days)]


def make_sales_rows(
    first: str, quantities: Sequence[float | None], **columns
) -> list[dict]:
    """Build till sales rows for item 1 in store 1 on consecutive days, with `columns` overriding the defaults."""
    defaults = {"channel": "till", "store_id": 1, "item_id": 1, "price_base": 100.0}
    dates = make_date_range(first, len(quantities))
    return [
        defaults | {"sale_date": sale_date, "qty": qty} | columns
        for sale_date, qty in zip(dates, quantities)
    ]


def make_promotion_rows(first: str, num_days: int, **columns) -> list[dict]:
    """Build the calendar rows for one promotion of item 1 in store 1."""
    defaults = {
        "store_id": 1,
        "item_id": 1,
        "promo_type": 5,
        "price_before": 100.0,
        "price_promo": 80.0,
        "doc_id": "A",
    }
    dates = enumerate(make_date_range(first, num_days), 1)
    return [
        defaults | {"promo_date": promo_date, "promo_day": promo_day} | columns
        for promo_day, promo_date in dates
    ]


def document(begin: str, end: str, **columns) -> dict:
    """Build an inbox promotion document row for item 1 in store 1."""
    defaults = {
        "feed": "inbox",
        "batch_no": 1,
        "store_id": 1,
        "item_id": 1,
        "promo_code": 2,
        "doc_id": "A",
    }
    return (
        defaults
        | {
            "begin_text": begin,
            "date_end": day(end),
            "price_before": 100.0,
            "price_promo": 70.0,
        }
        | columns
    )


def counts(first: str, quantities: Sequence[float | None], item: int = 1) -> list[dict]:
    """Build stock level rows for an item in store 1 on consecutive days."""
    dates = make_date_range(first, len(quantities))
    return [
        {"store_id": 1, "item_id": item, "stock_date": d, "stock_qty": qty}
        for d, qty in zip(dates, quantities)
    ]


def files(bodies: dict[str, str]) -> list[dict]:
    """Build drop folder file rows from a mapping of path to file content."""
    return [
        {"file_path": path, "body": body, "modified_at": datetime(2022, 9, 1)}
        for path, body in bodies.items()
    ]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. `seq` defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [{"seq": seq, **row} for seq, row in enumerate(rows, 1)], schema
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def append_table_file(folder: Path, name: str, table: pa.Table) -> Path:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(table, path)
    return path


def read_table(folder: Path | str, name: str) -> pa.Table:
    return pq.read_table(Path(folder, f"{name}.parquet"))


def make_workbook(rows: Sequence[Sequence], shared_strings: bool = True) -> bytes:
    """Build an .xlsx file with `rows` in its first sheet, which is not the first worksheet part in the archive."""
    string_table: list[str] = []

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        runs = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        string_table.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{row_num}">{"".join(render_cell(f"{letter}{row_num}", value) for letter, value in zip("ABCDEF", row))}</row>'
        for row_num, row in enumerate(rows, 1)
    )
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_ns} xmlns:r="{rels_ns}"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
        "</workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_ns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_ns}>{''.join(string_table)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
