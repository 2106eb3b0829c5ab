"""Streaming parser for the first sheet of an .xlsx workbook. Runs in Spark tasks using only the standard library."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree

# Errors raised while parsing the zip archive, XML or cell values of a corrupt, encrypted or non-xlsx file.
_UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# A cell's text, or its index in the workbook's shared string table.
CellValue = str | int


class StorageError(Exception):
    """An I/O error while reading a workbook. Unlike a corrupt file, this fails the task so that Spark retries it."""


def read_columns(
    workbook: bytes | BinaryIO, headers: Sequence[str]
) -> Iterator[list[str | None]]:
    """Iterate over the data rows, returning the `headers` columns as strings. An unreadable workbook yields no rows.

    The sheet is streamed twice. The first pass detects corruption before any row is yielded and collects the shared
    strings used by the selected columns. Only those and one row are held in memory; an open file is read in place.
    """
    source = (
        io.BytesIO(workbook)
        if isinstance(workbook, bytes)
        else _StorageFileWrapper(workbook)
    )
    try:
        sheet = _FirstSheetReader(zipfile.ZipFile(source))
        header_to_column = sheet.columns_by_header()
        columns = [header_to_column.get(name) for name in headers]
        strings = sheet.shared_strings(
            cell for row in sheet.cells_in(columns) for cell in row
        )
    except _UNREADABLE:
        return iter(())
    return (
        [strings.get(cell, cell) or None for cell in row]
        for row in sheet.cells_in(columns)
    )


class _StorageFileWrapper:
    """File wrapper that raises `StorageError` on failed reads, so they are not mistaken for a corrupt workbook."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


class _FirstSheetReader:
    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        rels = {
            rel.get("Id"): rel.attrib
            for rel in self._elements("_rels/workbook.xml.rels", "Relationship")
        }
        self._string_parts = [
            rel["Target"]
            for rel in rels.values()
            if rel["Type"].endswith("/sharedStrings")
        ]
        first_sheet = list(self._elements("workbook.xml", "sheet"))[0]
        self._part = rels[
            [value for name, value in first_sheet.items() if name.endswith("}id")][0]
        ]["Target"]

    def columns_by_header(self) -> dict[str, int]:
        """Map each header in row 1 to its column number, keeping the first column for duplicate headers."""
        row_number, cells = next(self._rows(), (0, {}))
        header = cells if row_number == 1 else {}
        strings = self.shared_strings(header.values())
        return {
            strings.get(cell, cell): column
            for column, cell in sorted(header.items(), reverse=True)
        }

    def cells_in(
        self, columns: Sequence[int | None]
    ) -> Iterator[list[CellValue | None]]:
        return (
            [cells.get(column) for column in columns]
            for row_number, cells in self._rows()
            if row_number != 1
        )

    def shared_strings(self, cells: Iterable[CellValue | None]) -> dict[int, str]:
        used_indices = {cell for cell in cells if isinstance(cell, int)}
        strings = {}
        for index, entry in enumerate(
            entry for part in self._string_parts for entry in self._elements(part, "si")
        ):
            if index in used_indices:
                strings[index] = _extract_rich_text(entry)
        return {index: strings[index] for index in used_indices}

    def _rows(self) -> Iterator[tuple[int, dict[int, CellValue]]]:
        """Yield (row number, cells by column number). A row or cell without an address follows the previous one."""
        row_number = 0
        for row in self._elements(self._part, "row", within="sheetData"):
            row_number = int(row.get("r", row_number + 1))
            cells = {}
            column = 0
            for cell in row.iterfind("{*}c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                cells[column] = _parse_cell(cell)
            yield row_number, cells

    def _elements(
        self, part: str, tag: str, within: str | None = None
    ) -> Iterator[ElementTree.Element]:
        """Yield the `tag` elements of an archive part, removing each from the tree once it is fully parsed."""
        parents = []
        with self._archive.open(
            posixpath.normpath(posixpath.join("/xl", part)).lstrip("/")
        ) as stream:
            for event, element in ElementTree.iterparse(stream, ("start", "end")):
                if event == "start":
                    parents.append(element)
                elif _get_local_name(parents.pop()) == tag and within in (
                    None,
                    _get_local_name(parents[-1]),
                ):
                    parents[-1].remove(element)
                    yield element


def _get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _parse_cell(cell: ElementTree.Element) -> CellValue:
    """Return a cell's text or shared string index. Whole numbers are normalized to plain integer strings."""
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(_extract_rich_text(inline) for inline in cell.iterfind("{*}is"))
    if not value:
        return ""
    if cell_type == "s":
        return int(value)
    if cell_type == "b":
        return "FALSE" if value == "0" else "TRUE"
    if cell_type == "n" and float(value).is_integer():
        return str(int(Decimal(value)))
    return value
