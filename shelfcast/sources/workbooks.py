"""Readers for Excel workbooks in the landing directories."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import nullcontext
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import canonical_format
from shelfcast.functions.text import parse_store_id
from shelfcast.sources.file_systems import (
    FileAccess,
    repartition_reads,
    estimate_read_tasks,
)
from shelfcast.sources.xlsx import read_columns

ROWS_AT_ONCE = 10_000

FORMATS_FOLDER = "formats"
# Header names in the store format workbooks, and the format name of their "all formats" summary rows.
FORMAT_HEADERS = {"store_code": "Код объекта", "format_name": "Формат"}
ALL_FORMATS = "Все"


def scan_workbooks(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Read the first sheet of each readable workbook as strings. `headers` maps output columns to header names."""
    columns = list(headers)
    header_names = list(headers.values())
    fs_client = FileAccess.of(files_df.sparkSession)

    def read_rows(source: bytes | str) -> Iterator[list[str | None]]:
        with (
            nullcontext(source) if isinstance(source, bytes) else fs_client.open(source)
        ) as workbook:
            yield from read_columns(workbook, header_names)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for source in batch[0]
            for row in read_rows(source.as_py())
        )
        while chunk := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.record_batch(
                [pa.array(values, pa.string()) for values in zip(*chunk)], names=columns
            )

    if "location" in files_df.columns:
        sources_df = repartition_reads(
            files_df.select("location"), estimate_read_tasks(files_df)
        )
    else:
        sources_df = files_df.select("workbook").dropna()
    return sources_df.mapInArrow(
        parse_batches, ", ".join(f"{column} string" for column in columns)
    )


def read_store_formats(landing_df: DataFrame) -> DataFrame:
    """Return the distinct (store, format name) pairs from all `formats/*.xlsx` files, with their base format."""
    workbooks_df = landing_df.where(
        F.col("file_path").rlike(rf"\A{FORMATS_FOLDER}/[^/]+\.xlsx\z")
    )
    return (
        scan_workbooks(workbooks_df, FORMAT_HEADERS)
        .select(parse_store_id(F.col("store_code")).alias("store_id"), "format_name")
        .where(
            F.col("store_id").isNotNull()
            & ~F.col("format_name").eqNullSafe(ALL_FORMATS)
        )
        .distinct()
        .withColumn("base_format", canonical_format("format_name"))
    )
