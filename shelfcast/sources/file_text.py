"""Read text files as line-aligned chunks with line offsets, so that multiple tasks can process one file.

Rows from a file table store their text inline in `body`. Rows from a folder listing have a `location` instead. Those
files are split into byte ranges, and each range owns the lines that follow the newlines inside it. A first pass counts
the newlines in every range except a file's last; their running sum gives each range's starting line number.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.rows import union_by_name
from shelfcast.sources.file_systems import (
    FileAccess,
    repartition_reads,
    estimate_read_tasks,
)

RANGE_BYTES = 32 << 20
# Approximate chunk size that a task holds in memory at a time. Lines are never split.
PIECE_BYTES = 1 << 20
# Number of lines per chunk when splitting an inline `body`.
LINES_TOGETHER = 1024

_CHUNK_SCHEMA = "first_line binary, lines_before long, text binary"
_RANGE_COLUMNS = ("location", "size_bytes", "start", "end", "feeds_before")


def read_text_chunks(files_df: DataFrame) -> DataFrame:
    """Return one row per `text` chunk, with its offset `lines_before` and the file's `first_line` and other columns."""
    chunk_dfs = []
    if "body" in files_df.columns:
        chunk_dfs.append(
            _chunk_inline_bodies(
                files_df.where("body IS NOT NULL").drop(
                    "workbook", "location", "size_bytes"
                )
            )
        )
    if "location" in files_df.columns:
        num_tasks = estimate_read_tasks(files_df)
        chunk_dfs.append(
            _read_chunks_from_storage(
                split_byte_ranges(files_df.drop("body", "workbook"), num_tasks),
                num_tasks,
            )
        )
    return union_by_name(*chunk_dfs)


def split_byte_ranges(files_df: DataFrame, num_tasks: int = 1) -> DataFrame:
    """Split files into byte ranges [`start`, `end`), with the number of preceding newlines in `feeds_before`.

    Files are only read up to their listed size, so one that is still growing looks the same to every task and retry.
    """
    fs_client = FileAccess.of(files_df.sparkSession)
    chunk_bytes = PIECE_BYTES

    def count_newlines(location: str | None, start: int, end: int) -> int:
        if location is None:
            return 0
        with fs_client.open(location) as file:
            file.seek(start)
            return sum(
                file.read(min(chunk_bytes, end - offset)).count(b"\n")
                for offset in range(start, end, chunk_bytes)
            )

    @F.arrow_udf("long")
    def count_newlines_udf(
        locations: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                count_newlines,
                locations.to_pylist(),
                starts.to_pylist(),
                ends.to_pylist(),
            ),
            pa.int64(),
        )

    starts = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(RANGE_BYTES))
    )
    preceding_window = (
        Window.partitionBy("location")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_reads(
            files_df.where("size_bytes > 0").withColumn("start", starts), num_tasks
        )
        .withColumn("end", F.least(F.col("start") + RANGE_BYTES, "size_bytes"))
        .withColumn(
            "feeds",
            count_newlines_udf(
                F.expr("IF(end < size_bytes, location, NULL)"), "start", "end"
            ),
        )
        .withColumn(
            "feeds_before", F.coalesce(F.sum("feeds").over(preceding_window), F.lit(0))
        )
        .drop("feeds")
    )


def iter_range_chunks(
    file: BinaryIO,
    size: int,
    start: int,
    end: int,
    newlines_before: int,
    chunk_bytes: int = PIECE_BYTES,
) -> Iterator[tuple[bytes, int, bytes]]:
    """Yield (file's first line, line offset, chunk) for a byte range. The range at 0 also owns the first line."""
    first_line = file.readline(size).removeprefix(codecs.BOM_UTF8).removesuffix(b"\n")
    file.seek(start)
    if start and not file.readline(end - start).endswith(b"\n"):
        return
    lines_before = newlines_before + bool(start)
    while (offset := file.tell()) <= end and offset < size:
        chunk = file.read(min(chunk_bytes, end - offset))
        chunk += file.readline(size - file.tell())
        if not chunk:
            raise EOFError(
                f"a file that was listed with {size} bytes ends after {offset}"
            )
        yield first_line, lines_before, (
            chunk if offset else chunk.removeprefix(codecs.BOM_UTF8)
        )
        lines_before += chunk.count(b"\n")


def _read_chunks_from_storage(ranges_df: DataFrame, num_tasks: int) -> DataFrame:
    fs_client = FileAccess.of(ranges_df.sparkSession)
    chunk_bytes = PIECE_BYTES
    passthrough_schema = ranges_df.drop(*_RANGE_COLUMNS).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_CHUNK_SCHEMA)])
    passthrough_columns = passthrough_schema.names

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, int, bytes]]:
        for row_index, (location, *range_args) in enumerate(
            zip(*(batch[name].to_pylist() for name in _RANGE_COLUMNS))
        ):
            with fs_client.open(location) as file:
                yield from (
                    (row_index, *chunk)
                    for chunk in iter_range_chunks(file, *range_args, chunk_bytes)
                )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in _batch_chunks(iter_chunks(batch), chunk_bytes):
                row_indices, *chunk_arrays = map(pa.array, zip(*chunks))
                yield pa.record_batch(
                    [
                        *batch.select(passthrough_columns).take(row_indices).columns,
                        *chunk_arrays,
                    ],
                    names=schema.names,
                )

    decoded_columns = {
        name: F.make_valid_utf8(F.col(name).cast("string"))
        for name in ("first_line", "text")
    }
    return (
        repartition_reads(ranges_df, num_tasks)
        .mapInArrow(read_partition, schema)
        .withColumns(decoded_columns)
    )


def _batch_chunks(chunks: Iterable[tuple], batch_bytes: int) -> Iterator[list[tuple]]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk[-1])
        if buffered_bytes >= batch_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _chunk_inline_bodies(files_df: DataFrame) -> DataFrame:
    chunks = F.regexp_extract_all(
        "body", F.lit(rf"(?!\z)(?:[^\n]*+\n?){{1,{LINES_TOGETHER}}}+"), 0
    )
    return (
        files_df.withColumn("first_line", F.substring_index("body", "\n", 1))
        .select("*", F.posexplode(chunks).alias("run", "text"))
        .withColumn("lines_before", F.col("run").cast("long") * LINES_TOGETHER)
        .drop("body", "run")
        .hint("rebalance", "file_path", "lines_before")
    )
