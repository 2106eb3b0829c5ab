"""Distributed listing of the drop folders.

Spark's built-in listing collects every name in one process, and skips empty files and names starting with '_' or
'.'. Here each level of folders is a DataFrame that tasks list in parallel, and the result is kept as a table in shared
storage. No file is opened, so files that a job later filters out of that table are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.text import parse_store_id
from shelfcast.sources.file_systems import FileAccess, resolve_location
from shelfcast.storage.scratch import create_scratch_dir

_ENTRY_SCHEMA = "file_path string, is_folder boolean, size_bytes long, seq long"
_ENTRIES_PER_BATCH = 10_000


def list_drop_folder(
    spark: SparkSession,
    root: str,
    feeds: Sequence[str] = (),
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Recursively list the files under `root`, with `seq`, `file_path`, `modified_at`, `size_bytes` and `location`.

    Paths are `<feed>/<store>/...`. If `feeds` or `stores` are given, all other folders are pruned from the listing.
    Modification time is used as a proxy for arrival order.
    """
    root, fs_client = resolve_location(spark, root), FileAccess.of(spark)

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = (
            folder for batch in batches for folder in batch["file_path"].to_pylist()
        )
        entries = (
            _entry(folder, entry)
            for folder in folders
            for entry in fs_client.entries(f"{root}/{folder}"[:-1])
        )
        while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    scratch_dir = create_scratch_dir(spark)
    level_paths = []
    top_folders = sorted({f"{feed}/" for feed in feeds}) or [""]
    folders_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(top_folders)).alias("file_path")
    )
    num_folders = len(top_folders)
    is_feed_folder = F.col("file_path").rlike(r"\A[^/]+/\z")
    while num_folders:
        level_paths.append(f"{scratch_dir}/{len(level_paths)}")
        level_df = folders_df.repartition(
            min(num_folders, spark.sparkContext.defaultParallelism)
        ).mapInArrow(list_entries, _ENTRY_SCHEMA)
        level_df.where(is_feed_folder | in_store_folders(stores)).write.parquet(
            level_paths[-1]
        )
        folders_df = (
            spark.read.schema(_ENTRY_SCHEMA)
            .parquet(level_paths[-1])
            .where("is_folder")
            .select("file_path")
        )
        num_folders = folders_df.count()
    files_df = (
        spark.read.schema(_ENTRY_SCHEMA).parquet(*level_paths).where("NOT is_folder")
    )
    location = F.concat(F.lit(f"{root}/"), "file_path").alias("location")
    return files_df.select(
        "seq",
        "file_path",
        seq_to_timestamp().alias("modified_at"),
        "size_bytes",
        location,
    )


def in_store_folders(stores: Sequence[int] | None) -> Column:
    """Check whether the second segment of `file_path` is a store ID in `stores`. None matches every path."""
    if stores is None:
        return F.lit(True)
    return parse_store_id(F.split_part("file_path", F.lit("/"), F.lit(2))).isin(*stores)


def seq_to_timestamp() -> Column:
    """Convert a file's `seq` from epoch microseconds to a UTC timestamp."""
    return F.timestamp_add("MICROSECOND", "seq", F.expr("TIMESTAMP_NTZ '1970-01-01'"))


def _entry(folder: str, entry: pa.fs.FileInfo) -> dict:
    """Build a listing row. Modification times are truncated to milliseconds to match Hadoop's precision."""
    if not entry.is_file:
        return {
            "file_path": f"{folder}{entry.base_name}/",
            "is_folder": True,
            "size_bytes": 0,
            "seq": 0,
        }
    seq = entry.mtime_ns // 1_000_000 * 1000
    return {
        "file_path": folder + entry.base_name,
        "is_folder": False,
        "size_bytes": entry.size,
        "seq": seq,
    }
