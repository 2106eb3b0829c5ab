"""Incremental, exactly-once ingestion of files from a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.storage.saved_table import VersionedTable


class IncrementalFileLoad:
    """Tracks the files not yet ingested into `table`. Only paths are compared, so ingested files are never reparsed.

    Each load writes its paths to a manifest directory, whose ID is recorded in the same commit as the data:
    `table.append(parse(load.files), **load.receipt())`. If the job stops before that commit, the files stay pending.
    """

    def __init__(self, table: VersionedTable, files_df: DataFrame):
        self._table = table
        self._earlier = VersionedTable(table.spark, f"{table.path}/_consumed")
        self._last_load = table.note("last_load")
        self.files, self.is_idle = files_df, False
        if self._last_load:
            ingested_df = self._paths_of(self._last_load)
            if self._earlier.exists():
                ingested_df = ingested_df.union(self._earlier.read())
            pending_df = files_df.join(ingested_df, "file_path", "left_anti")
            min_seq = pending_df.agg(F.min("seq")).first()[0]
            # This predicate is pushed down to the scan, so the contents of older files are not read.
            self.files = pending_df.where(F.col("seq") >= min_seq)
            self.is_idle = min_seq is None

    def receipt(self) -> dict[str, str]:
        """Write a manifest of the pending files and return the metadata that marks them ingested once committed."""
        if self._last_load != self._earlier.note("last_load"):
            self._earlier.append(
                self._paths_of(self._last_load), last_load=self._last_load
            )
        load_id = uuid4().hex
        self.files.select("file_path").write.parquet(
            f"{self._table.path}/_loads/{load_id}"
        )
        return {"last_load": load_id}

    def _paths_of(self, load_id: str) -> DataFrame:
        return self._table.spark.read.schema("file_path string").parquet(
            f"{self._table.path}/_loads/{load_id}"
        )


def load_new_files(
    table: VersionedTable, files_df: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> None:
    """Parse the files not yet ingested into `table` and append their rows. Write nothing if there are no new files."""
    load = IncrementalFileLoad(table, files_df)
    if not load.is_idle:
        table.append(parse(load.files), **load.receipt())
