"""The output directory shared by all jobs of a retail chain."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfcast.storage.journal import CommitLog
from shelfcast.storage.saved_table import VersionedTable
from shelfcast.storage.scratch import create_scratch_dir


class Workspace:
    """Named tables under `out_dir`, which defaults to a scratch directory for one-off runs."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = (
            create_scratch_dir(spark) if out_dir is None else str(out_dir).rstrip("/")
        )

    def table(
        self,
        name: str,
        *partition_by: str,
        file_format: str = "parquet",
        one_file_each: bool = False,
    ) -> VersionedTable:
        """Return the named table. Unless it is partitioned, an overwrite replaces the whole table."""
        return VersionedTable(
            self.spark, f"{self.path}/{name}", partition_by, file_format, one_file_each
        )

    def store_table(self, name: str) -> VersionedTable:
        """Return the named table, partitioned by `store_id`."""
        return self.table(name, "store_id")

    def journal(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/{name}")
