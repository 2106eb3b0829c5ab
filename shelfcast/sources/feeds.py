"""Readers for a chain's input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.rows import select_stores, union_by_name
from shelfcast.session import create_empty_df
from shelfcast.sources.drop_folders import in_store_folders, list_drop_folder
from shelfcast.sources.schemas import OPTIONAL_TABLES, TABLE_SCHEMAS
from shelfcast.storage.folder import HadoopFolder


class Feeds:
    """Reads `<data_dir>/<table>.parquet` (a file or a folder) using the table's declared schema.

    Raw files may be placed in `<data_dir>/landing/` instead of being stored inline in the file tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        if not HadoopFolder(spark, self.data_dir).exists():
            raise FileNotFoundError(f"there is no data folder {self.data_dir}")

    def table(self, name: str, stores: Sequence[int] | None = None) -> DataFrame:
        """Read a table, optionally filtered by store."""
        if name in OPTIONAL_TABLES and not self.has(name):
            return create_empty_df(self.spark, TABLE_SCHEMAS[name])
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )
        return select_stores(df, stores)

    def landing(self, *folders: str, stores: Sequence[int] | None = None) -> DataFrame:
        """Return the landing files, optionally filtered by feed folder and store.

        Reads the `landing_files` table, which includes file contents, or falls back to listing `landing/`.
        """
        if self.has("landing_files"):
            return _filter_by_folders(self.table("landing_files"), folders).where(
                in_store_folders(stores)
            )
        if not HadoopFolder(self.spark, root := f"{self.data_dir}/landing").exists():
            raise FileNotFoundError(
                f"there is neither landing_files.parquet nor landing/ in {self.data_dir}"
            )
        return list_drop_folder(self.spark, root, folders, stores)

    def files(self, *folders: str, stores: Sequence[int] | None = None) -> DataFrame:
        """Union the landing CSV files with the `feed_files` table, optionally filtered by feed folder and store."""
        feed_files_df = _filter_by_folders(self.table("feed_files"), folders).where(
            in_store_folders(stores)
        )
        return union_by_name(
            self.landing(*folders, stores=stores).drop("workbook"), feed_files_df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up newly added files."""
        if not self.has(name):
            raise FileNotFoundError(
                f"there is no table {name}.parquet in {self.data_dir}"
            )
        # A plain path must be a directory, whereas a glob pattern also matches a single file.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **file_stream_options(files_per_batch)
        )
        return reader.parquet(pattern)

    def has(self, name: str) -> bool:
        return HadoopFolder(self.spark, f"{self.data_dir}/{name}.parquet").exists()


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file source options. The default `maxFileAge` of a week would skip late files that keep an old mtime."""
    return {"maxFileAge": "36500d"} | (
        {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    )


def _filter_by_folders(files_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    predicates = [F.col("file_path").startswith(f"{folder}/") for folder in folders]
    return files_df.where(reduce(or_, predicates)) if predicates else files_df
