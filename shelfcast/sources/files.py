"""Readers for plain files outside the drop folders: headerless CSV and CSV written by Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import create_empty_df
from shelfcast.sources.drop_folders import list_drop_folder
from shelfcast.sources.schemas import TABLE_SCHEMAS


def scan_csv_positional(
    spark: SparkSession, path: str, schema: str, separator: str = ","
) -> DataFrame:
    """Read headerless CSV, one record per line so that large files are splittable. Malformed fields become null."""
    return spark.read.csv(
        path, schema, sep=separator, escape='"', encoding="UTF-8", mode="PERMISSIVE"
    )


def list_store_folders(
    spark: SparkSession, root: str, folders: Sequence[str], feed_folder: str
) -> DataFrame:
    """List Spark's output files in the given `store_id=...` partitions of `root`, rewritten as drop folder paths.

    No file is opened. As with any landing file, large files are later read in parallel by byte range.
    """
    if not folders:
        return create_empty_df(spark, TABLE_SCHEMAS["feed_files"])
    files_df = list_drop_folder(
        spark, root, [folder.removeprefix(f"{root}/") for folder in folders]
    )
    is_checksum_or_marker = F.col("file_path").rlike(r"/[._][^/]*\z")
    landing_path = F.regexp_replace("file_path", ".*/store_id=", f"{feed_folder}/")
    return files_df.where(~is_checksum_or_marker).withColumn("file_path", landing_path)
