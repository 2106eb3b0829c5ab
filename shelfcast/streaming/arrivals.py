"""Streaming source for new files in a landing directory, regardless of file name or size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.sources.csv_feeds import CsvFeed
from shelfcast.sources.feeds import Feeds, file_stream_options
from shelfcast.storage.folder import HadoopFolder
from shelfcast.storage.saved_table import VersionedTable


def read_landing_stream(
    feeds: Feeds,
    feed: CsvFeed,
    table: VersionedTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the streaming equivalent of `Feeds.landing` for the query that writes to `table`.

    Spark's file source skips some file names when reading a directory directly. Instead, tasks list the feed's
    directory as in a batch job, new paths are appended to a log under the table path, and the stream reads that log.
    If the job is interrupted, the next call appends any paths that were not logged.
    """
    if feeds.has("landing_files"):
        return (
            feeds.stream("landing_files", files_per_batch)
            .where(feed.is_in_folder())
            .drop("workbook")
        )

    spark = feeds.spark
    log_path = f"{table.path}/_arrivals/log"
    new_files_df = listing_df = feeds.landing(feed.folder)
    if has_log := HadoopFolder(spark, log_path).exists():
        new_files_df = listing_df.join(
            spark.read.schema(listing_df.schema).parquet(log_path),
            "file_path",
            "left_anti",
        )
    if not has_log or not new_files_df.isEmpty():
        new_files_df.hint("rebalance").write.option(
            "maxRecordsPerFile", files_per_batch or 0
        ).parquet(log_path, mode="append")
    options = file_stream_options(files_per_batch and 1)
    return (
        spark.readStream.schema(listing_df.schema).options(**options).parquet(log_path)
    )
