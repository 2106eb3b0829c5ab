"""Helpers for writing a stream to a versioned table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import sizing
from shelfcast.session import create_empty_df
from shelfcast.storage.saved_table import VersionedTable


def catch_up(
    stream: DataFrame,
    progress_dir: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass all available data to `handle` in micro-batches. The last batch may be replayed after a restart."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", progress_dir
    )
    writer.foreachBatch(handle).trigger(availableNow=True).start().awaitTermination()


def get_checkpoint_dir(table: VersionedTable) -> str:
    """Return the stream's checkpoint location, which is under the table path so that both share a lifecycle."""
    return f"{table.path}/_stream"


def aggregate_stream_into(
    table: VersionedTable,
    key: Sequence[str],
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally aggregate the stream into `table` and return the result.

    `aggregate_batch` reduces a micro-batch to the table's schema, and `combine` merges existing and new rows into
    one per `key`. Each batch upserts only the affected keys. The table is the only state, so executor memory does
    not grow with history. The batch ID is committed with the data, so replayed batches are skipped.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.position is None or batch_id > table.position:
            table.upsert(
                aggregate_batch(_repartition_large_batch(batch_df)),
                key,
                combine,
                position=batch_id,
            )

    catch_up(stream, get_checkpoint_dir(table), merge_batch)
    return (
        table.read()
        if table.exists()
        else aggregate_batch(create_empty_df(table.spark, stream.schema))
    )


def _repartition_large_batch(batch_df: DataFrame) -> DataFrame:
    """Scale parallelism for a large batch, such as a backlog, so that each task aggregates a bounded number of rows.

    Repartitioning by key would send all rows of a hot key to one task. Instead, set the aggregation's shuffle
    partitions in the stream's own session, and redistribute oversized file splits in chunks of consecutive rows.
    """
    spark = batch_df.sparkSession
    row_counts = [
        count for _, count in batch_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    num_tasks = sizing.estimate_num_tasks(spark, sum(row_counts))
    spark.conf.set("spark.sql.shuffle.partitions", num_tasks)
    for name, value in {
        "initialPartitionNum": num_tasks,
        "minPartitionNum": num_tasks,
        "minPartitionSize": "1k",
    }.items():
        spark.conf.set(f"spark.sql.adaptive.coalescePartitions.{name}", value)
    if max(row_counts, default=0) <= 2 * sizing.TASK_ROWS:
        return batch_df
    return batch_df.repartition(
        num_tasks, F.shiftright(F.monotonically_increasing_id(), 10)
    )
