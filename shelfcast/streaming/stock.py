"""Streaming job for stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.rows import SERIES_KEYS
from shelfcast.operators.stock import latest_stock
from shelfcast.session import create_empty_df
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.workspace import Workspace
from shelfcast.streaming.runner import catch_up, get_checkpoint_dir


def stream_latest_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest stock level for each series and flag those that are out of stock.

    Spark's state store holds one small row per series and emits the rows updated by each batch. These are upserted
    by series key, so replaying a batch after a restart is idempotent.
    """
    table = Workspace(spark, out_dir).table("latest_stock")
    latest_df = latest_stock(
        Feeds(spark, data_dir).stream("stock_levels", files_per_batch)
    )
    catch_up(
        latest_df,
        get_checkpoint_dir(table),
        lambda batch_df, _: table.upsert(batch_df, SERIES_KEYS),
        "update",
    )
    return table.read() if table.exists() else create_empty_df(spark, latest_df.schema)
