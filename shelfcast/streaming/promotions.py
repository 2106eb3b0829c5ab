"""Streaming job for promotion batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.actions import collect_with_limit, run_concurrently
from shelfcast.operators.promo_calendar import get_affected_stores
from shelfcast.plans.state import ChainState
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.scratch import checkpoint
from shelfcast.storage.workspace import Workspace
from shelfcast.streaming.runner import catch_up


def stream_promo_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Apply promotion batches to the calendar in order, refreshing the known assortment as they arrive.

    A promotion batch is the inbox rows sharing a `batch_no`; batches must arrive complete and in ascending order.
    The calendar is committed with the batch number after each one, so a restart resumes from the next batch.
    """
    feeds = Feeds(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    state = ChainState(feeds, workspace)

    def process_micro_batch(df: DataFrame, _: int) -> None:
        df = checkpoint(df)
        if batches := collect_with_limit(
            df.groupBy("batch_no").agg(F.collect_set("store_id"))
        ):
            run_concurrently(
                spark,
                lambda: state.refresh_assortment(run_date),
                lambda: apply_promo_batches(df, batches),
            )

    def apply_promo_batches(df: DataFrame, batches: list) -> None:
        for batch_no, store_ids in sorted(batches):
            if state.last_delivery is None or batch_no > state.last_delivery:
                state.apply_batch(
                    df.where(F.col("batch_no") == batch_no),
                    get_affected_stores(store_ids),
                    batch_no,
                )

    inbox_df = feeds.stream("promo_docs").where(
        "feed = 'inbox' AND batch_no IS NOT NULL"
    )
    catch_up(inbox_df, f"{workspace.path}/promo_calendar/_stream", process_micro_batch)
    return state.calendar().drop("seq")
