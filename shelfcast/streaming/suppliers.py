"""Streaming ingestion of supplier change files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.actions import distinct_values, run_concurrently
from shelfcast.operators.rows import SERIES_KEYS, union_by_name
from shelfcast.operators.suppliers import (
    apply_supplier_changes,
    get_latest_change_per_operation,
    get_latest_terms,
)
from shelfcast.plans.suppliers import archive_changes, read_changes
from shelfcast.session import create_empty_df
from shelfcast.sources.csv_feeds import SUPPLIER_CHANGES
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.scratch import working_tables
from shelfcast.storage.workspace import Workspace
from shelfcast.streaming.arrivals import read_landing_stream
from shelfcast.streaming.runner import catch_up, get_checkpoint_dir

_OPERATION_KEY = [*SERIES_KEYS, "operation"]


def stream_supplier_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally upsert supplier terms from incoming change files and archive the changes.

    Unlike the batch merge, this stores the latest change per series and operation, including deletes, so it handles
    out-of-order files and replaying a batch is idempotent. Each micro-batch writes only the affected series.
    In the published table `live_supplier_terms`, removed series are soft-deleted with `in_force` set to false.
    """
    workspace = Workspace(spark, out_dir)
    state_table = workspace.store_table("last_supplier_changes")
    terms_table = workspace.store_table("live_supplier_terms")

    def process_batch(files_df: DataFrame, _: int) -> None:
        with working_tables(files_df.sparkSession) as materialize:
            files_df = materialize(files_df)
            latest_df = updates_df = materialize(
                get_latest_change_per_operation(read_changes(files_df))
            )
            if not (store_ids := distinct_values(updates_df, "store_id")):
                return
            if state_table.exists():
                latest_df = materialize(
                    get_latest_change_per_operation(
                        union_by_name(
                            updates_df,
                            state_table.read(store_ids).join(
                                updates_df, list(SERIES_KEYS), "left_semi"
                            ),
                        )
                    )
                )
            run_concurrently(
                files_df.sparkSession,
                lambda: archive_changes(workspace, files_df),
                lambda: state_table.upsert(
                    latest_df.join(updates_df, _OPERATION_KEY, "left_semi"),
                    _OPERATION_KEY,
                ),
                lambda: terms_table.upsert(get_latest_terms(latest_df), SERIES_KEYS),
            )

    stream_df = read_landing_stream(
        Feeds(spark, data_dir), SUPPLIER_CHANGES, state_table, files_per_batch
    )
    catch_up(stream_df, get_checkpoint_dir(state_table), process_batch)
    if not terms_table.exists():
        return apply_supplier_changes(
            read_changes(create_empty_df(spark, stream_df.schema))
        )
    return terms_table.read().where("in_force IS NOT FALSE").drop("in_force")
