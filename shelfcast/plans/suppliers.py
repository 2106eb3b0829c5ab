"""Jobs that process supplier change files. If `stores` is set, other stores' files are not listed and stay pending."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.actions import distinct_values
from shelfcast.functions.dates import timestamp_ntz_literal
from shelfcast.operators import suppliers
from shelfcast.settings import PAST_SUPPLIER_MERGES
from shelfcast.sources.csv_feeds import SUPPLIER_CHANGES, feed_files, read_feed
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.intake import IncrementalFileLoad, load_new_files
from shelfcast.storage.saved_table import VersionedTable
from shelfcast.storage.scratch import checkpoint
from shelfcast.storage.workspace import Workspace


def read_changes(landing: DataFrame) -> DataFrame:
    """Return one row per supplier change, with the store, operation and timestamp parsed from the file path."""
    return read_feed(landing, SUPPLIER_CHANGES).drop("seq")


def get_change_archive(workspace: Workspace) -> VersionedTable:
    """Return the archive table of all consumed changes, partitioned by store and operation."""
    return workspace.table("supplier_changes", "store_id", "operation")


def archive_changes(workspace: Workspace, landing: DataFrame) -> None:
    """Append the changes from files that have not been archived yet."""
    load_new_files(
        get_change_archive(workspace),
        feed_files(landing, SUPPLIER_CHANGES),
        read_changes,
    )


def merge_supplier_files(workspace: Workspace, landing: DataFrame) -> None:
    """Run one incremental merge: archive and apply the change files not consumed by an earlier run.

    Files are marked consumed last, atomically with the new terms, so an interrupted run leaves them pending.
    """
    terms_table = workspace.store_table("supplier_terms")
    file_load = IncrementalFileLoad(terms_table, feed_files(landing, SUPPLIER_CHANGES))
    if file_load.is_idle:
        return
    archive_changes(workspace, file_load.files)
    changes_df = checkpoint(read_changes(file_load.files))
    changed_stores = distinct_values(changes_df, "store_id")
    merged_df = suppliers.apply_supplier_changes(
        changes_df, terms_table.read(changed_stores) if terms_table.exists() else None
    )
    terms_table.replace(merged_df, changed_stores, **file_load.receipt())


def supplier_state_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Merge pending change files into each store's saved supplier terms and return the updated terms."""
    return supplier_state_replay(spark, data_dir, out_dir, past_runs=(), stores=stores)


def supplier_state_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    past_runs: Sequence[datetime] = PAST_SUPPLIER_MERGES,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuild the supplier terms by replaying past merges, then merge the files that have arrived since.

    Deletes are not tracked across runs, so the result depends on how files are batched into runs. To
    reproduce the same terms from an empty state, the files older than each of `past_runs` are merged first.
    """
    landing = Feeds(spark, data_dir).landing(SUPPLIER_CHANGES.folder, stores=stores)
    workspace = Workspace(spark, out_dir)
    for run_time in sorted(past_runs):
        merge_supplier_files(
            workspace,
            landing.where(F.col("modified_at") < timestamp_ntz_literal(run_time)),
        )
    merge_supplier_files(workspace, landing)
    return workspace.store_table("supplier_terms").read(stores)


def supplier_change_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Archive new supplier change files by store and operation, and return the archive."""
    workspace = Workspace(spark, out_dir)
    archive_changes(
        workspace,
        Feeds(spark, data_dir).landing(SUPPLIER_CHANGES.folder, stores=stores),
    )
    return get_change_archive(workspace).read(stores)


def supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated history of each series' terms from all supplier changes."""
    return suppliers.build_supplier_history(
        read_changes(Feeds(spark, data_dir).landing(SUPPLIER_CHANGES.folder))
    )
