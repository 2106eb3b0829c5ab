"""Jobs that process promotion documents and maintain the daily promotion calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.actions import distinct_values
from shelfcast.functions.codes import promo_code_to_type
from shelfcast.operators import promo_calendar, promo_documents
from shelfcast.operators.rows import in_stores, select_stores, union_by_name
from shelfcast.operators.stores import semi_join_stores
from shelfcast.plans.state import ChainState, PromoInbox
from shelfcast.sources.csv_feeds import feed_files
from shelfcast.sources.feeds import Feeds
from shelfcast.sources.promo_files import CURRENT, INBOX, LEGACY, read_promo_files
from shelfcast.storage.intake import IncrementalFileLoad
from shelfcast.storage.workspace import Workspace


def promo_calendar_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Apply pending promotion documents to the calendar and return it.

    Only the affected stores' partitions are rewritten. Documents stay in the inbox until a weekly or
    daily run has consumed them; applying them is idempotent.
    """
    feeds = Feeds(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    state = ChainState(feeds, workspace)
    state.apply_inbox(PromoInbox(feeds, workspace, stores))
    return state.calendar(stores).drop("seq")


def read_full_inbox(feeds: Feeds) -> tuple[DataFrame, list[int]]:
    """Return all inbox rows as a single batch, along with the IDs of the affected stores."""
    batch = feeds.table("promo_docs").where("feed = 'inbox'")
    return batch, promo_calendar.get_affected_stores(distinct_values(batch, "store_id"))


def calendar_update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the calendar days that the inbox would add, remove or change."""
    feeds = Feeds(spark, data_dir)
    return promo_calendar.diff_promo_calendar(
        feeds.table("promo_calendar"), *read_full_inbox(feeds)
    )


def promo_calendar_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuild the calendar from only the legacy and current exports, and save it separately from the live one."""
    feeds = Feeds(spark, data_dir)
    documents = semi_join_stores(
        feeds.table("promo_docs", stores), feeds.table("stores")
    )
    rebuilt = promo_calendar.rebuild_promo_calendar(
        promo_documents.merge_promo_feeds(documents)
    )
    return (
        Workspace(spark, out_dir)
        .store_table("rebuilt_promo_calendar")
        .save(rebuilt, stores)
    )


def promo_files_to_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
    inbox_only: bool = False,
) -> DataFrame:
    """Build a calendar from the export files, apply the inbox files, and save it separately from the live one.

    With `inbox_only`, unprocessed inbox files are applied to the previously saved calendar. Files are marked as
    processed atomically with the calendar write, and only by a run that covers all stores.
    """
    feeds = Feeds(spark, data_dir)
    table = Workspace(spark, out_dir).store_table("file_promo_calendar")
    files = feeds.files(
        *(feed.folder for feed in ([INBOX] if inbox_only else [INBOX, LEGACY, CURRENT]))
    )
    file_load = IncrementalFileLoad(table, feed_files(files, INBOX))
    if inbox_only and file_load.is_idle:
        return table.read(stores).drop("seq")

    batch = read_promo_files(file_load.files if inbox_only else files, INBOX)
    affected_stores = promo_calendar.get_affected_stores(
        distinct_values(batch, "store_id")
    )
    target_stores = [
        store for store in affected_stores if stores is None or store in stores
    ]
    if inbox_only:
        calendar = promo_calendar.upsert_promo_calendar(
            table.read(target_stores), batch, target_stores, has_repeats=False
        )
    else:
        documents = semi_join_stores(
            select_stores(read_promo_files(files, LEGACY, CURRENT), stores),
            feeds.table("stores"),
        )
        rebuilt = promo_calendar.rebuild_promo_calendar(
            promo_documents.merge_promo_feeds(documents)
        )
        base_calendar = rebuilt.withColumns(
            {
                "promo_type": promo_code_to_type("promo_code"),
                "seq": F.lit(0).cast("long"),
            }
        )
        updated = promo_calendar.upsert_promo_calendar(
            base_calendar, batch, target_stores, has_repeats=False
        )
        calendar = union_by_name(
            updated,
            base_calendar.where(~in_stores(target_stores)).select(updated.columns),
        )
    table.replace(
        calendar,
        target_stores if inbox_only else stores,
        **(file_load.receipt() if stores is None else {}),
    )
    return table.read(stores).drop("seq")


def merged_promo_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and deduplicate the offers from the legacy and current exports."""
    return promo_documents.merge_promo_feeds(Feeds(spark, data_dir).table("promo_docs"))


def promo_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of exported offers that overlap on store, item and dates, and report which takes precedence."""
    return promo_documents.find_overlapping_offers(merged_promo_docs(spark, data_dir))


def promo_doc_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the promotion document rows that are unusable or need repair, with the reason."""
    invalid_documents = promo_documents.find_invalid_documents(
        Feeds(spark, data_dir).table("promo_docs")
    )
    return (
        Workspace(spark, out_dir).table("promo_doc_quarantine").save(invalid_documents)
    )


def calendar_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the promotion episodes in the input calendar, and the days within each episode."""
    return promo_calendar.build_calendar_episodes(
        Feeds(spark, data_dir).table("promo_calendar")
    )


def promo_features(
    spark: SparkSession, data_dir: str, *, stores: Sequence[int] | None = None
) -> DataFrame:
    """Build the forecast features for each promotion day: type, day number and discount."""
    feeds = Feeds(spark, data_dir)
    return promo_calendar.promo_features(
        feeds.table("promo_calendar", stores), feeds.table("daily_sales", stores)
    )
