"""State persisted between runs: the promotion calendar, the known assortment and the inbox offsets.

Input tables are never modified. They provide each store's initial state until a run saves a newer version.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.actions import collect_with_limit, distinct_values
from shelfcast.operators.assortment import (
    select_assortment_snapshot,
    refresh_assortment,
)
from shelfcast.operators.promo_calendar import (
    get_affected_stores,
    upsert_promo_calendar,
)
from shelfcast.operators.rows import in_stores
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.saved_table import VersionedTable
from shelfcast.storage.workspace import Workspace

# Each update that skips repartitioning the history adds a file per store. Compact after this many updates.
MAX_UNMERGED_UPDATES = 8


class PromoInbox:
    """Snapshot of the pending promotion documents for the given stores, taken at the start of the run.

    The weekly and daily runs process different stores from the same inbox, so each store has its own offset:
    the last `seq` that a completed run consumed for it.
    """

    def __init__(
        self, feeds: Feeds, workspace: Workspace, stores: Sequence[int] | None = None
    ):
        self._rows = feeds.table("promo_docs").where("feed = 'inbox'")
        self._last_seq = dict(
            collect_with_limit(self._rows.groupBy("store_id").agg(F.max("seq")))
        )
        self._end = max(self._last_seq.values(), default=None)
        self._stores = get_affected_stores(self._last_seq) if stores is None else stores
        self._positions = workspace.journal("promo_inbox")

    def waiting(self) -> Iterator[tuple[DataFrame, list[int]]]:
        """Yield each pending batch with the stores it affects. Stores at the same offset share a batch."""
        stores_by_offset = defaultdict(set)
        for store in self._stores:
            stores_by_offset[self._positions.record.get(str(store))].add(store)
        for offset, stores in stores_by_offset.items():
            pending_stores = [
                store
                for store, seq in self._last_seq.items()
                if offset is None or seq > offset
            ]
            if affected_stores := [
                store
                for store in get_affected_stores(pending_stores)
                if store in stores
            ]:
                batch = self._rows.where(F.col("seq") <= self._end)
                yield (
                    batch if offset is None else batch.where(F.col("seq") > offset)
                ), affected_stores

    def mark_consumed(self) -> None:
        """Commit the stores' offsets up to the end of this snapshot. Later documents remain pending."""
        if self._end is not None:
            self._positions.commit({str(store): self._end for store in self._stores})


class ChainState:
    """Each store's last saved promotion calendar and known assortment, falling back to the input tables."""

    def __init__(self, feeds: Feeds, workspace: Workspace):
        self._feeds = feeds
        self._calendar = workspace.store_table("promo_calendar")
        self._known = workspace.store_table("known_assortment")

    @property
    def last_delivery(self) -> int | None:
        """The number of the last delivery applied by the promotion stream."""
        return self._calendar.position

    def calendar(self, stores: Sequence[int] | None = None) -> DataFrame:
        """Return the current promotion calendar, including the `seq` column."""
        return _read_saved_or_delivered(
            self._calendar, self._feeds.table("promo_calendar", stores), stores
        )

    def known_assortment(self, stores: Sequence[int] | None = None) -> DataFrame:
        """Return the current known assortment, including the `seq` column."""
        return _read_saved_or_delivered(
            self._known,
            select_assortment_snapshot(
                self._feeds.table("assortment", stores), "known"
            ),
            stores,
        )

    def apply_batch(
        self,
        batch: DataFrame,
        affected_stores: Sequence[int],
        delivery_number: int | None = None,
    ) -> None:
        """Upsert a batch into the affected stores' calendar, committing it atomically with the delivery number."""
        is_initial_load = not self._calendar.has_partitions(affected_stores)
        update_counts = self._calendar.note("unmerged_updates") or {}
        skip_compaction = not is_initial_load and all(
            update_counts.get(str(store), 0) < MAX_UNMERGED_UPDATES
            for store in affected_stores
        )
        update_counts = update_counts | {
            str(store): update_counts.get(str(store), 0) + 1 if skip_compaction else 0
            for store in affected_stores
        }
        calendar = self.calendar(affected_stores)
        is_prepartitioned = is_initial_load or skip_compaction
        updated = upsert_promo_calendar(
            calendar,
            batch,
            affected_stores,
            has_repeats=is_initial_load,
            by_store=is_prepartitioned,
        )
        self._calendar.replace(
            updated,
            affected_stores,
            is_prepartitioned,
            position=delivery_number,
            unmerged_updates=update_counts,
        )

    def apply_inbox(self, inbox: PromoInbox) -> None:
        """Apply all pending batches without committing the inbox offsets."""
        for batch, affected_stores in inbox.waiting():
            self.apply_batch(batch, affected_stores)

    def refresh_assortment(
        self, run_date: date, stores: Sequence[int] | None = None
    ) -> None:
        """Refresh the known assortment from today's export and save it."""
        assortment = self._feeds.table("assortment", stores)
        if stores is None:
            # List all stores explicitly so that a store with no remaining items is saved as an empty partition.
            stores = sorted(
                {
                    *distinct_values(assortment, "store_id"),
                    *map(int, self._known.partitions),
                }
            )
        refreshed = refresh_assortment(
            self.known_assortment(stores),
            select_assortment_snapshot(assortment, "current"),
            run_date,
        )
        self._known.replace(refreshed, stores)


def _read_saved_or_delivered(
    state_table: VersionedTable, input_df: DataFrame, stores: Sequence[int] | None
) -> DataFrame:
    if not state_table.exists():
        return input_df
    if stores is not None and state_table.has_partitions(stores):
        return state_table.read(stores)
    return state_table.read(stores).unionByName(
        input_df.where(~in_stores(state_table.partitions))
    )
