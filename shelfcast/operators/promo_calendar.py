"""Build, update and query the daily promotion calendar."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import map_lookup, promo_code_to_type
from shelfcast.functions.dates import date_seq_sort_key
from shelfcast.functions.numbers import nearest_hundredth
from shelfcast.functions.prices import plausible_discount
from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.promo_documents import (
    SENTINEL_BEGIN,
    parse_date_prefix,
    offer_precedence_keys,
    filter_valid_offers,
)
from shelfcast.operators.rows import (
    SERIES_KEYS,
    dedupe_in_ranges,
    dedupe_ordered,
    deduplicate_keep_first,
    order_keys_item_first,
    select_stores,
    union_by_name,
)
from shelfcast.operators.windows import series_window, cumulative_frame
from shelfcast.settings import PROMO_SOURCE_STORES
from shelfcast.storage.layout import repartition_for_write
from shelfcast.storage.scratch import materialize_lookup

PROMO_DAY_KEYS = (*SERIES_KEYS, "promo_date")
PROMO_TERM_COLUMNS = (
    "price_before",
    "price_promo",
    "promo_type",
    "doc_id",
    "promo_day",
)
CALENDAR_COLUMNS = ("seq", *PROMO_DAY_KEYS, *PROMO_TERM_COLUMNS)

# The promotion type that the forecast ignores.
FORECAST_EXCLUDED_PROMO_TYPE = 28


def explode_promos(documents: DataFrame) -> DataFrame:
    """Explode offers into one row per day. `promo_day` counts from the offer's start, regardless of overlaps.

    Offers are first split by month and repartitioned by series and `month`. This avoids skew from open-ended offers
    and from series with many offers. A downstream step that groups by day and `month` needs no further shuffle.
    """
    months = F.expr(
        "explode(sequence(trunc(date_begin, 'month'), date_end, INTERVAL 1 MONTH))"
    )
    dates_in_month = F.sequence(
        F.greatest("date_begin", "month"), F.least("date_end", F.last_day("month"))
    )
    return (
        filter_valid_offers(documents)
        .where("date_begin <= date_end")
        .withColumn("month", months)
        .repartition(*SERIES_KEYS, "month")
        .withColumn("promo_date", F.explode(dates_in_month))
        .withColumn("promo_day", F.datediff("promo_date", "date_begin") + 1)
    )


def rebuild_promo_calendar(merged_offers: DataFrame) -> DataFrame:
    """Rebuild the calendar from the merged exports, keeping each day's highest-precedence offer and its raw code."""
    deduped = dedupe_ordered(
        explode_promos(merged_offers),
        [*PROMO_DAY_KEYS, "month"],
        *map(F.desc, offer_precedence_keys()),
    )
    return deduped.select(
        *PROMO_DAY_KEYS,
        "price_before",
        "price_promo",
        "promo_code",
        "doc_id",
        "promo_day",
    )


def get_affected_stores(
    batch_stores: Iterable[int], source_stores: Mapping[int, int] = PROMO_SOURCE_STORES
) -> list[int]:
    """Return the stores whose calendar is affected by a batch with rows for `batch_stores`."""
    batch_stores = set(batch_stores)
    return sorted(
        store
        for store in batch_stores | set(source_stores)
        if source_stores.get(store, store) in batch_stores
    )


def alias_promo_stores(
    batch: DataFrame, source_stores: Mapping[int, int] = PROMO_SOURCE_STORES
) -> DataFrame:
    """Replace each aliased store's rows with copies of its source store's rows."""
    target_stores = {
        store: get_affected_stores([store], source_stores)
        for store in {*source_stores, *source_stores.values()}
    }
    return batch.withColumn(
        "store_id",
        F.explode(
            F.coalesce(map_lookup("store_id", target_stores), F.array("store_id"))
        ),
    )


def explode_promo_batch(
    batch: DataFrame,
    affected_stores: Sequence[int],
    source_stores: Mapping[int, int] = PROMO_SOURCE_STORES,
) -> DataFrame:
    """Explode a batch of inbox documents into calendar rows for `affected_stores`, without resolving overlaps."""
    offers = (
        select_stores(alias_promo_stores(batch, source_stores), affected_stores)
        .where(~F.col("begin_text").startswith(SENTINEL_BEGIN[:10]))
        .withColumns(
            {
                "date_begin": parse_date_prefix("begin_text"),
                "promo_type": promo_code_to_type("promo_code"),
            }
        )
    )
    return explode_promos(offers).selectExpr(
        *CALENDAR_COLUMNS, "month", "true AS from_batch"
    )


def mark_withdrawn(calendar: DataFrame, batch: DataFrame) -> DataFrame:
    """Flag calendar rows as `withdrawn` if their `doc_id` appears in the batch for any store."""
    batch_doc_ids = materialize_lookup(
        batch.selectExpr("doc_id", "true AS mentioned").distinct()
    )
    joined = calendar.join(batch_doc_ids, "doc_id", "left")
    return joined.selectExpr(
        *CALENDAR_COLUMNS, "false AS from_batch", "mentioned IS NOT NULL AS withdrawn"
    )


def upsert_promo_calendar(
    calendar: DataFrame,
    batch: DataFrame,
    affected_stores: Sequence[int],
    source_stores: Mapping[int, int] = PROMO_SOURCE_STORES,
    has_repeats: bool = True,
    by_store: bool = False,
) -> DataFrame:
    """Return the updated calendar for `affected_stores`, which the batch must affect; see `get_affected_stores`.

    Withdrawn rows are dropped, so a re-sent document is replaced and a cancelled one is removed. Among the
    remaining rows for a day, batch rows take precedence over existing rows, then the highest `seq` is kept.
    The upsert is idempotent.

    The output has no duplicate days. Pass `has_repeats=False` for such a calendar to avoid sorting its history: rows
    before a store's earliest new date are not shuffled. `by_store` then repartitions the remaining rows by store, so
    a calendar read from store partitions can be written back without another shuffle. With `has_repeats=True`,
    `by_store` repartitions all rows by store as part of the deduplication shuffle.
    """
    existing = mark_withdrawn(select_stores(calendar, affected_stores), batch).where(
        "NOT withdrawn"
    )
    updates = explode_promo_batch(batch, affected_stores, source_stores)
    if has_repeats:
        dedupe = dedupe_in_ranges if by_store else dedupe_ordered
        merged = dedupe(
            union_by_name(existing, updates),
            PROMO_DAY_KEYS,
            F.desc("from_batch"),
            F.desc("seq"),
        )
    else:
        updates = materialize_lookup(
            dedupe_ordered(updates, [*PROMO_DAY_KEYS, "month"], F.desc("seq"))
        )
        cutoffs = updates.groupBy("store_id").agg(
            F.min("promo_date").alias("first_touched")
        )
        existing = broadcast_join_on_store(existing, cutoffs, "left")
        is_recent = F.expr("(promo_date >= first_touched) IS TRUE")
        recent = union_by_name(
            existing.where(is_recent).join(updates, list(PROMO_DAY_KEYS), "left_anti"),
            updates,
        ).select(*CALENDAR_COLUMNS)
        merged = union_by_name(
            existing.where(~is_recent),
            repartition_for_write(recent, "store_id") if by_store else recent,
        )
    return merged.select(*CALENDAR_COLUMNS)


def diff_promo_calendar(
    calendar: DataFrame,
    batch: DataFrame,
    affected_stores: Sequence[int],
    source_stores: Mapping[int, int] = PROMO_SOURCE_STORES,
) -> DataFrame:
    """Return the days `upsert_promo_calendar` would add, remove or change, with old and new values from one aggregation."""
    existing = mark_withdrawn(
        select_stores(calendar, affected_stores).where("item_id IS NOT NULL"), batch
    )
    combined = union_by_name(
        existing,
        explode_promo_batch(batch, affected_stores, source_stores).withColumn(
            "withdrawn", F.lit(False)
        ),
    )
    # Batches rarely affect old dates, so most of the history can be filtered out before the shuffle.
    cutoffs = (
        combined.where("from_batch OR withdrawn")
        .groupBy("store_id")
        .agg(F.min("promo_date").alias("first_touched"))
    )
    terms = F.struct(*PROMO_TERM_COLUMNS)
    return (
        broadcast_join_on_store(combined, cutoffs)
        .where("promo_date >= first_touched")
        .groupBy(*order_keys_item_first(PROMO_DAY_KEYS))
        .agg(
            F.max_by(terms, F.expr("CASE WHEN NOT from_batch THEN seq END")).alias(
                "old"
            ),
            F.max_by(
                terms,
                F.expr("CASE WHEN NOT withdrawn THEN struct(from_batch, seq) END"),
            ).alias("new"),
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            *PROMO_DAY_KEYS,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            "old.doc_id AS old_doc_id",
            "new.doc_id AS new_doc_id",
            "old.price_promo AS old_price_promo",
            "new.price_promo AS new_price_promo",
        )
    )


def get_valid_promo_days(calendar: DataFrame) -> DataFrame:
    """Filter the calendar to valid item IDs and deduplicate it, keeping the first row per series and day."""
    term_columns = ("promo_type", "promo_day", "price_before", "price_promo")
    return deduplicate_keep_first(
        calendar.where("item_id > 0"), PROMO_DAY_KEYS, *term_columns
    )


def assign_episodes(df: DataFrame, date_col: str) -> DataFrame:
    """Add `episode_no` and `episode_day`, which are only meaningful where `promo_day` is not null.

    An episode starts on a series' first promotion day and wherever `promo_day` is 1. A date gap does not start
    an episode, so the remaining days of an interrupted promotion belong to the episode that interrupted it.
    """
    running_window = cumulative_frame(series_window(date_col))
    is_episode_start = F.expr(
        "promo_day = 1 OR (promo_day IS NOT NULL AND promo_row = 1)"
    )
    return (
        df.withColumn(
            "promo_row", F.count("promo_day").over(running_window).cast("int")
        )
        .withColumn("start_row", F.when(is_episode_start, F.col("promo_row")))
        .withColumns(
            {
                "episode_no": F.count("start_row").over(running_window).cast("int"),
                "episode_day": F.col("promo_row")
                - F.max("start_row").over(running_window)
                + 1,
            }
        )
        .drop("promo_row", "start_row")
    )


def build_calendar_episodes(calendar: DataFrame) -> DataFrame:
    """Split the calendar into episodes and number the days within each episode."""
    episodes = assign_episodes(get_valid_promo_days(calendar), "promo_date")
    return episodes.select(
        *PROMO_DAY_KEYS,
        "episode_no",
        "episode_day",
        "promo_type",
        "price_before",
        "price_promo",
    )


def promo_features(
    calendar: DataFrame,
    sales: DataFrame,
    excluded_type: int = FORECAST_EXCLUDED_PROMO_TYPE,
) -> DataFrame:
    """Build forecast features for each promotion day: type, day number and discount to the nearest hundredth.

    A regular price of 0 is a placeholder and is replaced with the series' latest point-of-sale base price.
    """
    base_prices = (
        sales.where("channel = 'till' AND price_base IS NOT NULL")
        .groupBy(*SERIES_KEYS)
        .agg(F.max_by("price_base", date_seq_sort_key("sale_date")).alias("price_base"))
    )
    return (
        get_valid_promo_days(
            calendar.where(~F.col("promo_type").eqNullSafe(excluded_type))
        )
        .join(base_prices, list(SERIES_KEYS), "left")
        .withColumn(
            "price_before", F.expr("IF(price_before = 0, price_base, price_before)")
        )
        .withColumn(
            "discount", plausible_discount(F.col("price_before"), F.col("price_promo"))
        )
        .select(
            *PROMO_DAY_KEYS,
            F.expr("coalesce(promo_type, 0) AS promo_type"),
            "promo_day",
            nearest_hundredth(F.col("discount")).alias("discount"),
        )
    )
