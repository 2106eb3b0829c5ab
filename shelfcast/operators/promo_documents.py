"""Merge and validate promotion documents, which have one row per store, item and date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import promo_label_to_code
from shelfcast.functions.prices import is_invalid_regular_price
from shelfcast.functions.text import parse_date
from shelfcast.operators.joins import join_lookup, join_on_dates
from shelfcast.operators.rows import SERIES_KEYS, dedupe_ordered

# The source system's sentinel for a missing start date, the item ID that marks a document as cancelled, and the
# default document ID for legacy rows, which have none.
SENTINEL_BEGIN = "1969-12-31 23:59:59.999999999"
CANCELLATION_CODE = -1
LEGACY_DOC_ID = "0"


def parse_date_prefix(column: str) -> Column:
    """Parse the leading date of a date or timestamp string, returning null if there is none."""
    return parse_date(F.substring(column, 1, 10))


def has_sentinel_begin() -> Column:
    """Check whether the source system left the start date unset. The result is never null, so it is safe to negate."""
    return F.col("begin_text").eqNullSafe(SENTINEL_BEGIN)


def offer_precedence_keys() -> list[Column]:
    """Return sort keys for overlapping offers. The greatest takes precedence: latest start, then legacy, then highest `seq`."""
    return [F.col("date_begin"), F.col("feed") == "legacy", F.col("seq")]


def merge_promo_feeds(documents: DataFrame) -> DataFrame:
    """Merge the legacy and current exports into one row per store, item and date range.

    The exports overlap in time. For duplicate offers the legacy feed takes precedence, then the latest row in a feed.
    """
    is_legacy = F.col("feed") == "legacy"
    offers = (
        documents.where(F.col("feed").isin("legacy", "current") & ~has_sentinel_begin())
        .select(
            *SERIES_KEYS,
            parse_date_prefix("begin_text").alias("date_begin"),
            "date_end",
            F.when(is_legacy, promo_label_to_code("promo_label"))
            .otherwise(F.col("promo_code"))
            .alias("promo_code"),
            "price_before",
            "price_promo",
            F.when(is_legacy, LEGACY_DOC_ID).otherwise(F.col("doc_id")).alias("doc_id"),
            "feed",
            "seq",
        )
        .where(
            "item_id IS NOT NULL AND date_begin IS NOT NULL AND date_end IS NOT NULL"
        )
    )
    return dedupe_ordered(
        offers,
        [*SERIES_KEYS, "date_begin", "date_end"],
        is_legacy.desc(),
        F.desc("seq"),
    )


def filter_valid_offers(documents: DataFrame) -> DataFrame:
    """Drop cancellations, rows with a null item or date, and reversed date ranges."""
    return documents.where(f"item_id != {CANCELLATION_CODE} AND date_begin <= date_end")


def find_invalid_documents(documents: DataFrame) -> DataFrame:
    """Return rows that are unusable or need repair, with the first failed check as `reason`."""
    reason = (
        F.when(F.expr("doc_id IS NULL AND feed != 'legacy'"), "no_doc_id")
        .when(F.col("item_id") == CANCELLATION_CODE, None)
        .when(F.expr("item_id IS NULL"), "no_item")
        .when(has_sentinel_begin(), "sentinel_begin")
        .when(F.expr("date_begin IS NULL OR date_end IS NULL"), "bad_date")
        .when(F.expr("date_begin > date_end"), "reversed")
        .when(F.expr("price_promo IS NULL"), "no_promo_price")
        .when(
            is_invalid_regular_price(F.col("price_before"), F.col("price_promo")),
            "bad_regular_price",
        )
    )
    parsed = documents.withColumn("date_begin", parse_date_prefix("begin_text"))
    return parsed.select(
        "seq", "feed", "store_id", "doc_id", reason.alias("reason")
    ).where("reason IS NOT NULL")


def find_overlapping_offers(merged_offers: DataFrame) -> DataFrame:
    """Find pairs of overlapping offers for the same store and item. The winner is the one a rebuild prefers.

    The winner never starts before the loser, so they overlap if and only if the winner's start date is in the
    loser's date range. Joining on that date finds each conflict once and avoids a per-series cross join. The loser's
    range is capped at the series' latest start date, so open-ended offers add no extra cost.
    """
    offers = filter_valid_offers(merged_offers).withColumn(
        "rank", F.struct(*offer_precedence_keys())
    )
    winners = offers.selectExpr(
        *SERIES_KEYS,
        "date_begin AS overlap_begin",
        "struct(rank, date_end, price_promo) AS winner",
    )
    latest_starts = offers.groupBy(*SERIES_KEYS).agg(
        F.max("date_begin").alias("last_begin")
    )
    losers = join_lookup(offers, latest_starts, SERIES_KEYS).withColumn(
        "contested_until", F.least("date_end", "last_begin")
    )
    return (
        join_on_dates(
            winners,
            "overlap_begin",
            losers,
            "date_begin",
            "contested_until",
            stretch_days=8,
        )
        .where("winner.rank > rank")
        .selectExpr(
            "winner.rank.seq AS winner_seq",
            "seq AS loser_seq",
            *SERIES_KEYS,
            "overlap_begin",
            "least(winner.date_end, date_end) AS overlap_end",
            "winner.price_promo IS DISTINCT FROM price_promo AS price_differs",
        )
    )
