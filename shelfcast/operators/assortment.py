"""Store assortments and the chain-wide item master."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.rows import (
    SERIES_KEYS,
    dedupe_ordered,
    deduplicate_keep_first,
    union_by_name,
)
from shelfcast.operators.stores import filter_planning_stores

LISTING_COLUMNS = (
    "seq",
    "store_id",
    "item_id",
    "item_class",
    "item_name",
    "first_seen",
)


def select_assortment_snapshot(assortment: DataFrame, edition: str) -> DataFrame:
    """Select a snapshot: 'current' for today's export, or 'known' for the assortment saved by earlier runs."""
    return assortment.where(F.col("edition") == edition).select(*LISTING_COLUMNS)


def refresh_assortment(
    known: DataFrame, current: DataFrame, run_date: date
) -> DataFrame:
    """Build the next 'known' snapshot, with one row per series in `current`.

    Existing items keep their first row, which preserves `first_seen`. For new items, `first_seen` is the day
    before the run, the latest day with sales data. Delisted items are dropped.
    """
    attributes = F.struct("seq", "item_class", "item_name", "first_seen")
    incoming = current.withColumn("first_seen", F.lit(run_date - timedelta(days=1)))
    combined = union_by_name(
        known.withColumn("is_current", F.lit(False)),
        incoming.withColumn("is_current", F.lit(True)),
    )
    return (
        combined.groupBy(*SERIES_KEYS)
        .agg(
            F.min_by(attributes, F.struct("is_current", "seq")).alias("kept"),
            F.bool_or("is_current").alias("listed"),
        )
        .where("listed")
        .select(*SERIES_KEYS, "kept.*")
        .select(*LISTING_COLUMNS)
    )


def diff_assortments(known: DataFrame, current: DataFrame) -> DataFrame:
    """Return the series that are 'new', 'delisted' or 'reclassified' in today's export.

    A refresh never updates an item's original class, so reclassifications would otherwise go undetected.
    """
    known_classes = deduplicate_keep_first(known, SERIES_KEYS, "item_class").selectExpr(
        *SERIES_KEYS, "item_class AS known_class", "1 AS was"
    )
    current_classes = deduplicate_keep_first(
        current, SERIES_KEYS, "item_class"
    ).selectExpr(*SERIES_KEYS, "item_class AS current_class", "1 AS stays")
    change_kind_expr = "CASE WHEN was IS NULL THEN 'new' WHEN stays IS NULL THEN 'delisted' ELSE 'reclassified' END"
    return (
        known_classes.join(current_classes, list(SERIES_KEYS), "full")
        .where(
            "was IS NULL OR stays IS NULL OR known_class IS DISTINCT FROM current_class"
        )
        .selectExpr(
            *SERIES_KEYS,
            f"{change_kind_expr} AS change_kind",
            "known_class",
            "current_class",
        )
    )


def item_master(assortment: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per item currently listed by a planning store, preferring the lowest `planning_pos`."""
    planning_stores = filter_planning_stores(stores).select("store_id", "planning_pos")
    listings = broadcast_join_on_store(
        select_assortment_snapshot(assortment, "current"), planning_stores
    )
    return dedupe_ordered(listings, ["item_id"], "planning_pos", "seq").select(
        "item_id", "item_class", "item_name", F.col("store_id").alias("source_store_id")
    )
