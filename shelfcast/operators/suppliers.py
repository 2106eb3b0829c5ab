"""Supplier terms per series, derived from the supplier change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.rows import SERIES_KEYS, dedupe_ordered, union_by_name
from shelfcast.operators.windows import series_window
from shelfcast.storage.scratch import checkpoint

SUPPLIER_TERM_COLUMNS = ("supplier", "lead_days", "cost")
# Changes are applied in this order, regardless of when their files arrive.
CHANGE_ORDER = ("change_time", "file_path", "line_no")
# The only operation that activates terms. Any other operation ends them.
INSERT = "insert"


def get_latest_change_per_operation(changes: DataFrame) -> DataFrame:
    """Return the latest change per series and operation. Earlier changes can never affect the current terms."""
    projected_changes = changes.select(
        *SERIES_KEYS, "operation", *CHANGE_ORDER, *SUPPLIER_TERM_COLUMNS
    )
    return dedupe_ordered(
        projected_changes,
        [*SERIES_KEYS, "operation"],
        *map(F.desc_nulls_last, CHANGE_ORDER),
    )


def get_latest_terms(latest_changes: DataFrame) -> DataFrame:
    """Return each term's latest non-null value per series. `in_force` is true if the latest change is an insert."""
    sort_key = F.struct(*CHANGE_ORDER)
    return latest_changes.groupBy(*SERIES_KEYS).agg(
        *(
            F.max_by(term, F.when(F.col(term).isNotNull(), sort_key)).alias(term)
            for term in SUPPLIER_TERM_COLUMNS
        ),
        F.max("change_time").alias("change_time"),
        (F.max_by("operation", sort_key) == INSERT).alias("in_force"),
    )


def apply_supplier_changes(
    changes: DataFrame, snapshot: DataFrame | None = None
) -> DataFrame:
    """Apply `changes` to an optional `snapshot` and return the active terms.

    Snapshot rows are treated as inserts ordered before any change with the same timestamp. The snapshot has no
    tombstones, so a late-arriving older insert restores a deleted item.
    """
    all_changes = (
        changes
        if snapshot is None
        else union_by_name(changes, snapshot.withColumn("operation", F.lit(INSERT)))
    )
    return (
        get_latest_terms(get_latest_change_per_operation(all_changes))
        .where("in_force")
        .drop("in_force")
    )


def build_supplier_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of supplier terms, with each validity period and the operation that ended it.

    The number of changes per series is unbounded, so the window is also partitioned by day. The first change from
    the series' next change date is copied into each day's partition to close that day's last period.
    """
    deduplicated = dedupe_ordered(
        changes, [*SERIES_KEYS, "change_time"], F.desc("file_path"), F.desc("line_no")
    )
    events = checkpoint(
        deduplicated.selectExpr(
            *SERIES_KEYS,
            "date(change_time) AS day",
            "struct(change_time, operation) AS event",
            *SUPPLIER_TERM_COLUMNS,
        )
    )
    boundary_events = (
        events.groupBy(*SERIES_KEYS, "day")
        .agg(F.min("event").alias("event"))
        .withColumn("event", F.lead("event").over(series_window("day")))
        .where("event IS NOT NULL")
    )
    day_window = Window.partitionBy(*SERIES_KEYS, "day").orderBy("event.change_time")
    return (
        union_by_name(events, boundary_events)
        .withColumn("next", F.lead("event").over(day_window))
        .where(f"event.operation = '{INSERT}' AND date(event.change_time) = day")
        .selectExpr(
            *SERIES_KEYS,
            "event.change_time AS valid_from",
            "next.change_time AS valid_to",
            "next.operation AS ended_by",
            *SUPPLIER_TERM_COLUMNS,
        )
    )
