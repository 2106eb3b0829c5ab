"""Helpers to union, filter, deduplicate and number rows. A *series* is one item in one store."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sizing import GroupSizes
from shelfcast.storage.scratch import checkpoint, materialize_lookup

SERIES_KEYS = ("store_id", "item_id")

# Sort keys for the arrival order of input lines. The path breaks ties between drop folder files with the same timestamp.
ARRIVAL_ORDER = ("seq", "file_path", "line_no")


def order_keys_item_first(keys: Sequence[str]) -> list[str]:
    """Put `item_id` first in `keys` to speed up sorting. Spark compares the first key cheaply, and store IDs mostly tie."""
    return sorted(keys, key=lambda key: key != "item_id")


def series_day_sort_key(date_col: str) -> Column:
    """Build a numeric sort key that groups rows by series and orders them by `date_col`, barring hash collisions.

    Spark sorts on a numeric prefix without reading the rows, which is several times faster than breaking ties.
    """
    return F.shiftleft(F.xxhash64(*SERIES_KEYS), 16).bitwiseOR(
        F.unix_date(date_col).bitwiseAND(0xFFFF)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def in_stores(store_ids: Iterable[int | str]) -> Column:
    """Build a `store_id IN (...)` predicate that can be pushed down to the scan."""
    ids_sql = ", ".join(str(int(store_id)) for store_id in store_ids)
    return F.expr(f"store_id IN ({ids_sql})" if ids_sql else "false")


def select_stores(rows: DataFrame, store_ids: Iterable[int] | None) -> DataFrame:
    """Filter rows to the given stores, or return all rows if `store_ids` is None."""
    return rows if store_ids is None else rows.where(in_stores(store_ids))


def dedupe_ordered(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first full row in `order`. Spark reduces to one row per key before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*order_keys_item_first(keys)).orderBy(*order)
    )
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def dedupe_in_ranges(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate like `dedupe_ordered` on mostly unique series and date `keys`, using bounded range partitions.

    The rows are sorted once and can be written partitioned by the first key without another shuffle.
    """
    [date_col] = set(keys) - set(SERIES_KEYS)
    row_number = F.row_number().over(
        Window.partitionBy(series_day_sort_key(date_col), *keys).orderBy(*order)
    )

    def dedupe(df: DataFrame) -> DataFrame:
        return df.withColumn("_place", row_number).where("_place = 1").drop("_place")

    group_sizes = GroupSizes.of(rows, SERIES_KEYS)
    return dedupe(
        group_sizes.thin(rows, dedupe).repartitionByRange(group_sizes.tasks, *keys)
    )


def deduplicate_keep_first(
    rows: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return `columns` from the row with the lowest `seq` per key. Numeric and date columns need no sort."""
    return rows.groupBy(*keys).agg(
        *(F.min_by(column, "seq").alias(column) for column in columns)
    )


def deduplicate_keep_last(
    rows: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return `columns` from the row with the highest `seq` per key."""
    return rows.groupBy(*keys).agg(
        *(F.max_by(column, "seq").alias(column) for column in columns)
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add a global row number in the given order, without moving all rows to a single partition.

    Rows are sorted globally and numbered within each partition. Only the partition offsets are computed in one task.
    """
    sorted_rows = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_rows.groupBy("_part").agg(
        F.min("_id").alias("lowest"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    offsets = materialize_lookup(
        partition_stats.select(
            "_part", (first + preceding_count - F.col("lowest")).alias("_shift")
        )
    )
    return (
        sorted_rows.join(offsets, "_part")
        .withColumn(output_col, F.expr("_id + _shift"))
        .drop("_part", "_id", "_shift")
    )
