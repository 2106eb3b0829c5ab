"""Joins that handle data skew on a store, item or series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.rows import SERIES_KEYS, order_keys_item_first


def broadcast_join_on_store(
    rows: DataFrame, store_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join a lookup table with one row per store.

    The lookup is bounded by the number of stores rather than the data volume, so it is safe to broadcast
    and `rows` is never shuffled by store.
    """
    return rows.join(F.broadcast(store_lookup), "store_id", how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Column | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregated lookup that grows with the data.

    Spark broadcasts the lookup if it is small enough. Otherwise it can split a hot key across tasks, but only
    if both sides come directly from a shuffle. An aggregate on the join key does not, hence the rebalance hint.
    When `rows` is one of the largest tables, `materialize_lookup` is worth the extra step.
    """
    return rows.join(
        lookup.hint("rebalance"), on if isinstance(on, Column) else list(on), how
    )


def join_on_dates(
    rows: DataFrame,
    date_col: str,
    intervals: DataFrame,
    first: str,
    last: str,
    how: str = "inner",
    stretch_days: int = 32,
) -> DataFrame:
    """Range join each row to the intervals of its series that contain its `date_col`, bounds inclusive.

    Dates are grouped into bins of `stretch_days` days and the bin is added to the join key. Each row is then
    compared only with nearby intervals, and even a single series is distributed across many tasks.
    """

    def get_date_bin(column: str) -> Column:
        return F.floor(F.unix_date(column) / stretch_days)

    key_aliases = {key: f"_interval_{key}" for key in (*SERIES_KEYS, "_stretch")}
    binned_intervals = (
        intervals.where(F.col(first) <= F.col(last))
        .withColumn(
            "_stretch", F.explode(F.sequence(get_date_bin(first), get_date_bin(last)))
        )
        .withColumnsRenamed(key_aliases)
    )
    join_condition = " AND ".join(
        [
            *(
                f"{key} = {key_aliases[key]}"
                for key in order_keys_item_first(key_aliases)
            ),
            f"{date_col} BETWEEN {first} AND {last}",
        ]
    )
    # Force a sort-merge join: Spark's size estimate ignores exploded rows and could wrongly trigger a broadcast.
    joined = rows.withColumn("_stretch", get_date_bin(date_col)).join(
        binned_intervals.hint("merge"), F.expr(join_condition), how
    )
    return joined.drop("_stretch", *key_aliases.values())
