"""The daily ledger: the facts per series and day that demand planning is built on.

Planning needs every day of a series, but most days have no sales. The ledger is sparse: it stores only days with
a record, plus each series' observation span. Feeds are unioned and aggregated rather than joined, so they need just
one shuffle by series, sized by their row count. Most days have a single record, so only skewed series are
pre-aggregated. Missing days are generated after the last shuffle, if at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.actions import run_concurrently
from shelfcast.functions.dates import date_spine
from shelfcast.functions.quantities import channel_quantities, net_quantity
from shelfcast.operators.item_links import get_direct_parents
from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.rows import (
    SERIES_KEYS,
    order_keys_item_first,
    series_day_sort_key,
    union_by_name,
)
from shelfcast.operators.sales import SALE_DAY_KEYS, filter_pos_sales
from shelfcast.operators.windows import series_window
from shelfcast.settings import CHILD_ITEMS_SINCE
from shelfcast.sizing import GroupSizes, estimate_num_tasks
from shelfcast.storage.scratch import checkpoint, materialize_lookup

_PROMO_COLUMNS = ("promo_type", "promo_day", "price_before", "price_promo")
# A sort-merge join sorts by its keys in the order used to partition its inputs.
_PARTITION_KEYS = order_keys_item_first(SERIES_KEYS)
# Maximum number of 64-bit words (one bit per day) in the promo bitmap filter, which bounds its broadcast size.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class Ledger:
    """Sparse daily facts. `days` has a row per series and recorded day; `spans` has a row per series ever sold.

    A series is *observed* from `first_day` to `last_day`, the last POS date of its store. `first_day` is the
    date of its `first_sale`, or earlier if it includes a child item.
    """

    days: DataFrame
    spans: DataFrame

    @property
    def facts(self) -> list[str]:
        """The column names of `days`, excluding the keys and `qty`."""
        return [
            name for name in self.days.columns if name not in (*SALE_DAY_KEYS, "qty")
        ]

    def where(self, condition: Column) -> Ledger:
        """Filter `days` by `condition`, dropping unneeded rows before the shuffle by series."""
        return replace(self, days=self.days.where(condition))

    def computed(self) -> Ledger:
        """Checkpoint `days` eagerly, for jobs that read it more than once."""
        return replace(self, days=checkpoint(self.days))

    @contextmanager
    def held(self) -> Iterator[Ledger]:
        """Like `computed`, but persist `days` partitioned and sorted until the block exits, so readers avoid a shuffle."""
        # A cheap presort leaves the full sort only runs to merge. The no-op filter stops Catalyst from eliminating it.
        presorted = self.days.sortWithinPartitions(
            series_day_sort_key("sale_date")
        ).where(F.spark_partition_id() >= 0)
        days = presorted.sortWithinPartitions(*_PARTITION_KEYS, "sale_date").persist(
            StorageLevel.DISK_ONLY
        )
        try:
            days.count()
            yield replace(self, days=days)
        finally:
            days.unpersist()

    def with_spans(self) -> DataFrame:
        """Join all recorded days to their series' span, dropping series that were never sold."""
        return self.days.join(self.spans, list(SERIES_KEYS))

    def observed(self) -> DataFrame:
        """Like `with_spans`, but keep only days within the span. A series with none gets a row for its last day."""
        same_series = " AND ".join(f"day.{key} = span.{key}" for key in SERIES_KEYS)
        within_span = F.expr(
            f"{same_series} AND sale_date BETWEEN first_day AND last_day"
        )
        return (
            self.days.alias("day")
            .join(self.spans.alias("span"), within_span, "right")
            .selectExpr(
                "span.*",
                "coalesce(sale_date, last_day) AS sale_date",
                "coalesce(qty, 0) AS qty",
                *self.facts,
            )
        )

    def spread(self) -> Ledger:
        """Repartition by series, sizing the partition count for all observed days rather than just recorded ones."""
        observed_days = self.spans.agg(
            F.sum(F.datediff("last_day", "first_day") + 1)
        ).first()[0]
        num_partitions = estimate_num_tasks(self.spans.sparkSession, observed_days)
        return Ledger(
            self.days.repartition(num_partitions, *_PARTITION_KEYS),
            self.spans.repartition(num_partitions, *_PARTITION_KEYS),
        )


def roll_up_to_parent(sales: DataFrame, parents: DataFrame) -> DataFrame:
    """Reassign the POS rows of child items to their direct parent, keeping the original item in `child_id`."""
    joined = sales.join(
        parents, F.expr("item_id = child_id AND channel = 'till'"), "left"
    )
    return joined.withColumn("item_id", F.coalesce("parent_id", "item_id")).drop(
        "parent_id"
    )


def build_daily_ledger(
    sales: DataFrame,
    item_links: DataFrame,
    calendar: DataFrame | None = None,
    stock: DataFrame | None = None,
    with_prices: bool = False,
    children_since: date = CHILD_ITEMS_SINCE,
    regular_from: date | None = None,
) -> Ledger:
    """Build the ledger from the given feeds. Daily `qty` is POS sales minus markdowns plus online sales.

    - `calendar` adds the promo type, day number and prices from each day's first calendar row.
    - `stock` adds each day's last stock count as `stock_qty`.
    - `with_prices` adds `price_base`, the maximum POS base price, treating an item's missing price as 0.
    - `regular_from` allows earlier days to be dropped unless they appear in `calendar`.
    """
    parents, sales_stats = run_concurrently(
        sales.sparkSession,
        lambda: materialize_lookup(get_direct_parents(item_links)),
        lambda: materialize_lookup(_aggregate_item_sales(sales)),
    )
    sales_stats = roll_up_to_parent(sales_stats, parents)
    pos_stats = filter_pos_sales(sales_stats)
    rolled_up_sales = roll_up_to_parent(sales, parents)
    feed_counts = [
        feed.selectExpr(*SERIES_KEYS, "1L AS records")
        for feed in (calendar, stock)
        if feed is not None
    ]
    group_sizes = GroupSizes.of(
        union_by_name(sales_stats, *feed_counts), SERIES_KEYS, "records"
    )

    quantities = channel_quantities()
    price = F.expr(
        "CASE WHEN channel = 'till' THEN coalesce(price_base, 0) END AS price_base"
    )
    feeds = [
        rolled_up_sales.withColumns(quantities).select(
            *SALE_DAY_KEYS, *quantities, price
        )
    ]
    intermediate_aggs, fact_aggs = {name: F.sum(name) for name in quantities}, {}
    if with_prices:
        fact_aggs["price_base"] = F.max("price_base")
        feeds.append(_impute_idle_item_prices(pos_stats))
    if calendar is not None:
        feeds.append(
            calendar.selectExpr(
                *SERIES_KEYS,
                "promo_date AS sale_date",
                "seq AS promo_seq",
                *_PROMO_COLUMNS,
            )
        )
        fact_aggs |= {name: F.min_by(name, "promo_seq") for name in _PROMO_COLUMNS}
        intermediate_aggs["promo_seq"] = F.min("promo_seq")
    if stock is not None:
        feeds.append(
            stock.selectExpr(
                *SERIES_KEYS, "stock_date AS sale_date", "seq AS stock_seq", "stock_qty"
            )
        )
        fact_aggs["stock_qty"] = F.max_by("stock_qty", "stock_seq")
        intermediate_aggs["stock_seq"] = F.max("stock_seq")

    def aggregate_daily(records: DataFrame) -> DataFrame:
        return records.groupBy(*SALE_DAY_KEYS).agg(
            *(
                expr.alias(name)
                for name, expr in (intermediate_aggs | fact_aggs).items()
            )
        )

    records = union_by_name(*feeds)
    if calendar is not None and regular_from is not None:
        records = _prefilter_recent_or_promoted(records, calendar, regular_from)
    days = aggregate_daily(
        group_sizes.thin(records, aggregate_daily).repartition(
            group_sizes.tasks, *_PARTITION_KEYS
        )
    )
    qty = net_quantity(
        F.expr("coalesce(till_qty, 0)"), F.col("markdown_qty"), F.col("online_qty")
    )
    return Ledger(
        days.select(*SALE_DAY_KEYS, qty.alias("qty"), *fact_aggs),
        _build_observation_spans(pos_stats, children_since),
    )


def _prefilter_recent_or_promoted(
    records: DataFrame, calendar: DataFrame, cutoff_date: date
) -> DataFrame:
    """Drop records before `cutoff_date` whose item no store promoted that day, without shuffling `records`.

    Each item and day maps to a bit in a hashed bitmap. Hash collisions only cause extra records to be kept.
    """

    def get_word_and_mask(date_col: str) -> tuple[Column, Column]:
        word_index = F.expr(
            f"pmod(xxhash64(bigint(item_id), shiftright(unix_date({date_col}), 6)), {_FILTER_WORDS})"
        )
        return word_index, F.expr(f"shiftleft(1L, unix_date({date_col}) & 63)")

    word_index, bit_mask = get_word_and_mask("promo_date")
    promos_by_word = calendar.where(F.col("promo_date") < cutoff_date).groupBy(
        word_index.alias("word")
    )
    bitmap = F.broadcast(promos_by_word.agg(F.bit_or(bit_mask).alias("bits")))
    word_index, bit_mask = get_word_and_mask("sale_date")
    is_needed = (F.col("sale_date") >= cutoff_date) | (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return (
        records.withColumn("word", word_index)
        .join(bitmap, "word", "left")
        .where(is_needed)
        .drop("word", "bits")
    )


def _aggregate_item_sales(sales: DataFrame) -> DataFrame:
    """Compute, in one pass, the item sales statistics needed for spans, price imputation and partition sizing."""
    return sales.groupBy(
        *SERIES_KEYS,
        "channel",
        F.expr("CASE WHEN price_base < 0 THEN sale_date END AS negative_day"),
    ).agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count("*").alias("records"),
    )


def _build_observation_spans(sold: DataFrame, children_since: date) -> DataFrame:
    """Build each series' observation span. A series with a child item starts no later than `children_since`."""
    child_start_date = F.when(F.col("child_id").isNotNull(), F.lit(children_since))
    start_dates = sold.groupBy(*SERIES_KEYS).agg(
        F.min("first_sale").alias("first_sale"),
        F.min(F.least("first_sale", child_start_date)).alias("first_day"),
    )
    return broadcast_join_on_store(
        start_dates, sold.groupBy("store_id").agg(F.max("last_sale").alias("last_day"))
    )


def _impute_idle_item_prices(sold: DataFrame) -> DataFrame:
    """Emit a zero-price row for days on which some, but not all, of a series' items have a negative price.

    After its first sale, an item has an implicit price of 0 on days without a row. That never changes the
    maximum of non-negative prices, so these rows are only needed where a feed has negative ones.
    """
    first_sales = sold.groupBy(*SERIES_KEYS, "child_id").agg(
        F.min("first_sale").alias("sale_date"), F.lit(1).alias("started")
    )
    negative_price_days = sold.where("negative_day IS NOT NULL").selectExpr(
        *SERIES_KEYS, "negative_day AS sale_date", "1 AS negative"
    )
    return (
        union_by_name(first_sales, negative_price_days)
        .groupBy(*SALE_DAY_KEYS)
        .agg(F.sum("started").alias("started"), F.sum("negative").alias("negative"))
        .withColumn("on_sale", F.sum("started").over(series_window("sale_date")))
        .where("negative < on_sale")
        .selectExpr(*SALE_DAY_KEYS, "0D AS price_base")
    )


def densify_ledger(ledger: Ledger, fill_from: date | None = None) -> DataFrame:
    """Return one row per series and observed day, with its span. Missing days get `qty` 0 and null facts.

    If `fill_from` is set, missing days before it are not generated.
    """
    date_window = series_window("sale_date")
    # Each row fills the gap after it. The first row of a series also fills the gap before it.
    fill_ranges = (
        ledger.spread()
        .observed()
        .withColumns(
            {
                "since": F.when(
                    F.row_number().over(date_window) == 1, F.col("first_day")
                ).otherwise(F.col("sale_date")),
                "until": F.coalesce(
                    F.date_sub(F.lead("sale_date").over(date_window), 1), "last_day"
                ),
            }
        )
    )
    dates = F.sequence("since", "until")
    if fill_from is not None:
        clipped_dates = F.coalesce(
            date_spine(F.greatest("since", F.lit(fill_from)), F.col("until")), F.array()
        )
        dates = F.when(
            F.col("sale_date") < fill_from,
            F.concat(F.array("sale_date"), clipped_dates),
        ).otherwise(clipped_dates)
    return fill_ranges.withColumn("day", F.explode(dates)).selectExpr(
        *ledger.spans.columns,
        "day AS sale_date",
        "IF(day = sale_date, qty, 0) AS qty",
        *(f"IF(day = sale_date, {name}, NULL) AS {name}" for name in ledger.facts),
    )


def build_dense_demand(ledger: Ledger) -> DataFrame:
    """Return the quantity and base price of every observed day. The price is null before a series' first sale."""
    price = "CASE WHEN sale_date >= first_sale THEN coalesce(price_base, 0) END AS price_base"
    return densify_ledger(ledger).selectExpr(*SALE_DAY_KEYS, "qty", price)
