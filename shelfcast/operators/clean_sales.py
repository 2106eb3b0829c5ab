"""Clean daily sales for use as forecast input.

Unlike the planning ledger, this does not aggregate POS rows from the same day, and it zero-fills a series from the
date the store listed the item rather than from its first sale.

Most of those days have no sales, so they are run-length encoded: a *run* is a row that also represents the `empty_days`
after it. Sums, counts and last dates are computed on the runs; only `explode_sales_runs` generates a row per day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.codes import map_lookup
from shelfcast.functions.quantities import channel_quantities, net_quantity
from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.rows import (
    SERIES_KEYS,
    in_stores,
    order_keys_item_first,
    select_stores,
    union_by_name,
)
from shelfcast.operators.sales import SALE_DAY_KEYS, filter_pos_sales
from shelfcast.operators.windows import cumulative_frame
from shelfcast.settings import STORE_SUCCESSORS
from shelfcast.sizing import estimate_num_tasks
from shelfcast.storage.scratch import materialize_lookup

# The price code of days excluded from forecasting, and the maximum number of rows a code is forward-filled.
SPECIAL_PRICE_CODE = 3
CODE_FILL_LIMIT_ROWS = 7

_POS_VALUE_COLUMNS = ("qty", "price_base", "sum_total")
_DAILY_VALUE_COLUMNS = ("markdown_qty", "online_qty", "price", "price_code")
# A day counts as skewed if enough of its rows appear in a 1-in-N sample of POS rows. This only affects performance.
_SAMPLE_ONE_IN, _CROWDED_SAMPLE = 64, 4
_LANE_ROWS = 100_000


def union_successor_sales(
    sales: DataFrame, successors: Mapping[int, int] = STORE_SUCCESSORS
) -> DataFrame:
    """Return all rows, plus a copy of each POS row assigned to its store's successor, if there is one."""
    successor_id = F.when(
        F.col("channel") == "till", map_lookup("store_id", successors)
    )
    return sales.withColumn(
        "store_id", F.explode(F.array(F.col("store_id"), successor_id))
    ).where("store_id IS NOT NULL")


def build_sales_runs(
    sales: DataFrame,
    known: DataFrame,
    price_history: DataFrame,
    stores: Sequence[int] | None = None,
    day_facts: Sequence[DataFrame] = (),
    successors: Mapping[int, int] = STORE_SUCCESSORS,
    series_facts: Sequence[DataFrame] = (),
    by_store: bool = False,
) -> DataFrame:
    """Build runs of net POS sales and listed items' zero-sales days, with the latest price `code` and its age in rows.

    A successor store's own and inherited sales are aggregated to one row per item and day, so `sales` must include
    the predecessors of `stores`. Each table in `day_facts` has at most one row per series and `sale_date`; its other
    columns are added to that day's rows. This is equivalent to a left join, but avoids shuffling the zero-sales days.
    The same applies to `series_facts`, which have at most one row per series.

    `by_store` range-partitions by store and item, sizing partitions so that a task can still sort one after the runs
    are exploded. The result can then be written per store without another shuffle.

    A first pass aggregates the sparse day-level data, such as markdowns, into day summaries (the `note` column). The
    POS rows are then shuffled once, by series, with each day's summary sorted ahead of them.
    """
    if stores is not None:
        sales = select_stores(
            sales,
            [
                *stores,
                *(
                    predecessor
                    for predecessor, successor in successors.items()
                    if successor in stores
                ),
            ],
        )
    events = union_by_name(
        union_successor_sales(sales, successors).withColumns(channel_quantities()),
        price_history.selectExpr(
            *SERIES_KEYS,
            "price_date AS sale_date",
            "seq AS price_seq",
            "price",
            "price_code",
        ),
        known.where("first_seen IS NOT NULL").selectExpr(
            *SERIES_KEYS, "first_seen AS sale_date", "true AS listed"
        ),
    )
    is_successor = in_stores(successors.values())
    day_summaries = materialize_lookup(
        _build_day_summaries(select_stores(events, stores), is_successor)
    )
    store_end_dates = day_summaries.groupBy("store_id").agg(
        F.max("last_sale").alias("last_day")
    )
    skewed_days = day_summaries.where(F.col("sampled") >= _CROWDED_SAMPLE)

    pos_sales = (
        select_stores(filter_pos_sales(sales), stores)
        .where(~is_successor)
        .select(*SALE_DAY_KEYS, "seq", *_POS_VALUE_COLUMNS)
    )
    summary_rows = day_summaries.where("item_id IS NOT NULL").drop(
        "last_sale", "sampled"
    )
    summary_rows = summary_rows.select(
        *SALE_DAY_KEYS,
        *_POS_VALUE_COLUMNS,
        "is_sale",
        "listed",
        F.struct("sale_date", *_DAILY_VALUE_COLUMNS).alias("note"),
    )
    tagged_day_facts = [
        table.withColumn("fact_no", F.lit(index))
        for index, table in enumerate(day_facts)
    ]
    valid_series_facts = [table.where("item_id IS NOT NULL") for table in series_facts]
    default_bucket = F.lit(0).cast("long")
    rows = union_by_name(
        pos_sales.withColumn("is_sale", F.lit(True)), summary_rows, *tagged_day_facts
    ).withColumn("lane", default_bucket)
    if not skewed_days.isEmpty():
        rows = _salt_skewed_days(rows, pos_sales, skewed_days, valid_series_facts)
    rows = union_by_name(
        rows,
        *(table.withColumn("lane", default_bucket) for table in valid_series_facts),
    )
    if by_store:
        rows = rows.repartitionByRange(
            estimate_num_tasks(
                rows.sparkSession,
                _estimate_exploded_rows(day_summaries, store_end_dates),
            ),
            *SERIES_KEYS,
            "lane",
        )
    day_fact_columns = [table.drop(*SALE_DAY_KEYS).columns for table in day_facts]
    series_fact_columns = [
        name for table in series_facts for name in table.drop(*SERIES_KEYS).columns
    ]
    return _forward_fill_price_codes(
        _apply_day_summaries(
            rows, store_end_dates, day_fact_columns, series_fact_columns
        )
    )


def explode_sales_runs(runs: DataFrame, *series_fact_columns: str) -> DataFrame:
    """Explode runs into POS rows and zero-sales days, with the effective `price_code` and `series_fact_columns`."""
    run_columns = (
        *SALE_DAY_KEYS,
        *series_fact_columns,
        "lane",
        "empty_days",
        "closes_day",
        "code",
        "code_age",
    )
    first_row_values = [
        F.expr(f"CASE WHEN step = 0 THEN {name} END AS {name}")
        for name in runs.drop(*run_columns, "qty").columns
    ]
    return runs.withColumn("step", F.expr("explode(sequence(0, empty_days))")).select(
        *SERIES_KEYS,
        F.expr("date_add(sale_date, step) AS sale_date"),
        F.expr("IF(step = 0, qty, 0) AS qty"),
        *first_row_values,
        *series_fact_columns,
        F.expr(
            f"CASE WHEN code_age + step <= {CODE_FILL_LIMIT_ROWS} THEN code END AS price_code"
        ),
    )


def has_special_price(code: int = SPECIAL_PRICE_CODE) -> Column:
    """Return whether a row's effective price code is the special code. Null-safe, so it can be negated."""
    return F.col("price_code").eqNullSafe(code)


def drop_price_code_days(coded: DataFrame, code: int = SPECIAL_PRICE_CODE) -> DataFrame:
    """Drop specially priced days, whose atypical demand would bias the forecast."""
    return coded.where(~has_special_price(code))


def build_clean_spans(runs: DataFrame, code: int = SPECIAL_PRICE_CODE) -> DataFrame:
    """Return the span of each run that `drop_price_code_days` keeps, from `sale_date` (which holds `qty`) to `until`.

    A code can only cover a prefix of a run, or of a day's rows. A day therefore has clean rows if its last row is
    clean, and the spans with `closes_day` cover each such day exactly once.
    """
    excluded_days_sql = (
        f"IF(code <=> {code}, greatest({CODE_FILL_LIMIT_ROWS + 1} - code_age, 0), 0)"
    )
    return (
        runs.withColumn("covered", F.expr(f"int({excluded_days_sql})"))
        .where("covered <= empty_days")
        .selectExpr(
            *SERIES_KEYS,
            "lane",
            "closes_day",
            "date_add(sale_date, covered) AS sale_date",
            "date_add(sale_date, empty_days) AS until",
            "IF(covered = 0, qty, 0) AS qty",
        )
    )


def filter_recent_spans(spans: DataFrame, days: int) -> DataFrame:
    """Keep spans overlapping their series' last `days`, a superset of those overlapping the store's. Needs no shuffle."""
    age = F.datediff(F.max("until").over(_lane_window()), "until")
    return spans.withColumn("age", age).where(F.col("age") < days).drop("age", "lane")


def _lane_window(*order: str) -> WindowSpec:
    return Window.partitionBy(*order_keys_item_first(SERIES_KEYS), "lane").orderBy(
        *order
    )


def _build_day_summaries(events: DataFrame, is_successor: Column) -> DataFrame:
    """Summarize each day with more than plain POS rows. A successor store's summary is also its daily sales row.

    All POS rows contribute to their store's `last_sale`. Unsampled rows contribute nothing else: they are aggregated
    into one row per store with a null item.
    """
    is_pos = F.col("channel").eqNullSafe("till")
    is_sampled = is_pos & ~is_successor & (F.xxhash64("seq") % _SAMPLE_ONE_IN == 0)
    needs_summary = ~is_pos | is_successor | is_sampled

    def successor_pos_value(name: str) -> Column:
        return F.when(is_pos & is_successor, F.col(name))

    return events.groupBy(
        "store_id",
        *(F.when(needs_summary, F.col(name)).alias(name) for name in SALE_DAY_KEYS[1:]),
    ).agg(
        F.max(F.when(is_pos, F.col("sale_date"))).alias("last_sale"),
        F.count_if(is_sampled).alias("sampled"),
        F.bool_or(is_pos & is_successor).alias("is_sale"),
        F.sum(successor_pos_value("till_qty")).alias("qty"),
        F.avg(successor_pos_value("price_base")).alias("price_base"),
        F.sum(F.when(is_pos & is_successor, F.expr("coalesce(sum_total, 0)"))).alias(
            "sum_total"
        ),
        *(F.sum(name).alias(name) for name in ("markdown_qty", "online_qty")),
        *(F.max_by(name, "price_seq").alias(name) for name in ("price", "price_code")),
        F.max("listed").alias("listed"),
    )


def _estimate_exploded_rows(
    day_summaries: DataFrame, store_end_dates: DataFrame
) -> int | None:
    """Estimate an upper bound on the exploded row count: listed items' days, day summaries and POS rows."""
    listed_days = F.expr("IF(listed, greatest(datediff(last_day, sale_date), 0), 0)")
    return (
        broadcast_join_on_store(day_summaries, store_end_dates)
        .agg(F.sum(listed_days + 1 + F.col("sampled") * _SAMPLE_ONE_IN))
        .first()[0]
    )


def _salt_skewed_days(
    rows: DataFrame,
    pos_sales: DataFrame,
    skewed_days: DataFrame,
    series_facts: list[DataFrame],
) -> DataFrame:
    """Salt skewed days into buckets (`lane`), so that the size of a task's sort is bounded by the number of days.

    An earlier price code is never filled past a day's first few rows, and later days do not depend on the number of
    remaining rows. Only those first rows stay in bucket 0 with their series. The rest are hashed into other buckets,
    with the day summary and facts replicated to each.
    """
    num_buckets = F.ceil(F.col("sampled") * _SAMPLE_ONE_IN / _LANE_ROWS).alias("lanes")
    row_number = F.row_number().over(
        Window.partitionBy(*order_keys_item_first(SALE_DAY_KEYS)).orderBy("seq")
    )
    ranked = pos_sales.join(
        materialize_lookup(skewed_days.select(*SALE_DAY_KEYS, num_buckets)),
        list(SALE_DAY_KEYS),
    ).withColumn("place", row_number)
    cutoffs = ranked.where(F.col("place") == CODE_FILL_LIMIT_ROWS + 1).selectExpr(
        *SALE_DAY_KEYS, "lanes", "seq AS cut"
    )
    for table in series_facts:
        cutoffs = cutoffs.join(table, list(SERIES_KEYS), "left")
    salts_sql = """CASE WHEN seq > cut THEN array(1 + pmod(xxhash64(seq, sale_date), lanes))
        WHEN note IS NOT NULL OR is_sale IS NULL THEN sequence(0L, coalesce(lanes, 0)) ELSE array(0L) END"""
    salted = rows.join(
        materialize_lookup(cutoffs), list(SALE_DAY_KEYS), "left"
    ).withColumn("salt", F.explode(F.expr(salts_sql)))
    bucket_id = F.expr(
        "IF(salt = 0, 0, shiftleft(bigint(unix_date(sale_date)), 32) + salt)"
    )
    return salted.withColumns(
        {"lane": bucket_id, "listed": F.expr("listed AND salt = 0")}
    ).drop("lanes", "cut", "salt")


def _apply_day_summaries(
    rows: DataFrame,
    store_end_dates: DataFrame,
    day_fact_columns: list[list[str]],
    series_fact_columns: list[str],
) -> DataFrame:
    """Forward-fill each summary onto its day's sales. If there are none, keep it as a zero-sales day for listed items.

    Zero-sales days extend to the store's last POS date. The fact columns are forward-filled in the same way: series
    facts have a null date and so sort first, and day facts sort before that day's summary.
    """
    window = _lane_window("sale_date", "seq", "is_sale")
    window_columns = {
        "note": F.last("note", ignorenulls=True).over(cumulative_frame(window)),
        "listed": F.max("listed").over(cumulative_frame(window)),
        "next_date": F.lead("sale_date").over(window),
    }
    window_columns |= {
        name: F.last(name, ignorenulls=True).over(cumulative_frame(window))
        for name in series_fact_columns
    }
    struct_by_column = dict.fromkeys(_DAILY_VALUE_COLUMNS, "note")
    for index, names in enumerate(day_fact_columns):
        facts = F.when(F.col("fact_no") == index, F.struct("sale_date", *names))
        window_columns[f"facts_{index}"] = F.last(facts, ignorenulls=True).over(
            cumulative_frame(window)
        )
        struct_by_column |= dict.fromkeys(names, f"facts_{index}")
    daily_values = {
        name: F.expr(
            f"IF({struct_name}.sale_date = sale_date, {struct_name}.{name}, NULL)"
        )
        for name, struct_name in struct_by_column.items()
    }
    return (
        broadcast_join_on_store(rows.withColumns(window_columns), store_end_dates)
        .withColumn(
            "closes_day", F.expr("lane = 0 AND next_date IS DISTINCT FROM sale_date")
        )
        .where("sale_date <= last_day AND (is_sale OR listed AND closes_day)")
        .select(
            *SALE_DAY_KEYS,
            "lane",
            "seq",
            "closes_day",
            F.expr(
                "IF(listed AND closes_day, datediff(least(next_date - 1, last_day), sale_date), 0) AS empty_days"
            ),
            net_quantity(
                F.col("qty"),
                daily_values.pop("markdown_qty"),
                daily_values.pop("online_qty"),
            ).alias("qty"),
            "price_base",
            "sum_total",
            *(value.alias(name) for name, value in daily_values.items()),
            *series_fact_columns,
        )
    )


def _forward_fill_price_codes(runs: DataFrame) -> DataFrame:
    """Replace `price_code` with the forward-filled `code` and its `code_age` in rows at the start of the run."""
    cumulative_window = cumulative_frame(_lane_window("sale_date", "seq"))
    last_code_position = F.max(
        F.when(F.col("price_code").isNotNull(), F.col("position"))
    ).over(cumulative_window)
    code = F.last("price_code", ignorenulls=True).over(cumulative_window)
    return (
        runs.withColumn(
            "position",
            F.sum(F.col("empty_days") + 1).over(cumulative_window)
            - F.col("empty_days"),
        )
        .withColumns({"code": code, "code_age": F.col("position") - last_code_position})
        .drop("seq", "position", "price_code")
    )
