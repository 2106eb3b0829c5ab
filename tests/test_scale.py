"""Physical plan checks that the jobs scale to large and skewed data."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shelfcast.jobs import JOBS
from shelfcast.operators import episodes, item_links, ledger, promo_documents
from shelfcast.operators.clean_sales import build_sales_runs, explode_sales_runs
from shelfcast.operators.joins import join_lookup, join_on_dates
from shelfcast.operators.promo_calendar import explode_promos, rebuild_promo_calendar
from shelfcast.plans import demand, planning
from shelfcast.plans.forecasting import resolve_forecast_stores, read_past_examples
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.feeds import Feeds
from shelfcast.storage import scratch
from shelfcast.storage.saved_table import VersionedTable
from shelfcast.storage.scratch import materialize_lookup
from shelfcast.storage.workspace import Workspace
from tests.comparison import assert_same_rows, values


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled, so queries are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(large, monkeypatch) -> list[str]:
    """Capture the physical plans of DataFrames that are checkpointed, written or collected to Arrow during the test."""
    large.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plans = []

    def wrap_with_plan_capture(method, df_index: int):
        def wrapper(*args):
            plans.append(get_physical_plan(args[df_index]))
            return method(*args)

        return wrapper

    df_class = type(large.range(1))
    monkeypatch.setattr(
        df_class, "checkpoint", wrap_with_plan_capture(df_class.checkpoint, 0)
    )
    monkeypatch.setattr(
        df_class, "toArrow", wrap_with_plan_capture(df_class.toArrow, 0)
    )
    monkeypatch.setattr(
        VersionedTable, "_write", wrap_with_plan_capture(VersionedTable._write, 1)
    )
    monkeypatch.setattr(scratch, "_stored", wrap_with_plan_capture(scratch._stored, 0))
    return plans


def test_sales_scans_push_down_store_filter_and_prune_columns(large, small_chain):
    large.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        demand.gap_free_demand(large, small_chain, stores=[57, 571])
    )
    scans = re.findall(r"FileScan.*daily_sales.*", plan)
    assert scans
    assert all(
        "In(store_id, [57,571])" in scan and "sum_total" not in scan for scan in scans
    )


def test_date_gaps_are_filled_after_last_shuffle(large, small_chain):
    for job in (
        demand.gap_free_demand,
        demand.rolling_demand_history,
        demand.lost_sales,
        JOBS["clean_daily_sales"],
    ):
        plan = get_physical_plan(job(large, small_chain))
        assert plan.index("Generate") < plan.index("Exchange")


def test_all_episode_steps_share_one_sort(large, small_chain):
    daily_ledger = demand.read_ledger(
        Feeds(large, small_chain), with_stock=True, with_prices=True
    )
    post_join_plan = get_physical_plan(
        episodes.promo_episodes(daily_ledger, DEFAULT_RUN_DATE)
    ).split("SortMergeJoin")[0]
    assert post_join_plan.count("Sort [") == 1
    assert "Exchange" not in post_join_plan


@pytest.mark.parametrize(
    "name", ["baseline_demand", "promo_episodes", "promo_uplift", "clean_daily_sales"]
)
def test_demand_job_scans_sales_at_most_twice_without_shuffled_hash_join(
    large, small_chain, plans, name
):
    JOBS[name](large, small_chain).toArrow()
    assert len(re.findall(r"FileScan.*daily_sales", "\n".join(plans))) <= 2
    assert not [plan for plan in plans if "ShuffledHashJoin" in plan]


def make_offers_df(
    session, num_offers: int, begin_expr: str, end_expr: str
) -> DataFrame:
    return session.range(num_offers).selectExpr(
        "id AS seq",
        "'current' AS feed",
        "1L AS store_id",
        "1L AS item_id",
        f"{begin_expr} AS date_begin",
        f"{end_expr} AS date_end",
        *(
            f"1 AS {name}"
            for name in ("price_before", "price_promo", "promo_code", "doc_id")
        ),
    )


def test_calendar_rebuild_distributes_skewed_series_across_partitions(large):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_offers = make_offers_df(
        large,
        7300,
        "DATE '2019-01-01' + int(id % 730)",
        "DATE '2019-01-01' + int(id % 730 + id DIV 730)",
    )
    partition_sizes = values(
        rebuild_promo_calendar(skewed_offers).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 739 and max(partition_sizes) < 739 / 3


def test_open_ended_offer_is_exploded_across_partitions(large):
    promo_days = explode_promos(
        make_offers_df(large, 1, "DATE '2020-01-15'", "DATE '9999-12-31'")
    )
    partition_stats = promo_days.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("days"), F.max("promo_day").alias("last")
    )
    partition_sizes, max_promo_days = zip(*values(partition_stats, "days", "last"))
    assert (
        sum(partition_sizes) == max(max_promo_days) == 2_914_621
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_daily_forecast_does_not_explode_date_gaps(large, small_chain, plans):
    JOBS["daily_forecast_run"](large, small_chain).toArrow()
    assert [plan for plan in plans if "empty_days" in plan]
    assert not re.findall(
        r"Generate explode\(sequence\(0, empty_days", "\n".join(plans)
    )


def test_past_examples_are_shuffled_before_exploding_to_daily_rows(
    large, small_chain, plans
):
    feeds = Feeds(large, small_chain)
    plan = get_physical_plan(
        read_past_examples(
            feeds, resolve_forecast_stores(feeds, None), DEFAULT_RUN_DATE
        )
    )
    assert plan.index("Generate posexplode(array(qty_0") < plan.index("Exchange")
    assert not re.findall(
        r"Generate explode\(sequence\(0, empty_days", "\n".join([*plans, plan])
    )


def test_clean_sales_sorts_once_without_materializing_regular_pos_days(
    large, sample_chain, monkeypatch
):
    row_counts, original_stored = [], scratch._stored

    def store_and_count(df: DataFrame, path: str) -> DataFrame:
        row_counts.append((df := original_stored(df, path)).count())
        return df

    monkeypatch.setattr(scratch, "_stored", store_and_count)
    plan = get_physical_plan(JOBS["clean_daily_sales"](large, sample_chain))
    assert (
        len(row_counts) == 1
        and row_counts[0] < Feeds(large, sample_chain).table("daily_sales").count() / 3
    )
    assert plan.count("Sort [") == 1 and "ExistingRDD" not in plan


def test_overlap_join_clips_open_ended_offers_to_latest_competing_start(
    large, monkeypatch
):
    interval_lengths = []

    def spy_join_on_dates(df, date_col, intervals, start_col, end_col, **kwargs):
        interval_lengths.extend(
            values(
                intervals.select(F.datediff(end_col, start_col).alias("days")), "days"
            )
        )
        return join_on_dates(df, date_col, intervals, start_col, end_col, **kwargs)

    monkeypatch.setattr(promo_documents, "join_on_dates", spy_join_on_dates)
    offers = make_offers_df(
        large, 3, "DATE '2020-01-01' + int(id)", "DATE '9999-12-31'"
    )
    assert values(
        promo_documents.find_overlapping_offers(offers), "winner_seq", "loser_seq"
    ) == [(1, 0), (2, 0), (2, 1)]
    assert interval_lengths == [0, 1, 2]


def test_cycle_detection_stays_linear_on_long_path_between_two_cycles(
    large, monkeypatch
):
    edges = [(node, node + 1) for node in range(60)] + [(1, 0), (60, 58)]
    row_counts, original_stored = [], scratch._stored

    def store_and_count(df: DataFrame, path: str) -> DataFrame:
        row_counts.append((df := original_stored(df, path)).count())
        return df

    monkeypatch.setattr(scratch, "_stored", store_and_count)
    links = large.createDataFrame(
        [(1, *edge) for edge in edges], "store_id long, entity_id long, item_id long"
    )
    cyclic_edges = values(
        item_links.flag_cycles(scratch.checkpoint(links)).where("loops"),
        "entity_id",
        "item_id",
    )
    assert cyclic_edges == [(0, 1), (1, 0), (58, 59), (59, 60), (60, 58)]
    assert max(row_counts) <= 2 * len(edges)


def test_promo_level_reuses_item_partitioning(large, small_chain):
    plan = get_physical_plan(planning.promo_level(large, small_chain))
    assert plan.index("campaign_qty") < plan.index("Exchange")


def test_duplicate_keys_are_aggregated_to_daily_rows_before_windowing(
    large, empty_chain
):
    sales = large.range(1_000_000).selectExpr(
        "'till' AS channel",
        "1L AS store_id",
        "1L AS item_id",
        "date_add(DATE '2022-01-01', int(id % 10)) AS sale_date",
        "1D AS qty",
        "double(id) AS price_base",
    )
    ledger_days = ledger.build_daily_ledger(
        sales, Feeds(large, empty_chain).table("item_links")
    ).days
    assert "partial_sum" in get_physical_plan(ledger_days)
    assert [row.qty for row in ledger_days.collect()] == [100_000] * 10


def test_unaggregated_skewed_series_is_distributed_across_partitions(
    large, empty_chain
):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pos_sales = large.range(200_000).selectExpr(
        "id AS seq",
        "'till' AS channel",
        "1L AS store_id",
        "IF(id % 100 = 0, id, 1) AS item_id",
        "date_add(DATE '2022-01-01', int(id % 211)) AS sale_date",
        *(f"double(id) AS {name}" for name in ("qty", "price_base", "sum_total")),
    )
    feeds = Feeds(large, empty_chain)
    cleaned = explode_sales_runs(
        build_sales_runs(
            pos_sales, feeds.table("assortment"), feeds.table("price_history")
        )
    )
    partition_sizes = values(cleaned.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 50_000


def test_lookup_broadcast_depends_on_materialized_size_not_source_size(large):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    df = large.range(500_000).selectExpr("id AS item_id")
    for num_items, is_broadcast in [(100, True), (400_000, False)]:
        lookup = materialize_lookup(df.where(F.col("item_id") < num_items).distinct())
        assert (
            "BroadcastHashJoin" in get_physical_plan(df.join(lookup, "item_id"))
        ) == is_broadcast


@pytest.mark.parametrize(
    "join",
    [join_lookup, lambda df, lookup, *args: df.join(materialize_lookup(lookup), *args)],
)
def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(large, join):
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    large.conf.set("spark.sql.shuffle.partitions", "32")
    df = large.range(300_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS item_id"
    )
    lookup = large.range(1000).groupBy(F.expr("id DIV 2 AS item_id")).count()
    joined = join(df, lookup, ["item_id"], "left")
    assert joined.toArrow().num_rows == 300_000
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize(
    "file_format, one_file_each", [("parquet", False), ("csv", False), ("csv", True)]
)
def test_file_count_scales_with_store_size_unless_single_file_requested(
    large, out_dir, file_format, one_file_each
):
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = large.range(300_000, numPartitions=8).selectExpr(
        "id", "IF(id % 1000 = 0, 57, 1354) AS store_id"
    )
    table = Workspace(large, out_dir).table(
        "rows", "store_id", file_format=file_format, one_file_each=one_file_each
    )
    assert_same_rows(table.save(df), df)
    partition_dirs = [
        path.parent.name for path in Path(out_dir).rglob(f"*.{file_format}")
    ]
    assert partition_dirs.count("store_id=57") == 1
    assert (
        partition_dirs.count("store_id=1354") == 1
        if one_file_each
        else partition_dirs.count("store_id=1354") >= 4
    )


def test_read_avoids_shuffle_for_small_upserts_and_unchanged_partitions(
    spark, large, out_dir
):
    df = spark.range(100_000).selectExpr(
        "id % 2 AS store_id", "id AS item_id", "0 AS value"
    )
    table = Workspace(spark, out_dir).store_table("rows")
    table.upsert(df, ["item_id"])
    for value in (1, 2):
        table.upsert(
            df.where("item_id = 1").withColumn("value", F.lit(value)), ["item_id"]
        )
    assert values(table.read().groupBy("value").count(), "value", "count") == [
        (0, 99_999),
        (2, 1),
    ]
    assert not re.findall(r"\bExchange|Sort|Window", get_physical_plan(table.read()))

    no_broadcast_table = Workspace(large, out_dir).table("rows")
    assert not re.findall(
        "Exchange|Join", get_physical_plan(no_broadcast_table.read([0]))
    )
    assert_same_rows(no_broadcast_table.read(), table.read())
