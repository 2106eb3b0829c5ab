"""Tests that partition sizes stay bounded and rows are not shuffled unnecessarily."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import sizing
from shelfcast.jobs import JOBS
from shelfcast.operators import forecast, ledger, model_scoring
from shelfcast.plans import state, weekly
from shelfcast.plans.loads import LoadedFeeds
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.saved_table import VersionedTable
from shelfcast.storage.workspace import Workspace
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.tables import counts, document, files, make_promotion_rows, make_sales_rows

ONE_STORE = [{"store_id": 1, "forecast_on": True, "planning_pos": 1}]


@pytest.fixture
def tight(spark, monkeypatch):
    """Return a session with automatic broadcast joins disabled and a target of 500 rows per task."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def idle_items(chain) -> str:
    """Build a dataset of 60 items that sell once and stock out the next day, six months before the store's last sale."""
    sales = [
        row
        for item in range(1, 61)
        for row in make_sales_rows("2022-03-10", [2], item_id=item)
    ] + make_sales_rows("2022-09-04", [1])
    stock = [row for item in range(1, 61) for row in counts("2022-03-11", [0], item)]
    return chain(stores=ONE_STORE, daily_sales=sales, stock_levels=stock)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return np.unique(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"],
        return_counts=True,
    )[1].tolist()


def test_rolling_demand_partitions_are_sized_by_exploded_row_count(tight, idle_items):
    partition_sizes = count_rows_per_partition(
        JOBS["rolling_demand_history"](tight, idle_items)
    )
    assert (
        sum(partition_sizes) == 60 * 179
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_lost_sales_partitions_are_sized_by_exploded_row_count(tight, idle_items):
    partition_sizes = count_rows_per_partition(
        lost_sales := JOBS["lost_sales"](tight, idle_items)
    )
    assert values(lost_sales, "out_days", "lost_regular") == [(1, 1)] * 60
    assert max(partition_sizes) < 60 / 4


def test_rolling_median_partitions_are_sized_by_exploded_row_count(tight, idle_items):
    partition_sizes = count_rows_per_partition(
        JOBS["rolling_median_demand"](tight, idle_items)
    )
    assert (
        sum(partition_sizes) == 60 * 179
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def count_shuffled_rows(session, action) -> int:
    """Run `action` and return the number of shuffle records written."""
    spark_context = session.sparkContext._jsc.sc()

    def get_job_ids() -> set[int]:
        spark_context.listenerBus().waitUntilEmpty()
        return set(session.sparkContext.statusTracker().getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    action()
    tracker = session.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        spark_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def test_feature_table_enriches_skewed_days_without_shuffling_gap_filled_rows(
    tight, chain
):
    base_listing = {"edition": "known", "store_id": 1, "first_seen": date(2021, 9, 5)}
    data_dir = chain(
        stores=ONE_STORE,
        assortment=[
            {**base_listing, "item_id": item, "item_class": f"class {item}"}
            for item in range(1, 61)
        ],
        daily_sales=make_sales_rows("2022-09-04", [1]) * 1000
        + make_sales_rows("2021-01-01", [2], item_id=2),
        stock_levels=counts("2022-09-03", [4, 5]),
        promo_calendar=make_promotion_rows("2022-09-02", 3),
    )
    results = []
    num_shuffled = count_shuffled_rows(
        tight, lambda: results.append(JOBS["forecast_feature_table"](tight, data_dir))
    )
    assert_same_rows(results[0], get_expected_rows(data_dir, "forecast_feature_table"))
    assert 1000 < num_shuffled < 60 * 365 / 4


def test_stream_backlog_is_aggregated_across_partitions_without_changing_session_conf(
    tight, chain, monkeypatch
):
    data_dir = chain(
        daily_sales=[
            row
            for item in range(60)
            for row in make_sales_rows("2022-01-01", [1] * 200, item_id=item)
        ]
    )
    partition_sizes = []
    original_upsert = VersionedTable.upsert
    original_conf = tight.conf.getAll

    def spy_upsert(table, changes, *args, **kwargs):
        partition_sizes.extend(count_rows_per_partition(changes))
        original_upsert(table, changes, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "upsert", spy_upsert)
    assert (
        JOBS["stream_net_daily_sales"](tight, data_dir).count()
        == sum(partition_sizes)
        == 12_000
    )
    assert max(partition_sizes) < 2 * sizing.TASK_ROWS
    assert tight.conf.getAll == original_conf


def test_linear_model_matches_ridge_fit_without_checkpointing_examples(
    spark, empty_chain, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(1)),
        "checkpoint",
        lambda df: pytest.fail("the examples were copied"),
    )
    feature_cols = ("base", "week_level", "month_level", "promo_lift", "response")
    step_expr = "named_struct('step', n, 'discount', IF((id + n) % 3 = 0, n / 20, NULL), 'target', abs(sin(id * n)))"
    examples = spark.range(200).selectExpr(
        "1L AS store_id",
        "id AS item_id",
        "DATE '2022-01-01' AS origin",
        f"transform(sequence(1, 14), n -> {step_expr}) AS ahead",
        *(
            f"abs(cos(id * {index + 1})) AS {name}"
            for index, name in enumerate(feature_cols)
        ),
    )
    stores = (
        Feeds(spark, empty_chain)
        .table("stores")
        .unionByName(spark.sql("SELECT 1L AS store_id"), True)
    )
    weights = forecast.train_models(examples, stores, date(2022, 2, 1)).first().weights

    features = forecast._build_horizon_features(examples, stores).toArrow()
    design = np.column_stack(
        [np.ones(features.num_rows), *(features[name] for name in forecast.FEATURES)]
    )
    target = features["target"].to_numpy()
    penalty = np.diag([0] + [forecast.RIDGE_PENALTY] * len(forecast.FEATURES))
    expected = np.linalg.solve(
        design.T @ design + penalty, design.T @ (target - design[:, 1])
    )
    expected[1] += 1
    fitted = (design @ expected).clip(0)
    scale = (fitted @ target + forecast.CHAIN_PRIOR) / (
        fitted @ fitted + forecast.CHAIN_PRIOR
    )
    assert list(weights) == pytest.approx(expected * scale, abs=1e-9)


def test_incremental_batch_shuffles_history_only_during_compaction(
    spark, chain, out_dir, monkeypatch
):
    monkeypatch.setattr(state, "MAX_UNMERGED_UPDATES", 2)
    offer = document("2022-09-06", "2022-09-08", doc_id="late")
    feeds = Feeds(
        spark,
        chain(
            promo_calendar=make_promotion_rows("2017-01-01", 2000), promo_docs=[offer]
        ),
    )
    chain_state = state.ChainState(feeds, Workspace(spark, out_dir))
    shuffled_per_batch = [
        count_shuffled_rows(
            spark, lambda: chain_state.apply_batch(feeds.table("promo_docs"), [1])
        )
        for _ in range(4)
    ]
    assert 0 < max(shuffled_per_batch[1:3]) < 100
    assert (
        chain_state.calendar().count() == 2003
        and len(chain_state.calendar([1]).inputFiles()) == 1
    )


def test_trailing_means_share_one_shuffle(spark):
    biweekly_sales = spark.range(4000).selectExpr(
        "1L AS store_id",
        "id % 200 AS item_id",
        "DATE '2021-01-04' + int(id DIV 200 * 14) AS start",
        "DATE '2021-01-17' + int(id DIV 200 * 14) AS last_sale",
        *(f"1D AS qty_{offset}" for offset in range(14)),
    )
    means = model_scoring._compute_trailing_means(
        biweekly_sales.repartition(16).localCheckpoint()
    )
    assert 4000 <= count_shuffled_rows(spark, means.collect) < 5000


def build_ledger_days(session, data_dir: str, **options) -> DataFrame:
    tables = map(
        Feeds(session, data_dir).table,
        ("daily_sales", "item_links", "promo_calendar", "stock_levels"),
    )
    return ledger.build_daily_ledger(*tables, **options).days


@pytest.mark.parametrize("items", [200, 600])
def test_ledger_partition_size_stays_bounded_as_input_grows(tight, chain, items):
    sales = [
        row
        for item in range(items)
        for row in make_sales_rows("2022-01-01", [1] * 10, item_id=item)
    ]
    stock = [
        row for item in range(items) for row in counts("2022-02-01", [1] * 10, item)
    ]
    partition_sizes = count_rows_per_partition(
        build_ledger_days(tight, chain(daily_sales=sales, stock_levels=stock))
    )
    assert (
        sum(partition_sizes) == 20 * items
        and max(partition_sizes) < 2 * sizing.TASK_ROWS
    )


def test_skewed_series_is_partially_aggregated_before_shuffle(tight, chain):
    data_dir = chain(
        daily_sales=make_sales_rows("2022-09-01", [1, 2]) * 2000
        + make_sales_rows("2022-09-01", [7], item_id=2),
        promo_calendar=make_promotion_rows("2022-09-01", 1)
        + make_promotion_rows("2022-09-01", 1, promo_type=9) * 2000,
        stock_levels=counts("2022-09-02", [3]) * 2000 + counts("2022-09-02", [4]),
    )
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    ledger_days = build_ledger_days(tight, data_dir)
    assert 0 < count_shuffled_rows(tight, ledger_days.collect) < 100
    assert values(ledger_days, "qty", "promo_type", "stock_qty") == [
        (7, None, None),
        (2000, 5, None),
        (4000, None, 4),
    ]


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_rolling_median_prunes_old_days_before_shuffle_but_keeps_promo_days(
    spark, chain, monkeypatch, words
):
    monkeypatch.setattr(ledger, "_FILTER_WORDS", words)
    history = [
        row
        for item in range(1, 11)
        for row in make_sales_rows("2021-01-01", range(400), item_id=item)
    ]
    data_dir = chain(
        daily_sales=history + make_sales_rows("2022-03-12", [1]),
        promo_calendar=make_promotion_rows("2021-02-20", 3, promo_type=0),
        item_links=[{"entity_id": 2, "item_id": 1, "link_kind": "parent"}],
    )
    results = []
    num_shuffled = count_shuffled_rows(
        spark,
        lambda: results.append(
            JOBS["rolling_median_demand"](spark, data_dir).toArrow()
        ),
    )
    assert_same_rows(results[0], get_expected_rows(data_dir, "rolling_median_demand"))
    assert 0 < num_shuffled < len(history) / 4


def test_baselines_and_episodes_share_one_shuffle(tight, chain, out_dir):
    sales = [
        row
        for item in range(1, 41)
        for row in make_sales_rows("2022-05-01", [1] * 100, item_id=item)
    ]
    data_dir = chain(
        daily_sales=sales, promo_calendar=make_promotion_rows("2022-06-01", 5)
    )
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    feeds = LoadedFeeds(tight, data_dir, out_dir)
    workspace = feeds.workspace
    chain_state = state.ChainState(feeds, feeds.workspace)
    num_shuffled = count_shuffled_rows(
        tight,
        lambda: weekly.save_store_metrics(
            feeds, workspace, chain_state, DEFAULT_RUN_DATE, None
        ),
    )
    for name in ("baseline_demand", "promo_episodes"):
        assert_same_rows(
            workspace.store_table(name).read(), get_expected_rows(data_dir, name)
        )
    assert len(sales) <= num_shuffled < 1.5 * len(sales)


def test_stock_merge_shuffles_once_and_preserves_bigint_sequence_order(
    spark, chain, out_dir
):
    stock_rows = [
        row for item in range(1, 21) for row in counts("2022-01-01", [1] * 200, item)
    ]
    # The landing file is synthetic test data.
    landing = files(
        {"stock/1/a.csv": "DateEnd,Item,StockQuantity\n2022-01-01,1,5\n2022-01-01,1,9"}
    )
    feeds = LoadedFeeds(
        spark,
        chain(
            stock_levels=stock_rows + counts("2022-01-02", [2]), landing_files=landing
        ),
        out_dir,
    )
    assert (
        len(stock_rows)
        <= count_shuffled_rows(spark, lambda: feeds.merge_readings("stock_levels"))
        < 1.5 * len(stock_rows)
    )
    counts_by_qty = feeds.merge_readings("stock_levels").groupBy("stock_qty").count()
    assert values(counts_by_qty, "stock_qty", "count") == [
        (1, len(stock_rows) - 2),
        (2, 1),
        (9, 1),
    ]
    stock_df = feeds.table("stock_levels")
    assert (
        dict(stock_df.dtypes)["seq"] == "bigint"
        and stock_df.agg(F.max_by("stock_qty", "seq")).first()[0] == 9
    )


def test_source_calendar_is_deduplicated_and_saved_in_one_shuffle(
    spark, chain, out_dir
):
    calendar_rows = make_promotion_rows("2017-01-01", 2000) + make_promotion_rows(
        "2017-01-01", 2, doc_id="resent"
    )
    feeds = Feeds(
        spark,
        chain(
            promo_calendar=calendar_rows,
            promo_docs=[document("2017-01-02", "2017-01-04", doc_id="late")],
        ),
    )
    chain_state = state.ChainState(feeds, Workspace(spark, out_dir))
    assert (
        2000
        <= count_shuffled_rows(
            spark, lambda: chain_state.apply_batch(feeds.table("promo_docs"), [1])
        )
        < 3000
    )
    days_per_doc = chain_state.calendar().groupBy("doc_id").count()
    assert values(days_per_doc, "doc_id", "count") == [
        ("A", 1996),
        ("late", 3),
        ("resent", 1),
    ]
