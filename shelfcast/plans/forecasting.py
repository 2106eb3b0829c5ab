"""Jobs that prepare forecast inputs, train models and generate forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.actions import collect_with_limit, distinct_values, run_concurrently
from shelfcast.operators import forecast, model_scoring
from shelfcast.operators import stores as store_files
from shelfcast.operators.assortment import select_assortment_snapshot
from shelfcast.operators.clean_sales import (
    build_clean_spans,
    drop_price_code_days,
    has_special_price,
    filter_recent_spans,
    build_sales_runs,
    explode_sales_runs,
)
from shelfcast.operators.joins import broadcast_join_on_store
from shelfcast.operators.monitoring import build_run_report
from shelfcast.operators.promo_calendar import promo_features
from shelfcast.operators.rows import (
    SERIES_KEYS,
    deduplicate_keep_first,
    deduplicate_keep_last,
    select_stores,
)
from shelfcast.operators.sales import filter_pos_sales
from shelfcast.operators.stock import STOCK_DAY_KEYS
from shelfcast.operators.tree_models import TreeModel, read_models
from shelfcast.operators.tree_training import train_store_models
from shelfcast.plans.loads import (
    LoadedFeeds,
    get_forecast_files,
    get_published_forecast_table,
)
from shelfcast.plans.state import ChainState, PromoInbox
from shelfcast.settings import DEFAULT_RUN_DATE
from shelfcast.sources.csv_feeds import FORECASTS, read_feed
from shelfcast.sources.feeds import Feeds
from shelfcast.storage.scratch import materialize_lookup, working_tables
from shelfcast.storage.workspace import Workspace

FEATURE_COLUMNS = (
    *SERIES_KEYS,
    "sale_date",
    "qty",
    "price_base",
    "promo_type",
    "promo_day",
    "discount",
    "stock_qty",
    "item_class",
    "holiday",
    "before_holiday",
    "temp_c",
)


def read_labeled_examples(
    feeds: Feeds,
    assortment: DataFrame,
    stores: Sequence[int] | None,
    day_facts: Sequence[DataFrame] = (),
    **options,
) -> DataFrame:
    return build_sales_runs(
        feeds.table("daily_sales"),
        assortment,
        feeds.table("price_history"),
        stores,
        day_facts,
        **options,
    )


def read_past_examples(
    feeds: Feeds, stores: Sequence[int], run_date: date
) -> DataFrame:
    spans = build_clean_spans(
        read_labeled_examples(
            feeds,
            select_assortment_snapshot(feeds.table("assortment"), "known"),
            stores,
        )
    )
    fortnights = materialize_lookup(
        model_scoring.aggregate_past_fortnights(spans, run_date)
    )
    promos = promo_features(
        feeds.table("promo_calendar", stores), feeds.table("daily_sales", stores)
    )
    stock = feeds.table("stock_levels", stores)
    stores_df = feeds.table("stores", stores)
    return model_scoring.build_labeled_examples(
        fortnights, promos, stock, stores_df, run_date
    )


def resolve_forecast_stores(
    feeds: Feeds, stores: Sequence[int] | None
) -> Sequence[int]:
    """Return `stores` if given, otherwise the IDs of all stores with forecasting enabled."""
    if stores is not None:
        return stores
    return distinct_values(
        store_files.filter_forecast_stores(feeds.table("stores")), "store_id"
    )


def read_published_forecasts(
    workspace: Workspace, stores: Sequence[int], run_date: date | None = None
) -> DataFrame:
    """Read the stores' published forecasts. If `run_date` is given, raise ValueError if any starts on another date."""
    forecasts = get_published_forecast_table(workspace).read(stores)
    if run_date is not None:
        start_dates = collect_with_limit(
            forecasts.groupBy("store_id").agg(F.min("date"))
        )
        if stale_stores := sorted(
            store_id for store_id, start_date in start_dates if start_date != run_date
        ):
            raise ValueError(
                f"the forecasts of stores {stale_stores} do not begin on {run_date}"
            )
    return forecasts.selectExpr(
        "store_id", "Item AS item_id", "date AS forecast_date", "double(prediction)"
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stores' holiday data into one row per store and date."""
    return store_files.holiday_calendar(Feeds(spark, data_dir).table("stores"))


def city_weather_history(
    spark: SparkSession, data_dir: str, *, city: str | None = None
) -> DataFrame:
    """Aggregate the stores' weather data into one row per city and date, optionally filtered to `city`."""
    stores = Feeds(spark, data_dir).table("stores")
    return store_files.aggregate_city_weather(
        stores if city is None else stores.where(F.col("city") == city)
    )


def clean_daily_sales(
    spark: SparkSession, data_dir: str, *, stores: Sequence[int] | None = None
) -> DataFrame:
    """Prepare sales for forecasting: subtract markdowns, add online sales, fill date gaps, drop special-price days."""
    feeds = Feeds(spark, data_dir)
    return drop_price_code_days(
        explode_sales_runs(
            read_labeled_examples(
                feeds,
                select_assortment_snapshot(feeds.table("assortment"), "known"),
                stores,
            )
        )
    )


def forecast_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Enrich clean daily sales with promotion, stock, item class, holiday and weather features, and save per store.

    `stores` defaults to the stores with forecasting enabled.
    """
    feeds = LoadedFeeds(spark, data_dir, out_dir)
    workspace = feeds.workspace
    stores = resolve_forecast_stores(feeds, stores)
    state = ChainState(feeds, workspace)
    stores_df = feeds.table("stores")
    assortment = state.known_assortment(stores)
    promos = promo_features(state.calendar(stores), feeds.table("daily_sales", stores))
    day_facts = [
        _read_stock_by_sale_date(feeds, stores),
        promos.withColumnRenamed("promo_date", "sale_date"),
    ]
    item_classes = deduplicate_keep_first(assortment, SERIES_KEYS, "item_class")
    features = (
        explode_sales_runs(
            read_labeled_examples(
                feeds,
                assortment,
                stores,
                day_facts,
                series_facts=[item_classes],
                by_store=True,
            ),
            "item_class",
        )
        .transform(drop_price_code_days)
        .transform(store_files.with_holidays, stores_df, "sale_date")
        .transform(store_files.with_city, stores_df)
        .transform(store_files.with_temperature, stores_df, "sale_date")
        .select(*FEATURE_COLUMNS)
    )
    return workspace.store_table("forecast_features").save(
        features, stores, placed=True
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Forecast POS sales for the fortnight before `run_date`, which is held out for model evaluation.

    Models and forecasts are saved separately from those of the daily run.
    """
    feeds = LoadedFeeds(spark, data_dir, out_dir)
    workspace = feeds.workspace
    stores = resolve_forecast_stores(feeds, stores)
    stores_df = feeds.table("stores", stores)
    origin = run_date - timedelta(days=forecast.HORIZON_DAYS + 1)
    sales = filter_pos_sales(feeds.table("daily_sales", stores)).where(
        F.col("sale_date") <= origin
    )
    promos = promo_features(ChainState(feeds, workspace).calendar(stores), sales)
    # The holdout forecast is evaluated against raw POS sales, where unreported days count as 0.
    store_end_dates = stores_df.select("store_id", F.lit(origin).alias("last_day"))
    history = sales.withColumn("usable", F.lit(True))
    forecast_inputs = forecast.build_forecast_inputs(
        history, promos, store_end_dates, origin, for_training=True
    )

    models = workspace.table("trial_models").save(
        forecast.train_models(forecast_inputs, stores_df, origin)
    )
    predictions = forecast.predict_demand(models, forecast_inputs, stores_df, origin)
    return workspace.store_table("trial_forecasts").save(predictions, stores)


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
    models_in: str | None = None,
    train_missing: bool = False,
    retrain: bool = False,
) -> DataFrame:
    """Update promotions, then forecast the fortnight starting on `run_date` and write it as CSV per store.

    `stores` defaults to the stores with forecasting enabled. Each store's assortment is scored with its stored model,
    using clean sales up to its last reported date. Models saved by `store_model_training` in the output directory
    `models_in` override the stored ones. If `train_missing` is set or the chain has no stored models table, stores
    without a valid model fall back to a linear model, which later runs reuse unless `retrain` is set.

    `forecast_status` records the reason for each store that has no output file. The inbox is marked consumed last,
    so an interrupted run can safely be retried.
    """
    feeds = LoadedFeeds(spark, data_dir, out_dir)
    workspace, stores = feeds.workspace, resolve_forecast_stores(feeds, stores)
    state = ChainState(feeds, workspace)
    inbox = PromoInbox(feeds, workspace, stores)
    run_concurrently(
        spark,
        lambda: state.refresh_assortment(run_date, stores),
        lambda: state.apply_inbox(inbox),
    )

    tree_models = _load_tree_models(feeds, stores, models_in)
    valid_models = {store_id: model for store_id, model in tree_models.items() if model}
    allow_training = train_missing or retrain or not feeds.has("forecast_models")
    fallback_stores = [
        store_id
        for store_id in stores
        if allow_training and store_id not in valid_models
    ]

    assortment = state.known_assortment(stores)
    stores_df = feeds.table("stores", stores)
    sales_runs = read_labeled_examples(
        feeds,
        assortment,
        stores,
        [_read_stock_by_sale_date(feeds, stores)] if fallback_stores else [],
    )
    spans = materialize_lookup(
        filter_recent_spans(
            build_clean_spans(sales_runs), max(model_scoring.MEAN_WINDOW_DAYS)
        )
    )
    store_end_dates = spans.groupBy("store_id").agg(F.max("until").alias("last_day"))
    promos = promo_features(state.calendar(stores), feeds.table("daily_sales", stores))
    stock = feeds.table("stock_levels", stores)
    predictions = model_scoring.forecast_fortnight(
        valid_models,
        select_stores(assortment, valid_models),
        spans,
        store_end_dates,
        promos,
        stock,
        stores_df,
        run_date,
    )
    if fallback_stores:
        linear_predictions = _forecast_with_linear_models(
            workspace,
            explode_sales_runs(sales_runs),
            promos,
            store_end_dates,
            stores_df,
            fallback_stores,
            run_date,
            retrain,
        )
        predictions = predictions.union(linear_predictions)

    published_forecasts = _publish_forecasts(workspace, predictions, stores)
    model_errors = {
        store_id: "bad_model" if store_id in tree_models else "no_model"
        for store_id in {*stores} - {*valid_models, *fallback_stores}
    }
    _save_statuses(
        workspace,
        stores,
        model_errors,
        dict(collect_with_limit(store_end_dates)),
        run_date,
    )
    inbox.mark_consumed()
    return published_forecasts


def forecast_run_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    report_only: bool = False,
) -> DataFrame:
    """Run the daily forecast, then report each forecast-enabled store's published counts or why it has no output.

    With `report_only`, skip scoring and report on the last run in `out_dir`.
    """
    feeds = Feeds(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    if not report_only:
        daily_forecast_run(spark, data_dir, workspace.path, run_date=run_date)
    enabled_stores = store_files.filter_forecast_stores(feeds.table("stores"))
    statuses = store_files.semi_join_stores(
        workspace.table("forecast_status").read(), enabled_stores
    )
    files = get_forecast_files(feeds, workspace.path)
    return build_run_report(statuses, files, read_feed(files, FORECASTS))


def stored_model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    models_in: str | None = None,
) -> DataFrame:
    """Backtest each store's stored model on every past fortnight against a recent-mean baseline.

    Models saved by `store_model_training` in the output directory `models_in` override the stored ones.
    """
    feeds = Feeds(spark, data_dir)
    valid_models = {
        store_id: model
        for store_id, model in _load_tree_models(
            feeds, resolve_forecast_stores(feeds, None), models_in
        ).items()
        if model
    }
    return model_scoring.backtest(
        valid_models, read_past_examples(feeds, sorted(valid_models), run_date)
    )


def store_model_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    stores: Sequence[int] | None = None,
) -> DataFrame:
    """Train a new tree model for each store on its past fortnights, and save it separately from the stored models.

    `stores` defaults to the stores with forecasting enabled. The last fortnight before `run_date` is held out: its
    examples are counted in `test_days` and never used for training. Models are written to `store_models`, where a
    rerun overwrites only the stores it processes. Pass `out_dir` as `models_in` to the daily run or the backtest to
    score with them.
    """
    feeds = Feeds(spark, data_dir)
    stores = resolve_forecast_stores(feeds, stores)
    is_held_out = F.col("start") == run_date - timedelta(days=forecast.HORIZON_DAYS)
    with working_tables(spark) as materialize:
        examples = materialize(read_past_examples(feeds, stores, run_date))
        example_counts = examples.groupBy("store_id").agg(
            F.count_if(~is_held_out).alias("train_days"),
            F.count_if(is_held_out).alias("test_days"),
        )
        trained_models = train_store_models(examples.where(~is_held_out))
        models = broadcast_join_on_store(trained_models, example_counts).select(
            *example_counts.columns, "bias", "trees"
        )
        return (
            Workspace(spark, out_dir).store_table("store_models").save(models, stores)
        )


def _load_tree_models(
    feeds: Feeds, stores: Sequence[int], models_in: str | None
) -> dict[int, TreeModel | None]:
    """Load each store's model, preferring the `models_in` directory over stored models. Invalid models map to None."""
    models = read_models(feeds.table("forecast_models", stores))
    if models_in is not None:
        models |= read_models(
            Workspace(feeds.spark, models_in).store_table("store_models").read(stores)
        )
    return models


def _read_stock_by_sale_date(feeds: Feeds, stores: Sequence[int]) -> DataFrame:
    daily_stock = deduplicate_keep_last(
        feeds.table("stock_levels", stores), STOCK_DAY_KEYS, "stock_qty"
    )
    return daily_stock.withColumnRenamed("stock_date", "sale_date")


def _forecast_with_linear_models(
    workspace: Workspace,
    daily_sales: DataFrame,
    promos: DataFrame,
    store_end_dates: DataFrame,
    stores_df: DataFrame,
    stores: Sequence[int],
    run_date: date,
    retrain: bool,
) -> DataFrame:
    """Forecast demand for `stores` with linear models, training any missing ones on data from the whole run.

    Special-price days and days with neither stock nor sales are not used as demand observations.
    """
    model_table = workspace.store_table("forecast_models")
    origin = run_date - timedelta(days=1)
    stores_to_train = [
        store_id
        for store_id in stores
        if retrain or not model_table.has_partitions([store_id])
    ]
    history = daily_sales.withColumn(
        "usable",
        ~has_special_price() & F.expr("(stock_qty <= 0 AND qty <= 0) IS NOT TRUE"),
    )
    store_end_dates = store_end_dates.withColumn(
        "last_day", F.least("last_day", F.lit(origin))
    )
    forecast_inputs = forecast.build_forecast_inputs(
        history, promos, store_end_dates, origin, for_training=bool(stores_to_train)
    )
    if stores_to_train:
        model_table.replace(
            select_stores(
                forecast.train_models(forecast_inputs, stores_df, origin),
                stores_to_train,
            ),
            stores_to_train,
        )
    return forecast.predict_demand(
        model_table.read(stores), forecast_inputs, stores_df, origin
    )


def _publish_forecasts(
    workspace: Workspace, predictions: DataFrame, stores: Sequence[int]
) -> DataFrame:
    """Overwrite the stores' forecast files, using plain decimal notation, and return the published rows."""
    prediction_sql = f"format_number(prediction, '0.{'#' * 20}') AS prediction"
    formatted_forecasts = predictions.selectExpr(
        "store_id", "forecast_date AS date", "item_id AS Item", prediction_sql
    )
    get_published_forecast_table(workspace).replace(formatted_forecasts, stores)
    return read_published_forecasts(workspace, stores)


def _save_statuses(
    workspace: Workspace,
    stores: Sequence[int],
    model_errors: dict[int, str],
    last_sales_dates: dict[int, date],
    run_date: date,
) -> None:
    """Upsert each store's forecast status (scored, or the reason it has no file) and its sales data lag in days."""
    forecast_table = get_published_forecast_table(workspace)

    def get_status(store_id: int) -> str:
        if store_id not in last_sales_dates:
            return model_errors.get(store_id, "no_sales")
        return model_errors.get(
            store_id,
            "scored" if forecast_table.current_folders([store_id]) else "no_items",
        )

    lag_days = {
        store_id: (run_date - last_date).days - 1
        for store_id, last_date in last_sales_dates.items()
    }
    rows = [
        (store_id, get_status(store_id), lag_days.get(store_id))
        for store_id in set(stores)
    ]
    statuses = workspace.spark.createDataFrame(
        rows, "store_id long, status string, lag_days int"
    )
    workspace.table("forecast_status").upsert(statuses.coalesce(1), ["store_id"])
