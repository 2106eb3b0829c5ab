"""Registry of command-line jobs, keyed by name."""

from shelfcast.plans import (
    demand,
    forecasting,
    ingest,
    items,
    landed,
    planning,
    production,
    promotions,
    replenishment,
    reports,
    suppliers,
    weekly,
)
from shelfcast.streaming import promotions as promotion_stream
from shelfcast.streaming import sales as sales_streams
from shelfcast.streaming import stock as stock_stream
from shelfcast.streaming import suppliers as supplier_stream

JOBS = {
    job.__name__: job
    for job in (
        weekly.weekly_planning_run,
        landed.landed_demand_run,
        landed.landed_consumption_run,
        promotions.promo_calendar_update,
        promotions.calendar_update_diff,
        promotions.promo_calendar_rebuild,
        promotions.promo_files_to_calendar,
        promotions.merged_promo_docs,
        promotions.promo_overlap_conflicts,
        promotions.promo_doc_validation,
        promotions.calendar_episodes,
        promotions.promo_features,
        items.assortment_refresh,
        items.assortment_changes,
        items.item_master,
        items.item_root_parents,
        items.store_folder_overwrite,
        demand.gap_free_demand,
        demand.baseline_demand,
        demand.baseline_by_format,
        demand.rolling_demand_history,
        demand.rolling_median_demand,
        demand.lost_sales,
        demand.priced_promo_days,
        demand.promo_in_stock_share,
        demand.promo_episodes,
        demand.promo_uplift,
        planning.seasonal_factors,
        planning.seasonal_factors_by_type,
        planning.last_promo,
        planning.last_promo_by_type,
        planning.campaign_totals,
        planning.year_drift,
        planning.promo_level,
        planning.promo_level_by_type,
        planning.promo_level_by_format,
        planning.promo_level_by_base_format,
        planning.class_season_curve,
        planning.level_season_fit,
        planning.item_season_clusters,
        planning.seasonal_factor_backtest,
        planning.planned_promo_volume,
        planning.response_points,
        planning.ridge_alpha_errors,
        planning.discount_response,
        planning.discount_scenarios,
        planning.discount_response_backtest,
        forecasting.holiday_calendar,
        forecasting.city_weather_history,
        forecasting.clean_daily_sales,
        forecasting.forecast_feature_table,
        forecasting.demand_forecast,
        forecasting.daily_forecast_run,
        forecasting.forecast_run_report,
        forecasting.stored_model_backtest,
        forecasting.store_model_training,
        replenishment.replenishment_run,
        production.ingredient_use_by_sku,
        production.daily_consumption,
        production.recipe_explosion,
        production.write_off_ratios,
        production.restated_write_offs,
        production.write_off_share,
        ingest.till_file_ingest,
        ingest.markdown_file_ingest,
        ingest.landed_sales_rows,
        ingest.stock_file_upsert,
        ingest.price_file_upsert,
        ingest.consumption_file_ingest,
        ingest.positive_forecasts,
        ingest.landing_quarantine,
        ingest.format_workbook_ingest,
        suppliers.supplier_state_merge,
        suppliers.supplier_state_replay,
        suppliers.supplier_change_archive,
        suppliers.supplier_history,
        reports.landing_manifest,
        reports.forecast_freshness,
        reports.forecast_accuracy,
        reports.sales_feed_health,
        reports.channel_mix_rollup,
        reports.holiday_lift,
        reports.weather_sensitivity,
        reports.approx_demand_quantiles,
        reports.approx_active_items,
        reports.stockout_spells,
        reports.stock_cover,
        reports.price_validity_intervals,
        reports.till_price_audit,
        promotion_stream.stream_promo_calendar,
        supplier_stream.stream_supplier_state,
        sales_streams.stream_net_daily_sales,
        sales_streams.stream_recent_demand,
        sales_streams.stream_promo_sales,
        stock_stream.stream_latest_stock,
    )
}
