"""Declared schemas of the input tables.

`seq` is unique within its table and increases in arrival order. Spark does not preserve row order, so every
keep-first or keep-last deduplication rule in the library orders by this column.
"""

TABLE_SCHEMAS = {
    "stores": """
        store_id bigint, city string, store_format string, planning_pos int, forecast_on boolean,
        holidays array<struct<
            cal_date: date, cal_year: int, cal_month: int, cal_day: int, weekday: int,
            holiday: int, before_holiday: int, in_jan: int, in_mart: int, in_apr: int,
            in_may: int, in_jun: int, in_nov: int, in_dec: int>>,
        weather array<struct<obs_date: date, temp_c: double, precip_mm: double>>,
        season_curve array<struct<item_class: string, dayofyear: int, y: double>>
    """,
    "daily_sales": """
        seq bigint, channel string, store_id bigint, item_id bigint, sale_date date,
        qty double, price_base double, sum_total double, loaded_at timestamp_ntz
    """,
    "stock_levels": "seq bigint, store_id bigint, item_id bigint, stock_date date, stock_qty double",
    "price_history": "seq bigint, store_id bigint, item_id bigint, price_date date, price double, price_code int",
    "assortment": """
        seq bigint, edition string, store_id bigint, item_id bigint,
        item_class string, item_name string, first_seen date
    """,
    "item_links": """
        entity_id bigint, item_id bigint, link_kind string,
        store_id bigint, catalog_type int, replacement_coeff double
    """,
    "promo_docs": """
        seq bigint, feed string, batch_no int, store_id bigint, item_id bigint,
        promo_label string, promo_code int, begin_text string, date_end date,
        price_before double, price_promo double, doc_id string, uploaded_at timestamp_ntz
    """,
    "promo_calendar": """
        seq bigint, store_id bigint, item_id bigint, promo_date date,
        price_before double, price_promo double, promo_type int, doc_id string, promo_day int
    """,
    "past_promos": """
        seq bigint, store_id bigint, item_id bigint, date_begin date, date_end date,
        promo_type int, qty_mean double, price_before double, price_promo double
    """,
    "consumption": """
        store_id bigint, item_id bigint, use_date date, qty double, entity_type int, operation_code int
    """,
    "write_off_coefs": "store_id bigint, item_id bigint, coef_date date, coef double",
    "landing_files": "seq bigint, file_path string, modified_at timestamp_ntz, body string, workbook binary",
    "feed_files": "seq bigint, file_path string, modified_at timestamp_ntz, body string",
    "forecast_models": """
        store_id bigint, bias double,
        trees array<struct<splits: array<struct<feature: string, border: double>>, leaves: array<double>>>
    """,
}

# A retail chain may omit these tables, in which case they contribute no data. Any other missing table is an error.
OPTIONAL_TABLES = frozenset({"price_history", "feed_files", "forecast_models"})
