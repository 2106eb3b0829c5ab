-- Each switched-on store's stored model, applied to its refreshed items on every day of the coming fortnight.
WITH refreshed AS {{assortment_refresh}},
updated AS {{updated_calendar}},
clean_days AS (
    WITH assortment AS (SELECT *, 'known' AS edition FROM refreshed)
    SELECT store_id, item_id, sale_date, sum(qty) AS qty FROM {{clean_daily_sales}} GROUP BY ALL
),
promos AS (
    WITH promo_calendar AS (SELECT * FROM updated)
    SELECT * RENAME (promo_date AS forecast_date) FROM {{promo_features}}
),
store_ends AS (SELECT store_id, max(sale_date) AS last_day FROM clean_days GROUP BY ALL),
means AS (
    SELECT store_id, item_id,
           avg(qty) FILTER (last_day - sale_date < 7) AS mean_7,
           avg(qty) FILTER (last_day - sale_date < 28) AS mean_28,
           avg(qty) FILTER (last_day - sale_date < 112) AS mean_112
    FROM clean_days JOIN store_ends USING (store_id) GROUP BY ALL
),
holidays AS (SELECT store_id, cal_date AS forecast_date, holiday, before_holiday FROM {{holiday_calendar}}),
described AS (
    SELECT store_id, item_id, forecast_date, MAP {
        'mean_7': mean_7, 'mean_28': mean_28, 'mean_112': mean_112,
        'promo_type': promo_type, 'promo_day': promo_day, 'discount': discount,
        'weekday': isodow(forecast_date) - 1, 'holiday': holiday::int, 'before_holiday': before_holiday::int,
        'stock_qty': stock_qty
    } AS features
    FROM (SELECT store_id, item_id, DATE '2022-09-05' + unnest(range(14))::int AS forecast_date FROM refreshed) AS ahead
    SEMI JOIN store_ends USING (store_id)
    SEMI JOIN (SELECT store_id FROM stores WHERE forecast_on) USING (store_id)
    LEFT JOIN means USING (store_id, item_id)
    LEFT JOIN {{stock_before_run}} USING (store_id, item_id)
    LEFT JOIN promos USING (store_id, item_id, forecast_date)
    LEFT JOIN holidays USING (store_id, forecast_date)
),
scored AS (
    SELECT store_id, item_id, forecast_date, bias + coalesce(list_sum(list_transform(trees, lambda tree:
        tree.leaves[1 + coalesce(list_sum(list_transform(tree.splits, lambda split, place:
            CASE WHEN features[split.feature] > split.border THEN 1 << (place - 1) ELSE 0 END)), 0)::int]
    )), 0) AS units
    FROM described JOIN {{usable_models}} USING (store_id)
)
SELECT store_id, item_id, forecast_date, CASE WHEN units < 1e-9 THEN 0 ELSE units END AS prediction FROM scored
