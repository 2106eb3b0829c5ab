-- The forecast stores' clean sales with one lookup per kind of feature.
WITH classes AS (
    SELECT store_id, item_id, item_class FROM assortment WHERE edition = 'known'
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY seq) = 1
)
SELECT d.store_id, d.item_id, sale_date, qty, price_base, promo_type, promo_day, discount, stock_qty, item_class,
       holiday, before_holiday, temp_c
FROM {{clean_daily_sales}} d
JOIN stores ON d.store_id = stores.store_id AND forecast_on
LEFT JOIN {{promo_features}} p ON d.store_id = p.store_id AND d.item_id = p.item_id AND sale_date = promo_date
LEFT JOIN {{last_stock_counts}} s ON d.store_id = s.store_id AND d.item_id = s.item_id AND sale_date = stock_date
LEFT JOIN classes c ON d.store_id = c.store_id AND d.item_id = c.item_id
LEFT JOIN {{holiday_calendar}} h ON d.store_id = h.store_id AND sale_date = cal_date
LEFT JOIN {{city_weather_history}} w ON stores.city = w.city AND sale_date = obs_date
