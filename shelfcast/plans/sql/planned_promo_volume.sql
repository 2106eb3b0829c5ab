-- The level times the seasonal factor, summed over the coming promotion days.
WITH days AS (
    SELECT DISTINCT store_id, item_id, promo_date, 2 * month(promo_date) - 1 + (day(promo_date) >= 16)::int AS season
    FROM {{updated_calendar}} WHERE item_id > 0 AND promo_date >= DATE '2022-09-05'
)
SELECT store_id, item_id, min(promo_date) AS first_day, count(*) AS promo_days,
       CASE WHEN own.promo_level IS NOT NULL THEN 'store' WHEN shared.promo_level IS NOT NULL THEN 'format'
            ELSE 'none' END AS level_source,
       sum(coalesce(own.promo_level, shared.promo_level) * coalesce(factor, 1)) AS planned_qty
FROM days
LEFT JOIN stores USING (store_id)
LEFT JOIN {{promo_level}} own USING (store_id, item_id)
LEFT JOIN {{promo_level_by_format}} shared USING (store_format, item_id)
LEFT JOIN {{seasonal_factors}} USING (item_id, season)
GROUP BY store_id, item_id, level_source
