-- Promotional levels averaged by store format.
SELECT store_format, item_id, count(*) AS store_count, avg(promo_level) AS promo_level
FROM {{promo_level}} JOIN stores USING (store_id) WHERE store_format IS NOT NULL GROUP BY store_format, item_id
