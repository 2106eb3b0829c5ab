-- Mean daily sales per store, item, promotion type and season.
SELECT store_id, item_id, promo_type, season, avg(qty_mean) AS cell FROM {{live_promos}} GROUP BY ALL
