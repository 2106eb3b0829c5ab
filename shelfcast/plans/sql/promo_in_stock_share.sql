-- The share of promotion days with stock above 0, where that is not all of them.
SELECT store_id, item_id, count(*) AS promo_days, count(*) FILTER (stock_qty IS NULL OR stock_qty <= 0) AS out_days,
       (promo_days - out_days) / promo_days AS in_stock_share
FROM {{priced_promo_days}} GROUP BY store_id, item_id HAVING out_days > 0
