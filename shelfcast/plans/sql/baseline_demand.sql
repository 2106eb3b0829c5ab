-- The last 14 regular and the last 14 promotional kept days of the series that reach their store's latest one.
SELECT store_id, item_id,
       avg(qty) FILTER (promo_type = 0 AND from_end <= 14) AS regular_mean,
       avg(qty) FILTER (promo_type != 0 AND from_end <= 14) AS promo_mean,
       stddev_samp(qty) FILTER (promo_type != 0 AND from_end <= 14) AS promo_std
FROM (
    SELECT *, max(sale_date) OVER (PARTITION BY store_id) AS store_latest,
           row_number() OVER (PARTITION BY store_id, item_id, promo_type = 0 ORDER BY sale_date DESC) AS from_end
    FROM {{kept_days}}
)
GROUP BY store_id, item_id HAVING bool_or(sale_date = store_latest)
