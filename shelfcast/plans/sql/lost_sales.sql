-- The shortfall against rolling demand on the days whose stock was counted as none.
SELECT d.store_id, d.item_id, count(*) AS out_days,
       coalesce(sum(greatest(regular_mean - qty, 0)) FILTER (promo_type = 0), 0) AS lost_regular,
       coalesce(sum(greatest(promo_mean - qty, 0)) FILTER (promo_type != 0), 0) AS lost_promo
FROM {{rolling_demand_history}} d
JOIN {{last_stock_counts}} s ON d.store_id = s.store_id AND d.item_id = s.item_id AND sale_date = stock_date
WHERE stock_qty <= 0 GROUP BY 1, 2
