-- The last 180 days of demand, and the older days that have a promotion type.
SELECT d.store_id, d.item_id, sale_date, qty, coalesce(c.promo_type, 0) AS promo_type
FROM {{gap_free_demand}} d
LEFT JOIN {{first_calendar_rows}} c ON d.store_id = c.store_id AND d.item_id = c.item_id AND sale_date = promo_date
WHERE sale_date > DATE '2022-03-09' OR c.promo_type IS NOT NULL
