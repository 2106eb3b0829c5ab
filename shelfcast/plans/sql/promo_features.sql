-- Type, day number and discount of each promotion day. printf works on a double's exact binary value.
WITH days AS (
    SELECT * FROM promo_calendar WHERE item_id > 0 AND promo_type IS DISTINCT FROM 28
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, promo_date ORDER BY seq) = 1
),
base AS (
    SELECT store_id, item_id, price_base FROM daily_sales WHERE channel = 'till' AND price_base IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY sale_date DESC, seq DESC) = 1
),
priced AS (
    SELECT *, CASE WHEN price_before = 0 THEN price_base ELSE price_before END AS regular
    FROM days LEFT JOIN base USING (store_id, item_id)
)
SELECT store_id, item_id, promo_date, coalesce(promo_type, 0) AS promo_type, promo_day,
       CASE WHEN regular = 0 THEN CASE WHEN price_promo > 0 THEN 0.2 END
            WHEN (regular - price_promo) / regular < 0 THEN 0.2
            ELSE printf('%.2f', (regular - price_promo) / regular)::double
       END AS discount
FROM priced
