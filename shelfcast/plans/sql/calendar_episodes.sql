-- An episode starts on a store and item's first calendar day and on every day numbered 1.
WITH marked AS (
    SELECT *, promo_day = 1 OR row_number() OVER (PARTITION BY store_id, item_id ORDER BY promo_date) = 1 AS starts
    FROM {{first_calendar_rows}} WHERE item_id > 0
),
numbered AS (
    SELECT *, sum(starts::int) OVER (PARTITION BY store_id, item_id ORDER BY promo_date)::int AS episode_no FROM marked
)
SELECT store_id, item_id, promo_date, episode_no,
       row_number() OVER (PARTITION BY store_id, item_id, episode_no ORDER BY promo_date)::int AS episode_day,
       promo_type, price_before, price_promo
FROM numbered
