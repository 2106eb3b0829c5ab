-- Median and mean of the last 14 regular kept days.
SELECT store_id, item_id, sale_date, (count(*) OVER frame)::int AS frame_days,
       median(qty) OVER frame AS regular_median, avg(qty) OVER frame AS regular_mean
FROM {{kept_days}} WHERE promo_type = 0
WINDOW frame AS (PARTITION BY store_id, item_id ORDER BY sale_date ROWS 13 PRECEDING)
