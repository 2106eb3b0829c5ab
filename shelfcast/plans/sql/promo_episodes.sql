-- Drop trusted stock-outs, then the zero days of fast movers, and sum up what is left of each episode.
WITH stocked AS (
    SELECT *, coalesce(stock_qty > 0, false) AS in_stock FROM {{priced_promo_days}}
    WINDOW series AS (PARTITION BY store_id, item_id)
    QUALIFY in_stock OR 5 * sum(in_stock::int) OVER series <= 4 * count(*) OVER series
),
surviving AS (SELECT * FROM stocked QUALIFY qty != 0 OR avg(qty) OVER (PARTITION BY store_id, item_id) <= 5)
SELECT store_id, item_id, episode_no, sale_date - episode_day + 1 AS date_begin, sale_date AS date_end,
       avg(qty) OVER episode AS qty_mean, discount, promo_type, price_before, price_promo
FROM surviving
WINDOW episode AS (PARTITION BY store_id, item_id, episode_no)
QUALIFY sale_date = max(sale_date) OVER episode AND date_begin != date_end
