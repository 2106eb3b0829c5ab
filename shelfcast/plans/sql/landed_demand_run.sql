-- Baselines, episodes and clean sales, from sales, stock and prices that include the files' lines.
WITH all_sales AS MATERIALIZED (SELECT * FROM daily_sales UNION ALL SELECT * FROM {{landed_sales_rows}}),
all_stock AS MATERIALIZED (SELECT 0 AS seq, * FROM {{stock_file_upsert}}),
all_prices AS MATERIALIZED (SELECT 0 AS seq, * FROM {{price_file_upsert}})
SELECT * FROM (
    WITH daily_sales AS (FROM all_sales), stock_levels AS (FROM all_stock), price_history AS (FROM all_prices)
    SELECT store_id, item_id, regular_mean, promo_mean, promo_std, coalesce(measured, 0) AS episodes, episode_qty,
           coalesce(kept_rows, 0) AS clean_rows, coalesce(kept_qty, 0) AS clean_qty
    FROM {{baseline_demand}}
    LEFT JOIN (
        SELECT store_id, item_id, count(*) AS measured, avg(qty_mean) AS episode_qty
        FROM {{promo_episodes}} GROUP BY ALL
    ) USING (store_id, item_id)
    LEFT JOIN (
        SELECT store_id, item_id, count(*) AS kept_rows, sum(qty) AS kept_qty FROM {{clean_daily_sales}} GROUP BY ALL
    ) USING (store_id, item_id)
)
