-- The kept days inside an episode, with bad regular prices replaced by the nearest price outside one.
WITH kept AS (
    SELECT d.*, episode_no, episode_day, promo_type, price_before, price_promo,
           CASE WHEN episode_no IS NULL THEN nullif(price_base, 0) END AS normal_price
    FROM {{gap_free_demand}} d
    LEFT JOIN {{calendar_episodes}} e ON d.store_id = e.store_id AND d.item_id = e.item_id AND sale_date = promo_date
    WHERE sale_date > DATE '2022-03-09' OR promo_type IS NOT NULL
),
repaired AS (
    SELECT *, CASE WHEN price_before IS NULL OR price_before = 0 OR price_before < price_promo
                   THEN coalesce(last_value(normal_price IGNORE NULLS) OVER earlier,
                                 last_value(normal_price IGNORE NULLS) OVER later)
                   ELSE price_before END AS regular
    FROM kept
    WINDOW earlier AS (PARTITION BY store_id, item_id ORDER BY sale_date),
           later AS (PARTITION BY store_id, item_id ORDER BY sale_date DESC)
)
SELECT d.store_id, d.item_id, sale_date, episode_no, episode_day, coalesce(promo_type, 0) AS promo_type, qty,
       regular AS price_before, price_promo,
       (regular - price_promo) / nullif(regular + 0.00001, 0) AS discount, stock_qty
FROM repaired d
LEFT JOIN {{last_stock_counts}} s ON d.store_id = s.store_id AND d.item_id = s.item_id AND sale_date = stock_date
WHERE episode_no IS NOT NULL
