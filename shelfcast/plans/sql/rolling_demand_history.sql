-- Rolling statistics over the kept days of each kind, filled forward and then backward.
WITH rolled AS (
    SELECT *,
           CASE WHEN promo_type = 0 THEN avg(qty) OVER frame END AS regular,
           CASE WHEN promo_type != 0 THEN avg(qty) OVER frame END AS promo,
           CASE WHEN promo_type != 0 THEN stddev_samp(qty) OVER frame END AS spread
    FROM {{kept_days}}
    WINDOW frame AS (PARTITION BY store_id, item_id, promo_type = 0 ORDER BY sale_date ROWS 13 PRECEDING)
)
SELECT store_id, item_id, sale_date, qty, promo_type,
       coalesce(last_value(regular IGNORE NULLS) OVER earlier,
                last_value(regular IGNORE NULLS) OVER later) AS regular_mean,
       coalesce(last_value(promo IGNORE NULLS) OVER earlier,
                last_value(promo IGNORE NULLS) OVER later) AS promo_mean,
       coalesce(last_value(spread IGNORE NULLS) OVER earlier,
                last_value(spread IGNORE NULLS) OVER later) AS promo_std
FROM rolled
WINDOW earlier AS (PARTITION BY store_id, item_id ORDER BY sale_date),
       later AS (PARTITION BY store_id, item_id ORDER BY sale_date DESC)
