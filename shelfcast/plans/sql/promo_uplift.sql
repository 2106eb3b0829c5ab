-- Each episode against the regular days of the two weeks before it and of the week after it.
WITH regular AS (
    SELECT d.* FROM {{gap_free_demand}} d
    ANTI JOIN promo_calendar c ON d.store_id = c.store_id AND d.item_id = c.item_id AND sale_date = promo_date
)
SELECT store_id, item_id, episode_no, date_begin, date_end, qty_mean,
       avg(qty) FILTER (sale_date BETWEEN date_begin - 14 AND date_begin - 1) AS before_mean,
       avg(qty) FILTER (sale_date BETWEEN date_end + 1 AND date_end + 7) AS after_mean,
       qty_mean / nullif(before_mean, 0) AS uplift, after_mean / nullif(before_mean, 0) AS after_ratio
FROM {{promo_episodes}} LEFT JOIN regular USING (store_id, item_id)
GROUP BY store_id, item_id, episode_no, date_begin, date_end, qty_mean
