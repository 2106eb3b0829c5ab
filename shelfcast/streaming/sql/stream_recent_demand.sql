-- Mean and deviation over each store and item's last 14 calendar days, empty ones included.
WITH days AS (
    SELECT store_id, item_id, sale_date, sum(qty) AS total FROM daily_sales WHERE channel = 'till' GROUP BY ALL
),
frames AS (
    SELECT store_id, item_id, last_date,
           last_date - unnest(range(least(last_date - first_date + 1, 14)))::int AS sale_date
    FROM (SELECT store_id, item_id, min(sale_date) AS first_date, max(sale_date) AS last_date FROM days GROUP BY ALL)
)
SELECT store_id, item_id, last_date, count(*)::int AS frame_days,
       avg(coalesce(total, 0)) AS mean_qty, stddev_samp(coalesce(total, 0)) AS std_qty
FROM frames LEFT JOIN days USING (store_id, item_id, sale_date) GROUP BY store_id, item_id, last_date
