-- Gaps and faulty rows of each store and channel.
SELECT store_id, channel, count(*) AS row_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
       last_date - first_date + 1 - count(DISTINCT sale_date) AS missing_days,
       count(*) FILTER (loaded_at::date - sale_date > 1) AS late_rows,
       count(*) - count(DISTINCT (item_id, sale_date)) AS repeated_rows,
       count(*) FILTER (qty IS NULL) AS null_qty_rows, count(*) FILTER (qty < 0) AS negative_rows
FROM daily_sales GROUP BY store_id, channel
