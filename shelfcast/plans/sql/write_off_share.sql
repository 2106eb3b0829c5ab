-- Restated write-offs over write-offs plus till sales, per month.
SELECT store_id, item_id, use_month, written_off, coalesce(till_qty, 0) AS sold,
       CASE WHEN written_off + sold >= 0.000001 THEN written_off / (written_off + sold) END AS share
FROM (
    SELECT store_id, item_id, date_trunc('month', use_date)::date AS use_month,
           sum(coalesce(restated_qty, 0)) AS written_off
    FROM {{restated_write_offs}} GROUP BY ALL
)
LEFT JOIN (
    SELECT store_id, item_id, date_trunc('month', sale_date)::date AS use_month, sum(qty) AS till_qty
    FROM daily_sales WHERE channel = 'till' GROUP BY ALL
) USING (store_id, item_id, use_month)
