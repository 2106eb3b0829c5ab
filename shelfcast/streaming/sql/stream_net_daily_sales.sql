-- The three channels of every day with a till row.
SELECT store_id, item_id, sale_date, till_qty, markdown_qty, coalesce(side.online_qty, 0) AS online_qty,
       CASE WHEN markdown_qty IS NULL THEN till_qty ELSE greatest(till_qty - markdown_qty, 0) END
           + coalesce(side.online_qty, 0) AS net_qty
FROM (
    SELECT store_id, item_id, sale_date, sum(coalesce(qty, 0)) AS till_qty
    FROM daily_sales WHERE channel = 'till' GROUP BY ALL
)
JOIN {{side_channel_days}} side USING (store_id, item_id, sale_date)
