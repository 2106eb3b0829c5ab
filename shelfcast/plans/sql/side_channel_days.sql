-- Each store, item and day's markdown sum and its online quantities above 0.
SELECT store_id, item_id, sale_date,
       sum(qty) FILTER (channel = 'markdown') AS markdown_qty,
       sum(qty) FILTER (channel = 'online' AND qty > 0) AS online_qty
FROM daily_sales GROUP BY ALL
