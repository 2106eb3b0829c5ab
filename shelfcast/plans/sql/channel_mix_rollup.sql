-- Monthly quantities per channel for stores, formats and the chain.
SELECT sale_month,
       CASE WHEN grouping(store_id) = 0 THEN 'store'
            WHEN grouping(store_format) = 0 THEN 'format' ELSE 'chain' END AS grain,
       store_format, store_id,
       coalesce(sum(qty) FILTER (channel = 'till'), 0) AS till_qty,
       coalesce(sum(qty) FILTER (channel = 'markdown'), 0) AS markdown_qty,
       coalesce(sum(qty) FILTER (channel = 'online' AND qty > 0), 0) AS online_qty,
       markdown_qty / nullif(till_qty, 0) AS markdown_share
FROM (SELECT *, date_trunc('month', sale_date)::date AS sale_month FROM daily_sales LEFT JOIN stores USING (store_id))
GROUP BY sale_month, ROLLUP (store_format, store_id)
