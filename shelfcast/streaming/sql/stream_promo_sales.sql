-- Till rows summed under the document of their day's first calendar row.
SELECT doc_id, s.item_id, count(*) AS till_rows, sum(coalesce(qty, 0)) AS qty, sum(coalesce(sum_total, 0)) AS takings,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM daily_sales s
JOIN {{first_calendar_rows}} c ON s.store_id = c.store_id AND s.item_id = c.item_id AND sale_date = promo_date
WHERE channel = 'till' AND doc_id IS NOT NULL GROUP BY doc_id, s.item_id
