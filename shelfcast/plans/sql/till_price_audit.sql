-- Each till row against the latest price record on or before its day.
SELECT store_id, item_id, count(*) AS till_rows, count(*) - count(gap) AS unchecked_rows,
       count(*) FILTER (gap > 0.005) AS mismatched_rows, max(gap) FILTER (gap > 0.005) AS max_gap,
       max(sale_date) FILTER (gap > 0.005) AS last_mismatch
FROM (
    SELECT s.*, abs(price_base - price) AS gap
    FROM (SELECT * FROM daily_sales WHERE channel = 'till') s
    ASOF LEFT JOIN {{last_price_records}} p
      ON s.store_id = p.store_id AND s.item_id = p.item_id AND sale_date >= price_date
) GROUP BY store_id, item_id
