-- A run starts on a day out of stock whose eve was not, and ends on the first whose next day is not.
WITH counts AS {{last_stock_counts}},
gone AS (SELECT * FROM counts WHERE stock_qty IS NULL OR stock_qty <= 0),
starts AS (
    SELECT store_id, item_id, stock_date AS first_date FROM gone
    EXCEPT SELECT store_id, item_id, stock_date + 1 FROM gone
),
ends AS (
    SELECT store_id, item_id, stock_date AS last_date FROM gone
    EXCEPT SELECT store_id, item_id, stock_date - 1 FROM gone
)
SELECT s.*, last_date, (last_date - first_date + 1)::int AS out_days, c.stock_date IS NOT NULL AS restocked
FROM starts s ASOF JOIN ends e ON s.store_id = e.store_id AND s.item_id = e.item_id AND first_date <= last_date
LEFT JOIN counts c ON s.store_id = c.store_id AND s.item_id = c.item_id AND c.stock_date = last_date + 1
