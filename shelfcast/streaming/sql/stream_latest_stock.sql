-- The count of each store and item's latest day.
SELECT store_id, item_id, stock_date, stock_qty, stock_qty IS NULL OR stock_qty <= 0 AS out_of_stock,
       count(*) OVER (PARTITION BY store_id, item_id) AS reports
FROM stock_levels
QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY stock_date DESC, seq DESC) = 1
