-- The last count of each store, item and day.
SELECT store_id, item_id, stock_date, stock_qty FROM stock_levels
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, stock_date ORDER BY seq DESC) = 1
