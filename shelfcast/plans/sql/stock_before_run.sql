-- Each series' last count of its latest day before the run date.
SELECT store_id, item_id, stock_qty FROM stock_levels WHERE stock_date < DATE '2022-09-05'
QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY stock_date DESC, seq DESC) = 1
