-- One count per store, item and day: file lines beat table rows, and later ones earlier ones.
SELECT store_id, item_id, stock_date, stock_qty, from_file
FROM (
    SELECT seq, 0 AS line_no, store_id, item_id, stock_date, stock_qty, false AS from_file FROM stock_levels
    UNION ALL
    SELECT seq, line_no, store_id, item_id, line_date, numbers[1], true
    FROM {{csv_lines}} WHERE feed = 'stock' AND reason IS NULL
)
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, stock_date ORDER BY from_file DESC, seq DESC, line_no DESC) = 1
