-- One price per store, item and day: file lines beat table rows, and later ones earlier ones.
SELECT store_id, item_id, price_date, price, price_code, from_file
FROM (
    SELECT seq, 0 AS line_no, store_id, item_id, price_date, price, price_code, false AS from_file FROM price_history
    UNION ALL
    SELECT seq, line_no, store_id, item_id, line_date, numbers[1], codes[1], true
    FROM {{csv_lines}} WHERE feed = 'price_history' AND reason IS NULL
)
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, price_date ORDER BY from_file DESC, seq DESC, line_no DESC) = 1
