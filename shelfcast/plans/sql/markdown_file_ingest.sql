-- The accepted lines of the markdown files.
SELECT file_path, line_no, store_id, item_id, line_date AS sale_date,
       numbers[1] AS price_normal, numbers[2] AS price, numbers[3] AS qty
FROM {{csv_lines}} WHERE feed = 'markdown' AND reason IS NULL
