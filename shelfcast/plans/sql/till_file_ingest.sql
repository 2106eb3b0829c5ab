-- The accepted lines of the till files.
SELECT file_path, line_no, store_id, item_id, line_date AS sale_date,
       numbers[1] AS qty, numbers[2] AS price_base, numbers[3] AS sum_total
FROM {{csv_lines}} WHERE feed = 'check' AND reason IS NULL
