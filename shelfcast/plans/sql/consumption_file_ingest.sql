-- The accepted lines of the consumption files, without absurd quantities.
SELECT file_path, line_no, store_id, item_id, line_date AS use_date,
       numbers[1] AS qty, codes[1] AS entity_type, codes[2] AS operation_code
FROM {{csv_lines}} WHERE feed = 'consumption' AND reason IS NULL AND coalesce(numbers[1], 0) <= 50000
