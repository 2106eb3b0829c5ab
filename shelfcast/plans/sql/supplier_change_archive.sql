-- The accepted lines of the supplier files.
SELECT file_path, line_no, store_id, operation, change_time, item_id, supplier, lead_days, numbers[1] AS cost
FROM {{csv_lines}} WHERE feed = 'provider' AND reason IS NULL
