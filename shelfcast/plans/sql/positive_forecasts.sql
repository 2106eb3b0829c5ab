-- The accepted forecast lines above 0.
SELECT file_path, line_no, store_id, item_id, line_date AS forecast_date, numbers[1] AS prediction
FROM {{csv_lines}} WHERE feed = 'predictions' AND reason IS NULL AND numbers[1] > 0
