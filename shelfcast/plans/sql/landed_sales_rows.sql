-- The accepted lines of the three sales feeds, numbered on from the sales table.
SELECT (SELECT coalesce(max(seq), 0) FROM daily_sales) + row_number() OVER (ORDER BY l.seq, file_path, line_no) AS seq,
       CASE feed WHEN 'check' THEN 'till' ELSE feed END AS channel, store_id, item_id, line_date AS sale_date,
       CASE feed WHEN 'markdown' THEN numbers[3] ELSE numbers[1] END AS qty,
       CASE feed WHEN 'markdown' THEN numbers[1] ELSE numbers[2] END AS price_base,
       CASE feed WHEN 'markdown' THEN numbers[2] * numbers[3] ELSE numbers[3] END AS sum_total,
       modified_at AS loaded_at
FROM {{csv_lines}} l WHERE feed IN ('check', 'markdown', 'online') AND reason IS NULL
