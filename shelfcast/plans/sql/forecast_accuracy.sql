-- The last forecast of each reported day against that day's till sales.
WITH forecasts AS (
    SELECT store_id, item_id, line_date AS sale_date, numbers[1] AS prediction
    FROM {{csv_lines}} WHERE feed = 'predictions' AND reason IS NULL AND numbers[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, line_date ORDER BY seq DESC, line_no DESC) = 1
),
sold AS (SELECT store_id, item_id, sale_date, sum(qty) AS total FROM daily_sales WHERE channel = 'till' GROUP BY ALL),
pairs AS (
    SELECT store_id, prediction, coalesce(total, 0) AS actual
    FROM forecasts LEFT JOIN sold USING (store_id, item_id, sale_date)
    JOIN (SELECT store_id, max(sale_date) AS last_date FROM sold GROUP BY store_id) USING (store_id)
    WHERE sale_date <= last_date
)
SELECT store_id, count(*) AS forecasts, sum(prediction) AS predicted_qty, sum(actual) AS actual_qty,
       avg(abs(prediction - actual)) AS mae, sum(abs(prediction - actual)) / nullif(sum(abs(actual)), 0) AS wape
FROM pairs GROUP BY store_id
