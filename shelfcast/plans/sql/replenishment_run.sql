-- A fortnight's forecast sales, production use and write-offs, less the latest stock, at the supplier's terms.
WITH forecasts AS (SELECT store_id, item_id, sum(prediction) AS forecast_qty FROM {{daily_forecast_run}} GROUP BY ALL),
rates AS (SELECT store_id, item_id, arg_max_null(daily_qty, use_date) AS rate FROM {{daily_consumption}} GROUP BY ALL),
losses AS (
    SELECT store_id, item_id, sum(restated_qty) AS lost FROM {{restated_write_offs}}
    WHERE use_date BETWEEN DATE '2022-08-22' AND DATE '2022-09-04' GROUP BY ALL
),
amounts AS (
    SELECT store_id, item_id, forecast_qty, greatest(14 * rate, 0) AS production_qty,
           greatest(lost, 0) AS write_off_qty, greatest(stock_qty, 0) AS stock_qty
    FROM forecasts
    LEFT JOIN rates USING (store_id, item_id)
    LEFT JOIN losses USING (store_id, item_id)
    LEFT JOIN {{stock_before_run}} USING (store_id, item_id)
)
SELECT amounts.*, greatest(forecast_qty + production_qty + write_off_qty - stock_qty, 0) AS order_qty,
       supplier, lead_days, cost, order_qty * cost AS order_cost
FROM amounts LEFT JOIN {{stream_supplier_state}} USING (store_id, item_id)
