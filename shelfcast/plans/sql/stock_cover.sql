-- The latest stock in days of regular demand, against the supplier's lead time.
SELECT store_id, item_id, regular_mean, stock_qty, supplier, lead_days,
       CASE WHEN regular_mean > 0
            THEN CASE WHEN stock_qty < 0 THEN 0 ELSE stock_qty END / regular_mean END AS cover_days,
       cover_days < lead_days AS reorder
FROM {{baseline_demand}}
LEFT JOIN {{stream_latest_stock}} USING (store_id, item_id)
LEFT JOIN {{stream_supplier_state}} USING (store_id, item_id)
