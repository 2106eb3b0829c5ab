-- Each insert holds until the store and item's next change.
WITH kept AS (
    SELECT * FROM {{supplier_change_archive}}
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, change_time ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT store_id, item_id, change_time AS valid_from, lead(change_time) OVER series AS valid_to,
       lead(operation) OVER series AS ended_by, supplier, lead_days, cost
FROM kept WINDOW series AS (PARTITION BY store_id, item_id ORDER BY change_time)
QUALIFY operation = 'insert'
