-- The terms that the rows of `changes` leave in force. A saved row has no path, and so comes first at its time.
SELECT store_id, item_id,
       arg_max(supplier, place) AS supplier, arg_max(lead_days, place) AS lead_days, arg_max(cost, place) AS cost,
       max(change_time) AS change_time
FROM (
    SELECT * FROM (
        SELECT *, row_number() OVER (ORDER BY change_time, file_path NULLS FIRST, line_no) AS place FROM changes
    )
    QUALIFY place = max(place) OVER (PARTITION BY store_id, item_id, operation)
)
GROUP BY store_id, item_id HAVING arg_max(operation, place) = 'insert'
