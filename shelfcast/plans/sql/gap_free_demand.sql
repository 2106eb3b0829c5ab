-- Fill each item's days, pad children back to their start, roll them into parents, then apply the other channels.
WITH till AS (
    SELECT store_id, item_id, sale_date, coalesce(qty, 0) AS qty, coalesce(price_base, 0) AS price_base
    FROM daily_sales WHERE channel = 'till'
),
parents AS {{direct_parents}},
spans AS (
    SELECT store_id, item_id, min(sale_date) AS first_sale,
           CASE WHEN item_id IN (SELECT item_id FROM parents) THEN least(min(sale_date), DATE '2021-03-09')
                ELSE min(sale_date) END AS first_day,
           max(max(sale_date)) OVER (PARTITION BY store_id) AS last_day
    FROM till GROUP BY store_id, item_id
),
grid AS (SELECT *, first_day + unnest(range(last_day - first_day + 1))::int AS sale_date FROM spans),
filled AS (
    SELECT * FROM till
    UNION ALL
    SELECT store_id, item_id, sale_date, 0, CASE WHEN sale_date >= first_sale THEN 0 END
    FROM grid ANTI JOIN till USING (store_id, item_id, sale_date)
),
rolled AS (
    SELECT store_id, coalesce(parent_id, item_id) AS item_id, sale_date, sum(qty) AS qty, max(price_base) AS price_base
    FROM filled LEFT JOIN parents USING (item_id) GROUP BY 1, 2, 3
)
SELECT store_id, item_id, sale_date,
       CASE WHEN markdown_qty IS NULL THEN qty ELSE greatest(qty - markdown_qty, 0) END
           + coalesce(online_qty, 0) AS qty,
       price_base
FROM rolled LEFT JOIN {{side_channel_days}} USING (store_id, item_id, sale_date)
