-- Merge stores, subtract markdowns, fill listed items' days, add online sales, carry price codes, drop code 3.
WITH till AS (
    SELECT seq, store_id, item_id, sale_date, qty, price_base, sum_total
    FROM daily_sales WHERE channel = 'till' AND store_id != 571
    UNION ALL
    SELECT min(seq), 571, item_id, sale_date, coalesce(sum(qty), 0), avg(price_base), coalesce(sum(sum_total), 0)
    FROM daily_sales WHERE channel = 'till' AND store_id IN (561, 571) GROUP BY item_id, sale_date
),
grid AS (
    SELECT store_id, item_id, listed + unnest(range(last_day - listed + 1))::int AS sale_date
    FROM (SELECT store_id, item_id, min(first_seen) AS listed FROM assortment WHERE edition = 'known' GROUP BY ALL)
    JOIN (SELECT store_id, max(sale_date) AS last_day FROM till GROUP BY ALL) USING (store_id)
),
filled AS (
    SELECT * FROM till UNION ALL BY NAME SELECT * FROM grid ANTI JOIN till USING (store_id, item_id, sale_date)
),
prices AS (SELECT * RENAME (price_date AS sale_date) FROM {{last_price_records}})
SELECT * FROM (
    SELECT store_id, item_id, sale_date,
           CASE WHEN qty - markdown_qty IS NULL THEN coalesce(qty, 0) ELSE greatest(qty - markdown_qty, 0) END
               + coalesce(online_qty, 0) AS qty,
           price_base, sum_total, price,
           last_value(price_code IGNORE NULLS) OVER (
               PARTITION BY store_id, item_id ORDER BY sale_date, seq ROWS 7 PRECEDING) AS price_code
    FROM filled
    LEFT JOIN {{side_channel_days}} USING (store_id, item_id, sale_date)
    LEFT JOIN prices USING (store_id, item_id, sale_date)
) WHERE price_code IS DISTINCT FROM 3
