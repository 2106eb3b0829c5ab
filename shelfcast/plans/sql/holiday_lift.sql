-- Sales per trading day of each kind, over those of ordinary days.
WITH till AS (
    SELECT s.*, CASE WHEN holiday THEN 'holiday' WHEN before_holiday THEN 'eve' ELSE 'ordinary' END AS day_kind
    FROM daily_sales s JOIN {{holiday_calendar}} h ON s.store_id = h.store_id AND sale_date = cal_date
    WHERE channel = 'till'
),
totals AS (
    SELECT item_class, day_kind, sum(coalesce(qty, 0)) AS qty, trading_days
    FROM till JOIN {{item_master}} USING (item_id)
    JOIN (SELECT day_kind, count(DISTINCT (store_id, sale_date)) AS trading_days FROM till GROUP BY ALL)
        USING (day_kind)
    WHERE item_class IS NOT NULL GROUP BY item_class, day_kind, trading_days
)
SELECT t.*, t.qty / t.trading_days / nullif(o.qty / o.trading_days, 0) AS lift
FROM totals t LEFT JOIN totals o ON t.item_class = o.item_class AND o.day_kind = 'ordinary'
