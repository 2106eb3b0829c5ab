-- The other statements in a chain: each sees the updated calendar and the longer record under the tables' names.
WITH new_calendar AS MATERIALIZED {{updated_calendar}},
recorded AS (SELECT * FROM past_promos)
SELECT * FROM (
    WITH promo_calendar AS (SELECT * FROM new_calendar),
    episodes AS MATERIALIZED {{promo_episodes}},
    past_promos AS MATERIALIZED (
        SELECT * FROM recorded UNION ALL BY NAME SELECT * EXCLUDE (episode_no, discount) FROM episodes
    )
    SELECT store_id, item_id, regular_mean, promo_mean, coalesce(measured, 0) AS episodes, promo_level, factor, a, b, c
    FROM {{baseline_demand}}
    LEFT JOIN (SELECT store_id, item_id, count(*) AS measured FROM episodes GROUP BY ALL) USING (store_id, item_id)
    LEFT JOIN {{promo_level}} USING (store_id, item_id)
    LEFT JOIN (SELECT * FROM {{seasonal_factors}} WHERE season = 17) USING (item_id)
    LEFT JOIN {{discount_response}} USING (item_id)
    WHERE store_id IN (SELECT store_id FROM stores WHERE planning_pos IS NOT NULL)
)
