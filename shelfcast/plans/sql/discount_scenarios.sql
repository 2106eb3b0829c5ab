-- Every model at 5%, 10% and so on up to 60% off.
SELECT item_id, discount_pct, a + b * discount_pct / 100 + c * pow(discount_pct / 100, 2) AS expected_qty,
       expected_qty * (1 - discount_pct / 100) AS revenue_index
FROM (SELECT *, unnest(range(5, 61, 5))::int AS discount_pct FROM {{discount_response}})
