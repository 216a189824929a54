-- Customers with two or more latest rows per table (demographics: every row with a customer).
WITH latest AS (
  SELECT 'device' AS table_name, customer_id, id FROM device d
  WHERE activation_date = (SELECT max(activation_date) FROM device x WHERE x.customer_id = d.customer_id)
  UNION ALL
  SELECT 'billing', customer_id, id FROM billing b
  WHERE period_date = (SELECT max(period_date) FROM billing x WHERE x.customer_id = b.customer_id)
  UNION ALL
  SELECT 'usage_minutes', customer_id, id FROM usage_minutes u
  WHERE period_date = (SELECT max(period_date) FROM usage_minutes x WHERE x.customer_id = u.customer_id)
  UNION ALL
  SELECT 'call_details', customer_id, id FROM call_details c
  WHERE period_date = (SELECT max(period_date) FROM call_details x WHERE x.customer_id = c.customer_id)
  UNION ALL
  SELECT 'demographics', customer_id, id FROM demographics WHERE customer_id IS NOT NULL
)
SELECT table_name, customer_id, count(*) AS latest_rows, count(DISTINCT id) AS distinct_ids
FROM latest GROUP BY table_name, customer_id HAVING count(*) >= 2
