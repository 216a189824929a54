-- Rows changed after 2025-01-01 that are not their customer's latest.
WITH rows AS (
  SELECT 'device' AS table_name, id, customer_id, activation_date AS row_date, updated_at,
    (SELECT max(activation_date) FROM device x WHERE x.customer_id = d.customer_id) AS latest_date
  FROM device d
  UNION ALL
  SELECT 'billing', id, customer_id, period_date, updated_at,
    (SELECT max(period_date) FROM billing x WHERE x.customer_id = b.customer_id) FROM billing b
  UNION ALL
  SELECT 'usage_minutes', id, customer_id, period_date, updated_at,
    (SELECT max(period_date) FROM usage_minutes x WHERE x.customer_id = u.customer_id) FROM usage_minutes u
  UNION ALL
  SELECT 'call_details', id, customer_id, period_date, updated_at,
    (SELECT max(period_date) FROM call_details x WHERE x.customer_id = c.customer_id) FROM call_details c
)
SELECT table_name, id, customer_id, row_date, latest_date, updated_at FROM rows
WHERE updated_at > TIMESTAMP '2025-01-01 00:00:00' AND customer_id IS NOT NULL
  AND (row_date IS NULL OR row_date < latest_date)
