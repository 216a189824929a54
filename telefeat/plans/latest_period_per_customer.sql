-- Latest date per customer and table, with the number of rows on it.
WITH d AS (
  SELECT 'device' AS table_name, customer_id, activation_date AS dt FROM device
  UNION ALL SELECT 'billing', customer_id, period_date FROM billing
  UNION ALL SELECT 'usage_minutes', customer_id, period_date FROM usage_minutes
  UNION ALL SELECT 'call_details', customer_id, period_date FROM call_details
), m AS (
  SELECT table_name, customer_id, max(dt) AS latest_date FROM d
  WHERE customer_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
)
SELECT m.table_name, m.customer_id, m.latest_date,
  (SELECT count(*) FROM d WHERE d.table_name = m.table_name AND d.customer_id = m.customer_id
     AND d.dt = m.latest_date) AS rows_at_latest
FROM m
