-- Rows updated after 2025-01-01 per customer across the six tables.
SELECT customer_id, count(*) AS changes, max(updated_at) AS last_update FROM (
  SELECT id AS customer_id, updated_at FROM subscriber
  UNION ALL SELECT customer_id AS customer_id, updated_at FROM demographics
  UNION ALL SELECT customer_id AS customer_id, updated_at FROM device
  UNION ALL SELECT customer_id AS customer_id, updated_at FROM billing
  UNION ALL SELECT customer_id AS customer_id, updated_at FROM usage_minutes
  UNION ALL SELECT customer_id AS customer_id, updated_at FROM call_details
)
WHERE customer_id IS NOT NULL AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
GROUP BY customer_id
