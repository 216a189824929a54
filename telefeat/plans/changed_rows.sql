-- Source rows updated after 2025-01-01.
SELECT * FROM (
  SELECT 'subscriber' AS table_name, id, id AS customer_id, updated_at FROM subscriber
  UNION ALL SELECT 'demographics', id, customer_id, updated_at FROM demographics
  UNION ALL SELECT 'device', id, customer_id, updated_at FROM device
  UNION ALL SELECT 'billing', id, customer_id, updated_at FROM billing
  UNION ALL SELECT 'usage_minutes', id, customer_id, updated_at FROM usage_minutes
  UNION ALL SELECT 'call_details', id, customer_id, updated_at FROM call_details
) WHERE updated_at > TIMESTAMP '2025-01-01 00:00:00'
