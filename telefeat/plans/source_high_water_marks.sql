-- Update and insert high-water marks per source table.
SELECT table_name, count(*) AS rows, max(updated_at) AS max_updated_at, max(created_at) AS max_created_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at
FROM (
  SELECT 'subscriber' AS table_name, created_at, updated_at FROM subscriber
  UNION ALL SELECT 'demographics', created_at, updated_at FROM demographics
  UNION ALL SELECT 'device', created_at, updated_at FROM device
  UNION ALL SELECT 'billing', created_at, updated_at FROM billing
  UNION ALL SELECT 'usage_minutes', created_at, updated_at FROM usage_minutes
  UNION ALL SELECT 'call_details', created_at, updated_at FROM call_details
) GROUP BY table_name
