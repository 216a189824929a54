-- Rows with no update time or an update before insertion.
SELECT table_name, id,
  CASE WHEN updated_at IS NULL THEN 'no_update_time' ELSE 'updated_before_created' END AS problem,
  created_at, updated_at
FROM (
  SELECT 'subscriber' AS table_name, id, created_at, updated_at FROM subscriber
  UNION ALL SELECT 'demographics', id, created_at, updated_at FROM demographics
  UNION ALL SELECT 'device', id, created_at, updated_at FROM device
  UNION ALL SELECT 'billing', id, created_at, updated_at FROM billing
  UNION ALL SELECT 'usage_minutes', id, created_at, updated_at FROM usage_minutes
  UNION ALL SELECT 'call_details', id, created_at, updated_at FROM call_details
) WHERE updated_at IS NULL OR updated_at < created_at
