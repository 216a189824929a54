-- Rows inserted after the stored cursor passed their update time.
WITH c AS (SELECT (SELECT coalesce(max(CASE WHEN regexp_matches(cursor_out, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$')
    THEN TRY_CAST(replace(cursor_out, 'T', ' ') AS TIMESTAMP) END), TIMESTAMP '1970-01-01 00:00:00')
  FROM export_ledger WHERE job = 'training_records') AS cursor), r AS (
  SELECT 'subscriber' AS table_name, id, id AS customer_id, created_at, updated_at FROM subscriber
  UNION ALL SELECT 'demographics' AS table_name, id, customer_id AS customer_id, created_at, updated_at FROM demographics
  UNION ALL SELECT 'device' AS table_name, id, customer_id AS customer_id, created_at, updated_at FROM device
  UNION ALL SELECT 'billing' AS table_name, id, customer_id AS customer_id, created_at, updated_at FROM billing
  UNION ALL SELECT 'usage_minutes' AS table_name, id, customer_id AS customer_id, created_at, updated_at FROM usage_minutes
  UNION ALL SELECT 'call_details' AS table_name, id, customer_id AS customer_id, created_at, updated_at FROM call_details
)
SELECT table_name, id, customer_id, created_at, updated_at FROM r
WHERE updated_at IS NOT NULL AND updated_at <= (SELECT cursor FROM c) AND created_at > (SELECT cursor FROM c)
