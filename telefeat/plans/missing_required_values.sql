-- Required columns holding NULL.
SELECT table_name, id, column_name FROM (
  SELECT 'subscriber' AS table_name, id, 'id' AS column_name FROM subscriber WHERE id IS NULL
  UNION ALL SELECT 'demographics', id, 'id' FROM demographics WHERE id IS NULL
  UNION ALL SELECT 'demographics', id, 'customer_id' FROM demographics WHERE customer_id IS NULL
  UNION ALL SELECT 'device', id, 'id' FROM device WHERE id IS NULL
  UNION ALL SELECT 'device', id, 'customer_id' FROM device WHERE customer_id IS NULL
  UNION ALL SELECT 'billing', id, 'id' FROM billing WHERE id IS NULL
  UNION ALL SELECT 'billing', id, 'customer_id' FROM billing WHERE customer_id IS NULL
  UNION ALL SELECT 'billing', id, 'period_date' FROM billing WHERE period_date IS NULL
  UNION ALL SELECT 'usage_minutes', id, 'id' FROM usage_minutes WHERE id IS NULL
  UNION ALL SELECT 'usage_minutes', id, 'customer_id' FROM usage_minutes WHERE customer_id IS NULL
  UNION ALL SELECT 'usage_minutes', id, 'period_date' FROM usage_minutes WHERE period_date IS NULL
  UNION ALL SELECT 'call_details', id, 'id' FROM call_details WHERE id IS NULL
  UNION ALL SELECT 'call_details', id, 'customer_id' FROM call_details WHERE customer_id IS NULL
  UNION ALL SELECT 'call_details', id, 'period_date' FROM call_details WHERE period_date IS NULL
)
