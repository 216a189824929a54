-- Child rows whose customer_id matches no subscriber.
SELECT table_name, id, customer_id FROM (
  SELECT 'demographics' AS table_name, id, customer_id FROM demographics
  UNION ALL SELECT 'device', id, customer_id FROM device
  UNION ALL SELECT 'billing', id, customer_id FROM billing
  UNION ALL SELECT 'usage_minutes', id, customer_id FROM usage_minutes
  UNION ALL SELECT 'call_details', id, customer_id FROM call_details
) c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriber s WHERE s.id = c.customer_id)
