-- Customer periods held by two or more distinct ids.
SELECT table_name, customer_id, period_date, count(DISTINCT id) AS ids, count(*) AS rows FROM (
  SELECT 'billing' AS table_name, customer_id, period_date, id FROM billing
  UNION ALL SELECT 'usage_minutes', customer_id, period_date, id FROM usage_minutes
  UNION ALL SELECT 'call_details', customer_id, period_date, id FROM call_details
) WHERE customer_id IS NOT NULL AND period_date IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 2
