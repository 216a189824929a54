-- Kept rows newer than the next cursor, which only usage rows advance.
WITH k AS (
  SELECT 'billing' AS table_name, id, customer_id, updated_at FROM billing r WHERE customer_id IN (SELECT id FROM subscriber) AND period_date = (SELECT max(x.period_date) FROM billing x WHERE x.customer_id = r.customer_id) AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL SELECT 'call_details' AS table_name, id, customer_id, updated_at FROM call_details r WHERE customer_id IN (SELECT id FROM subscriber) AND period_date = (SELECT max(x.period_date) FROM call_details x WHERE x.customer_id = r.customer_id) AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL SELECT 'device' AS table_name, id, customer_id, updated_at FROM device r WHERE customer_id IN (SELECT id FROM subscriber) AND activation_date = (SELECT max(x.activation_date) FROM device x WHERE x.customer_id = r.customer_id) AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL SELECT 'usage_minutes' AS table_name, id, customer_id, updated_at FROM usage_minutes r WHERE customer_id IN (SELECT id FROM subscriber) AND period_date = (SELECT max(x.period_date) FROM usage_minutes x WHERE x.customer_id = r.customer_id) AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
), n AS (
  SELECT greatest(TIMESTAMP '2025-01-01 00:00:00',
    coalesce((SELECT max(updated_at) FROM k WHERE table_name = 'usage_minutes'), TIMESTAMP '2025-01-01 00:00:00')) AS nc
)
SELECT table_name, id, customer_id, updated_at, (SELECT nc FROM n) AS next_cursor
FROM k WHERE table_name <> 'usage_minutes' AND updated_at > (SELECT nc FROM n)
