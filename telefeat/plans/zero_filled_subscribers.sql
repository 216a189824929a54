-- Subscribers with history rows but none kept at cursor 2025-01-01.
WITH hist AS (
  SELECT customer_id, activation_date AS row_date, updated_at,
    (SELECT max(activation_date) FROM device x WHERE x.customer_id = d.customer_id) AS latest_date FROM device d
  UNION ALL
  SELECT customer_id, period_date, updated_at,
    (SELECT max(period_date) FROM billing x WHERE x.customer_id = b.customer_id) FROM billing b
  UNION ALL
  SELECT customer_id, period_date, updated_at,
    (SELECT max(period_date) FROM usage_minutes x WHERE x.customer_id = u.customer_id) FROM usage_minutes u
  UNION ALL
  SELECT customer_id, period_date, updated_at,
    (SELECT max(period_date) FROM call_details x WHERE x.customer_id = c.customer_id) FROM call_details c
)
SELECT customer_id, count(*) AS history_rows FROM hist
WHERE customer_id IN (SELECT id FROM subscriber)
GROUP BY customer_id
HAVING count(*) FILTER (WHERE row_date = latest_date AND updated_at > TIMESTAMP '2025-01-01 00:00:00') = 0
