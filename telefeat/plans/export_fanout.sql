-- Export rows per subscriber id at cursor 2025-01-01: rows of the feature table per id.
WITH kept AS (
  SELECT 'device' AS t, customer_id FROM device d
  WHERE activation_date = (SELECT max(activation_date) FROM device x WHERE x.customer_id = d.customer_id)
    AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL
  SELECT 'billing', customer_id FROM billing b
  WHERE period_date = (SELECT max(period_date) FROM billing x WHERE x.customer_id = b.customer_id)
    AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL
  SELECT 'usage', customer_id FROM usage_minutes u
  WHERE period_date = (SELECT max(period_date) FROM usage_minutes x WHERE x.customer_id = u.customer_id)
    AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL
  SELECT 'calls', customer_id FROM call_details c
  WHERE period_date = (SELECT max(period_date) FROM call_details x WHERE x.customer_id = c.customer_id)
    AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL
  SELECT 'demographics', customer_id FROM demographics
), per_table AS (
  SELECT t, customer_id, count(*) AS n FROM kept WHERE customer_id IS NOT NULL GROUP BY t, customer_id
), subs AS (SELECT id, count(*) AS n FROM subscriber GROUP BY id)
SELECT s.id AS customer_id,
  CAST(round(s.n * coalesce(exp(sum(ln(greatest(p.n, 1)))), 1)) AS BIGINT) AS export_rows
FROM subs s LEFT JOIN per_table p ON p.customer_id = s.id
GROUP BY s.id, s.n
