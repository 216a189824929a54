-- Subscribers with no device, billing, usage or call row.
SELECT DISTINCT s.id AS customer_id,
  EXISTS (SELECT 1 FROM demographics m WHERE m.customer_id = s.id) AS has_demographics
FROM subscriber s
WHERE NOT EXISTS (SELECT 1 FROM device x WHERE x.customer_id = s.id)
  AND NOT EXISTS (SELECT 1 FROM billing x WHERE x.customer_id = s.id)
  AND NOT EXISTS (SELECT 1 FROM usage_minutes x WHERE x.customer_id = s.id)
  AND NOT EXISTS (SELECT 1 FROM call_details x WHERE x.customer_id = s.id)
