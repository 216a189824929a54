-- Rows each table would lose per requested customer.
WITH r AS (SELECT customer_id, count(*) AS requests FROM deletion_requests WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, requests,
  EXISTS (SELECT 1 FROM subscriber s WHERE s.id = r.customer_id) AS known,
  (SELECT count(*) FROM subscriber x WHERE x.id = r.customer_id) AS subscriber_rows,
  (SELECT count(*) FROM demographics x WHERE x.customer_id = r.customer_id) AS demographics_rows,
  (SELECT count(*) FROM device x WHERE x.customer_id = r.customer_id) AS device_rows,
  (SELECT count(*) FROM billing x WHERE x.customer_id = r.customer_id) AS billing_rows,
  (SELECT count(*) FROM usage_minutes x WHERE x.customer_id = r.customer_id) AS usage_rows,
  (SELECT count(*) FROM call_details x WHERE x.customer_id = r.customer_id) AS call_rows
FROM r
