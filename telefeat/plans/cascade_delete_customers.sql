-- Row counts before and after removing requested customers.
SELECT 'subscriber' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE id IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_removed, count(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_after FROM subscriber
UNION ALL
SELECT 'demographics' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_removed, count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_after FROM demographics
UNION ALL
SELECT 'device' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_removed, count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_after FROM device
UNION ALL
SELECT 'billing' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_removed, count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_after FROM billing
UNION ALL
SELECT 'usage_minutes' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_removed, count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_after FROM usage_minutes
UNION ALL
SELECT 'call_details' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_removed, count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM deletion_requests WHERE customer_id IS NOT NULL)) AS rows_after FROM call_details
