-- What a copy of each source table holds.
SELECT 'subscriber' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, max(updated_at) AS max_updated_at FROM subscriber
UNION ALL
SELECT 'demographics' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, max(updated_at) AS max_updated_at FROM demographics
UNION ALL
SELECT 'device' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, max(updated_at) AS max_updated_at FROM device
UNION ALL
SELECT 'billing' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, max(updated_at) AS max_updated_at FROM billing
UNION ALL
SELECT 'usage_minutes' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, max(updated_at) AS max_updated_at FROM usage_minutes
UNION ALL
SELECT 'call_details' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, max(updated_at) AS max_updated_at FROM call_details
