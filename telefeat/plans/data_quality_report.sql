-- Rule violations per source table.
SELECT 'subscriber' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    (SELECT count(*) FROM (SELECT id FROM subscriber WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS duplicated_ids,
    count(*) FILTER (WHERE id IS NULL) AS missing_required_rows,
    count(*) FILTER (WHERE FALSE) AS orphan_rows,
    count(*) FILTER (WHERE coalesce(length(service_area) > 50 OR length(credit_rating) > 10, FALSE)) AS over_length_rows,
    count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at
  FROM subscriber
UNION ALL
SELECT 'demographics' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    (SELECT count(*) FROM (SELECT id FROM demographics WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS duplicated_ids,
    count(*) FILTER (WHERE id IS NULL OR customer_id IS NULL) AS missing_required_rows,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM subscriber WHERE id IS NOT NULL)) AS orphan_rows,
    count(*) FILTER (WHERE coalesce(length(homeownership) > 20 OR length(prizm_code) > 50 OR length(occupation) > 50 OR length(marital_status) > 20, FALSE)) AS over_length_rows,
    count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at
  FROM demographics
UNION ALL
SELECT 'device' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    (SELECT count(*) FROM (SELECT id FROM device WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS duplicated_ids,
    count(*) FILTER (WHERE id IS NULL OR customer_id IS NULL) AS missing_required_rows,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM subscriber WHERE id IS NOT NULL)) AS orphan_rows,
    count(*) FILTER (WHERE coalesce(FALSE, FALSE)) AS over_length_rows,
    count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at
  FROM device
UNION ALL
SELECT 'billing' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    (SELECT count(*) FROM (SELECT id FROM billing WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS duplicated_ids,
    count(*) FILTER (WHERE id IS NULL OR customer_id IS NULL OR period_date IS NULL) AS missing_required_rows,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM subscriber WHERE id IS NOT NULL)) AS orphan_rows,
    count(*) FILTER (WHERE coalesce(FALSE, FALSE)) AS over_length_rows,
    count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at
  FROM billing
UNION ALL
SELECT 'usage_minutes' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    (SELECT count(*) FROM (SELECT id FROM usage_minutes WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS duplicated_ids,
    count(*) FILTER (WHERE id IS NULL OR customer_id IS NULL OR period_date IS NULL) AS missing_required_rows,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM subscriber WHERE id IS NOT NULL)) AS orphan_rows,
    count(*) FILTER (WHERE coalesce(FALSE, FALSE)) AS over_length_rows,
    count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at
  FROM usage_minutes
UNION ALL
SELECT 'call_details' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    (SELECT count(*) FROM (SELECT id FROM call_details WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS duplicated_ids,
    count(*) FILTER (WHERE id IS NULL OR customer_id IS NULL OR period_date IS NULL) AS missing_required_rows,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM subscriber WHERE id IS NOT NULL)) AS orphan_rows,
    count(*) FILTER (WHERE coalesce(FALSE, FALSE)) AS over_length_rows,
    count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at
  FROM call_details
