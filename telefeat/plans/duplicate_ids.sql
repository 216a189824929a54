-- Ids held by two or more rows: copies and distinct versions.
SELECT 'subscriber' AS table_name, id, count(*) AS copies, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber x WHERE x.id IS NOT DISTINCT FROM s.id)) AS versions FROM subscriber s GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'demographics', id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics x WHERE x.id IS NOT DISTINCT FROM s.id)) FROM demographics s GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'device', id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM device x WHERE x.id IS NOT DISTINCT FROM s.id)) FROM device s GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'billing', id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing x WHERE x.id IS NOT DISTINCT FROM s.id)) FROM billing s GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'usage_minutes', id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM usage_minutes x WHERE x.id IS NOT DISTINCT FROM s.id)) FROM usage_minutes s GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'call_details', id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM call_details x WHERE x.id IS NOT DISTINCT FROM s.id)) FROM call_details s GROUP BY id HAVING count(*) >= 2
