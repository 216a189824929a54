-- Newest version per billing id; ids whose newest time is shared by different versions drop out.
WITH d AS (SELECT DISTINCT * FROM billing),
t AS (SELECT id, max(coalesce(updated_at, TIMESTAMP '0001-01-01 00:00:00')) AS top FROM d GROUP BY id)
SELECT d.* FROM d JOIN t ON d.id = t.id AND coalesce(d.updated_at, TIMESTAMP '0001-01-01 00:00:00') = t.top
WHERE (SELECT count(*) FROM d x WHERE x.id = d.id AND coalesce(x.updated_at, TIMESTAMP '0001-01-01 00:00:00') = t.top) = 1
