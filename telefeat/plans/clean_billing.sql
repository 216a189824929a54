-- Validated billing: passing rows, exact repeats once, conflicting ids dropped.
WITH p AS (SELECT DISTINCT * FROM billing WHERE id IS NOT NULL AND customer_id IS NOT NULL AND period_date IS NOT NULL AND customer_id IN (SELECT id FROM subscriber))
SELECT * FROM p WHERE id IN (SELECT id FROM p GROUP BY id HAVING count(*) = 1)
