-- Validated demographics: passing rows, exact repeats once, conflicting ids dropped.
WITH p AS (SELECT DISTINCT * FROM demographics WHERE id IS NOT NULL AND customer_id IS NOT NULL AND customer_id IN (SELECT id FROM subscriber) AND (length(homeownership) <= 20 OR homeownership IS NULL) AND (length(prizm_code) <= 50 OR prizm_code IS NULL) AND (length(occupation) <= 50 OR occupation IS NULL) AND (length(marital_status) <= 20 OR marital_status IS NULL))
SELECT * FROM p WHERE id IN (SELECT id FROM p GROUP BY id HAVING count(*) = 1)
