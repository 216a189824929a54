-- Validated subscriber: passing rows, exact repeats once, conflicting ids dropped.
WITH p AS (SELECT DISTINCT * FROM subscriber WHERE id IS NOT NULL AND (length(service_area) <= 50 OR service_area IS NULL) AND (length(credit_rating) <= 10 OR credit_rating IS NULL))
SELECT * FROM p WHERE id IN (SELECT id FROM p GROUP BY id HAVING count(*) = 1)
