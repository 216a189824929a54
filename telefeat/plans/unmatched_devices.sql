-- Subscribers whose device rows all lack an activation date.
SELECT d.customer_id, count(*) AS devices
FROM device d
WHERE d.customer_id IN (SELECT id FROM subscriber)
GROUP BY d.customer_id
HAVING count(d.activation_date) = 0
