-- Subscribers whose newest row lies 3 months or more behind the table's newest month.
WITH history AS (
    SELECT 'billing' AS table_name, customer_id, period_date FROM billing
    UNION ALL SELECT 'usage_minutes', customer_id, period_date FROM usage_minutes
    UNION ALL SELECT 'call_details', customer_id, period_date FROM call_details
), newest AS (
    SELECT table_name, date_trunc('month', max(period_date))::DATE AS newest_period FROM history GROUP BY table_name
), last AS (
    SELECT table_name, customer_id, date_trunc('month', max(period_date))::DATE AS last_period
    FROM history WHERE customer_id IN (SELECT id FROM subscriber) AND period_date IS NOT NULL GROUP BY ALL
)
SELECT table_name, customer_id, last_period, newest_period,
       date_diff('month', last_period, newest_period)::INT AS periods_behind
FROM last JOIN newest USING (table_name)
WHERE date_diff('month', last_period, newest_period) >= 3
