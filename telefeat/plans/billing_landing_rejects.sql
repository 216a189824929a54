-- Billing feed lines that do not conform: first failing field, problem and raw text.
WITH t AS (
  SELECT line_id, feed_file,
    customer_id AS r1, period_date AS r2, monthly_revenue AS r3, total_recurring_charge AS r4,
    perc_change_revenues AS r5, updated_at AS r6,
    nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS t1,
    nullif(regexp_replace(period_date, '^\s+|\s+$', '', 'g'), '') AS t2,
    nullif(regexp_replace(monthly_revenue, '^\s+|\s+$', '', 'g'), '') AS t3,
    nullif(regexp_replace(total_recurring_charge, '^\s+|\s+$', '', 'g'), '') AS t4,
    nullif(regexp_replace(perc_change_revenues, '^\s+|\s+$', '', 'g'), '') AS t5,
    nullif(regexp_replace(updated_at, '^\s+|\s+$', '', 'g'), '') AS t6
  FROM billing_landing
), v AS (
  SELECT *,
    TRY_CAST(t1 AS BIGINT) AS v1, TRY_CAST(t2 AS DATE) AS v2,
    round(TRY_CAST(t3 AS DECIMAL(38,18)), 2) AS v3, round(TRY_CAST(t4 AS DECIMAL(38,18)), 2) AS v4,
    round(TRY_CAST(t5 AS DECIMAL(38,18)), 2) AS v5, TRY_CAST(t6 AS TIMESTAMP) AS v6
  FROM t
), p AS (
  SELECT *,
    CASE WHEN t1 IS NULL THEN 'missing' WHEN NOT regexp_full_match(t1, '-?[0-9]+') THEN 'invalid'
         WHEN v1 IS NULL THEN 'out_of_range' END AS p1,
    CASE WHEN t2 IS NULL THEN 'missing'
         WHEN NOT regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR v2 IS NULL THEN 'invalid' END AS p2,
    CASE WHEN t3 IS NULL THEN NULL WHEN NOT regexp_full_match(t3, '-?[0-9]+(\.[0-9]+)?') THEN 'invalid'
         WHEN v3 IS NULL OR abs(v3) > 99999999.99 THEN 'out_of_range' END AS p3,
    CASE WHEN t4 IS NULL THEN NULL WHEN NOT regexp_full_match(t4, '-?[0-9]+(\.[0-9]+)?') THEN 'invalid'
         WHEN v4 IS NULL OR abs(v4) > 99999999.99 THEN 'out_of_range' END AS p4,
    CASE WHEN t5 IS NULL THEN NULL WHEN NOT regexp_full_match(t5, '-?[0-9]+(\.[0-9]+)?') THEN 'invalid'
         WHEN v5 IS NULL OR abs(v5) > 999.99 THEN 'out_of_range' END AS p5,
    CASE WHEN t6 IS NULL THEN NULL
         WHEN NOT regexp_full_match(t6, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
           OR v6 IS NULL THEN 'invalid' END AS p6
  FROM v
)
SELECT line_id, feed_file,
  CASE WHEN p1 IS NOT NULL THEN 'customer_id' WHEN p2 IS NOT NULL THEN 'period_date'
       WHEN p3 IS NOT NULL THEN 'monthly_revenue' WHEN p4 IS NOT NULL THEN 'total_recurring_charge'
       WHEN p5 IS NOT NULL THEN 'perc_change_revenues' ELSE 'updated_at' END AS column_name,
  coalesce(p1, p2, p3, p4, p5, p6) AS problem,
  CASE WHEN p1 IS NOT NULL THEN r1 WHEN p2 IS NOT NULL THEN r2 WHEN p3 IS NOT NULL THEN r3
       WHEN p4 IS NOT NULL THEN r4 WHEN p5 IS NOT NULL THEN r5 ELSE r6 END AS raw_value
FROM p WHERE coalesce(p1, p2, p3, p4, p5, p6) IS NOT NULL
