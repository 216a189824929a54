-- Latest billing rows per customer changed after 2025-01-01, as export features.
SELECT customer_id, monthly_revenue AS MonthlyRevenue, total_recurring_charge AS TotalRecurringCharge, perc_change_revenues AS PercChangeRevenues
FROM billing r
WHERE customer_id IS NOT NULL AND period_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM billing x WHERE x.customer_id = r.customer_id AND x.period_date > r.period_date)
  AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
ORDER BY updated_at
