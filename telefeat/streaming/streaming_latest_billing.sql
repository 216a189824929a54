-- Latest-period billing rows per customer over all rows.
SELECT id, customer_id, period_date, monthly_revenue, total_recurring_charge, perc_change_revenues, updated_at
FROM billing r
WHERE customer_id IS NOT NULL AND period_date IS NOT NULL
  AND period_date = (SELECT max(x.period_date) FROM billing x WHERE x.customer_id = r.customer_id)
