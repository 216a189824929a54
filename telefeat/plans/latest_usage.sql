-- Latest usage_minutes rows per customer changed after 2025-01-01, as export features.
SELECT customer_id, monthly_minutes AS MonthlyMinutes, overage_minutes AS OverageMinutes, roaming_calls AS RoamingCalls, perc_change_minutes AS PercChangeMinutes, updated_at AS updated_at
FROM usage_minutes r
WHERE customer_id IS NOT NULL AND period_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM usage_minutes x WHERE x.customer_id = r.customer_id AND x.period_date > r.period_date)
  AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
ORDER BY updated_at
