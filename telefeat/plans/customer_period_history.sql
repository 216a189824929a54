-- Billing, usage and call features of each subscriber and date.
SELECT customer_id, period_date,
       monthly_revenue, monthly_minutes, total_recurring_charge, director_assisted_calls, overage_minutes, roaming_calls,
       perc_change_minutes, perc_change_revenues, dropped_calls, blocked_calls, unanswered_calls, customer_care_calls,
       three_way_calls, received_calls, outbound_calls, inbound_calls, peak_calls_in_out, off_peak_calls_in_out,
       dropped_blocked_calls, call_forwarding_calls, call_waiting_calls
FROM (SELECT * EXCLUDE (id, created_at, updated_at) FROM billing WHERE customer_id IS NOT NULL AND period_date IS NOT NULL)
FULL JOIN (SELECT * EXCLUDE (id, created_at, updated_at) FROM usage_minutes WHERE customer_id IS NOT NULL AND period_date IS NOT NULL)
    USING (customer_id, period_date)
FULL JOIN (SELECT * EXCLUDE (id, created_at, updated_at) FROM call_details WHERE customer_id IS NOT NULL AND period_date IS NOT NULL)
    USING (customer_id, period_date)
WHERE customer_id IN (SELECT id FROM subscriber)
