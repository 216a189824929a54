-- Latest call_details rows per customer changed after 2025-01-01, as export features.
SELECT customer_id, director_assisted_calls AS DirectorAssistedCalls, dropped_calls AS DroppedCalls, blocked_calls AS BlockedCalls, unanswered_calls AS UnansweredCalls, customer_care_calls AS CustomerCareCalls, three_way_calls AS ThreewayCalls, received_calls AS ReceivedCalls, outbound_calls AS OutboundCalls, inbound_calls AS InboundCalls, peak_calls_in_out AS PeakCallsInOut, off_peak_calls_in_out AS OffPeakCallsInOut, dropped_blocked_calls AS DroppedBlockedCalls, call_forwarding_calls AS CallForwardingCalls, call_waiting_calls AS CallWaitingCalls
FROM call_details r
WHERE customer_id IS NOT NULL AND period_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM call_details x WHERE x.customer_id = r.customer_id AND x.period_date > r.period_date)
  AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
ORDER BY updated_at
