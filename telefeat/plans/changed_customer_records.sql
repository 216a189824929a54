-- Complete zero-filled records of customers with any row updated after 2025-01-01.
WITH kb AS (
  SELECT * FROM billing r
  WHERE r.customer_id IS NOT NULL AND r.period_date IS NOT NULL
    AND r.period_date = (SELECT max(x.period_date) FROM billing x WHERE x.customer_id = r.customer_id)
),
ku AS (
  SELECT * FROM usage_minutes r
  WHERE r.customer_id IS NOT NULL AND r.period_date IS NOT NULL
    AND r.period_date = (SELECT max(x.period_date) FROM usage_minutes x WHERE x.customer_id = r.customer_id)
),
kc AS (
  SELECT * FROM call_details r
  WHERE r.customer_id IS NOT NULL AND r.period_date IS NOT NULL
    AND r.period_date = (SELECT max(x.period_date) FROM call_details x WHERE x.customer_id = r.customer_id)
),
kd AS (
  SELECT * FROM device r
  WHERE r.customer_id IS NOT NULL AND r.activation_date IS NOT NULL
    AND r.activation_date = (SELECT max(x.activation_date) FROM device x WHERE x.customer_id = r.customer_id)
)
SELECT
  s.id AS customer_id,
  CAST(coalesce(kb.monthly_revenue, 0) AS DECIMAL(10,2)) AS MonthlyRevenue,
  coalesce(ku.monthly_minutes, 0) AS MonthlyMinutes,
  CAST(coalesce(kb.total_recurring_charge, 0) AS DECIMAL(10,2)) AS TotalRecurringCharge,
  coalesce(kc.director_assisted_calls, 0) AS DirectorAssistedCalls,
  coalesce(ku.overage_minutes, 0) AS OverageMinutes,
  coalesce(ku.roaming_calls, 0) AS RoamingCalls,
  CAST(coalesce(ku.perc_change_minutes, 0) AS DECIMAL(5,2)) AS PercChangeMinutes,
  CAST(coalesce(kb.perc_change_revenues, 0) AS DECIMAL(5,2)) AS PercChangeRevenues,
  coalesce(kc.dropped_calls, 0) AS DroppedCalls,
  coalesce(kc.blocked_calls, 0) AS BlockedCalls,
  coalesce(kc.unanswered_calls, 0) AS UnansweredCalls,
  coalesce(kc.customer_care_calls, 0) AS CustomerCareCalls,
  coalesce(kc.three_way_calls, 0) AS ThreewayCalls,
  coalesce(kc.received_calls, 0) AS ReceivedCalls,
  coalesce(kc.outbound_calls, 0) AS OutboundCalls,
  coalesce(kc.inbound_calls, 0) AS InboundCalls,
  coalesce(kc.peak_calls_in_out, 0) AS PeakCallsInOut,
  coalesce(kc.off_peak_calls_in_out, 0) AS OffPeakCallsInOut,
  coalesce(kc.dropped_blocked_calls, 0) AS DroppedBlockedCalls,
  coalesce(kc.call_forwarding_calls, 0) AS CallForwardingCalls,
  coalesce(kc.call_waiting_calls, 0) AS CallWaitingCalls,
  coalesce(s.months_in_service, 0) AS MonthsInService,
  coalesce(s.unique_subs, 0) AS UniqueSubs,
  coalesce(s.active_subs, 0) AS ActiveSubs,
  coalesce(s.service_area, '0') AS ServiceArea,
  coalesce(kd.handsets, 0) AS Handsets,
  coalesce(kd.handset_models, 0) AS HandsetModels,
  coalesce(kd.current_equipment_days, 0) AS CurrentEquipmentDays,
  coalesce(dm.age_hh1, 0) AS AgeHH1,
  coalesce(dm.age_hh2, 0) AS AgeHH2,
  coalesce(dm.children_in_hh, 0) AS ChildrenInHH,
  CASE WHEN kd.handset_refurbished IS NULL THEN '0' WHEN kd.handset_refurbished THEN 'True' ELSE 'False' END AS HandsetRefurbished,
  CASE WHEN kd.handset_web_capable IS NULL THEN '0' WHEN kd.handset_web_capable THEN 'True' ELSE 'False' END AS HandsetWebCapable,
  CASE WHEN dm.truck_owner IS NULL THEN '0' WHEN dm.truck_owner THEN 'True' ELSE 'False' END AS TruckOwner,
  CASE WHEN dm.rv_owner IS NULL THEN '0' WHEN dm.rv_owner THEN 'True' ELSE 'False' END AS RVOwner,
  coalesce(dm.homeownership, '0') AS Homeownership,
  CASE WHEN dm.buys_via_mail_order IS NULL THEN '0' WHEN dm.buys_via_mail_order THEN 'True' ELSE 'False' END AS BuysViaMailOrder,
  CASE WHEN dm.responds_to_mail_offers IS NULL THEN '0' WHEN dm.responds_to_mail_offers THEN 'True' ELSE 'False' END AS RespondsToMailOffers,
  CASE WHEN dm.opt_out_mailings IS NULL THEN '0' WHEN dm.opt_out_mailings THEN 'True' ELSE 'False' END AS OptOutMailings,
  CASE WHEN dm.non_us_travel IS NULL THEN '0' WHEN dm.non_us_travel THEN 'True' ELSE 'False' END AS NonUSTravel,
  CASE WHEN dm.owns_computer IS NULL THEN '0' WHEN dm.owns_computer THEN 'True' ELSE 'False' END AS OwnsComputer,
  CASE WHEN dm.has_credit_card IS NULL THEN '0' WHEN dm.has_credit_card THEN 'True' ELSE 'False' END AS HasCreditCard,
  coalesce(s.retention_calls, 0) AS RetentionCalls,
  coalesce(s.retention_offers_accepted, 0) AS RetentionOffersAccepted,
  CASE WHEN s.new_cellphone_user IS NULL THEN '0' WHEN s.new_cellphone_user THEN 'True' ELSE 'False' END AS NewCellphoneUser,
  CASE WHEN (NOT s.new_cellphone_user) IS NULL THEN '0' WHEN (NOT s.new_cellphone_user) THEN 'True' ELSE 'False' END AS NotNewCellphoneUser,
  coalesce(s.referrals_made_by_subscriber, 0) AS ReferralsMadeBySubscriber,
  coalesce(dm.income_group, 0) AS IncomeGroup,
  CASE WHEN dm.owns_motorcycle IS NULL THEN '0' WHEN dm.owns_motorcycle THEN 'True' ELSE 'False' END AS OwnsMotorcycle,
  coalesce(s.adjustments_to_credit_rating, 0) AS AdjustmentsToCreditRating,
  CAST(coalesce(kd.handset_price, 0) AS DECIMAL(10,2)) AS HandsetPrice,
  CASE WHEN s.made_call_to_retention_team IS NULL THEN '0' WHEN s.made_call_to_retention_team THEN 'True' ELSE 'False' END AS MadeCallToRetentionTeam,
  coalesce(s.credit_rating, '0') AS CreditRating,
  coalesce(dm.prizm_code, '0') AS PrizmCode,
  coalesce(dm.occupation, '0') AS Occupation,
  coalesce(dm.marital_status, '0') AS MaritalStatus
FROM subscriber s
LEFT JOIN demographics dm ON dm.customer_id = s.id
LEFT JOIN kd ON kd.customer_id = s.id
LEFT JOIN kb ON kb.customer_id = s.id
LEFT JOIN ku ON ku.customer_id = s.id
LEFT JOIN kc ON kc.customer_id = s.id
WHERE s.id IN (
  SELECT id FROM subscriber WHERE updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION SELECT customer_id FROM demographics WHERE updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION SELECT customer_id FROM device WHERE updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION SELECT customer_id FROM billing WHERE updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION SELECT customer_id FROM usage_minutes WHERE updated_at > TIMESTAMP '2025-01-01 00:00:00'
  UNION SELECT customer_id FROM call_details WHERE updated_at > TIMESTAMP '2025-01-01 00:00:00'
)
