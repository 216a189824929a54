-- The export's CSV text at cursor 2025-01-01.
WITH kb AS (
  SELECT * FROM billing r
  WHERE r.customer_id IS NOT NULL AND r.period_date IS NOT NULL
    AND r.period_date = (SELECT max(x.period_date) FROM billing x WHERE x.customer_id = r.customer_id)
    AND r.updated_at > TIMESTAMP '2025-01-01 00:00:00'
),
ku AS (
  SELECT * FROM usage_minutes r
  WHERE r.customer_id IS NOT NULL AND r.period_date IS NOT NULL
    AND r.period_date = (SELECT max(x.period_date) FROM usage_minutes x WHERE x.customer_id = r.customer_id)
    AND r.updated_at > TIMESTAMP '2025-01-01 00:00:00'
),
kc AS (
  SELECT * FROM call_details r
  WHERE r.customer_id IS NOT NULL AND r.period_date IS NOT NULL
    AND r.period_date = (SELECT max(x.period_date) FROM call_details x WHERE x.customer_id = r.customer_id)
    AND r.updated_at > TIMESTAMP '2025-01-01 00:00:00'
),
kd AS (
  SELECT * FROM device r
  WHERE r.customer_id IS NOT NULL AND r.activation_date IS NOT NULL
    AND r.activation_date = (SELECT max(x.activation_date) FROM device x WHERE x.customer_id = r.customer_id)
    AND r.updated_at > TIMESTAMP '2025-01-01 00:00:00'
)
SELECT
  CAST(coalesce(kb.monthly_revenue, 0) AS VARCHAR) AS MonthlyRevenue,
  CAST(coalesce(ku.monthly_minutes, 0) AS VARCHAR) AS MonthlyMinutes,
  CAST(coalesce(kb.total_recurring_charge, 0) AS VARCHAR) AS TotalRecurringCharge,
  CAST(coalesce(kc.director_assisted_calls, 0) AS VARCHAR) AS DirectorAssistedCalls,
  CAST(coalesce(ku.overage_minutes, 0) AS VARCHAR) AS OverageMinutes,
  CAST(coalesce(ku.roaming_calls, 0) AS VARCHAR) AS RoamingCalls,
  CAST(coalesce(ku.perc_change_minutes, 0) AS VARCHAR) AS PercChangeMinutes,
  CAST(coalesce(kb.perc_change_revenues, 0) AS VARCHAR) AS PercChangeRevenues,
  CAST(coalesce(kc.dropped_calls, 0) AS VARCHAR) AS DroppedCalls,
  CAST(coalesce(kc.blocked_calls, 0) AS VARCHAR) AS BlockedCalls,
  CAST(coalesce(kc.unanswered_calls, 0) AS VARCHAR) AS UnansweredCalls,
  CAST(coalesce(kc.customer_care_calls, 0) AS VARCHAR) AS CustomerCareCalls,
  CAST(coalesce(kc.three_way_calls, 0) AS VARCHAR) AS ThreewayCalls,
  CAST(coalesce(kc.received_calls, 0) AS VARCHAR) AS ReceivedCalls,
  CAST(coalesce(kc.outbound_calls, 0) AS VARCHAR) AS OutboundCalls,
  CAST(coalesce(kc.inbound_calls, 0) AS VARCHAR) AS InboundCalls,
  CAST(coalesce(kc.peak_calls_in_out, 0) AS VARCHAR) AS PeakCallsInOut,
  CAST(coalesce(kc.off_peak_calls_in_out, 0) AS VARCHAR) AS OffPeakCallsInOut,
  CAST(coalesce(kc.dropped_blocked_calls, 0) AS VARCHAR) AS DroppedBlockedCalls,
  CAST(coalesce(kc.call_forwarding_calls, 0) AS VARCHAR) AS CallForwardingCalls,
  CAST(coalesce(kc.call_waiting_calls, 0) AS VARCHAR) AS CallWaitingCalls,
  CAST(coalesce(s.months_in_service, 0) AS VARCHAR) AS MonthsInService,
  CAST(coalesce(s.unique_subs, 0) AS VARCHAR) AS UniqueSubs,
  CAST(coalesce(s.active_subs, 0) AS VARCHAR) AS ActiveSubs,
  coalesce(s.service_area, '0') AS ServiceArea,
  CAST(coalesce(kd.handsets, 0) AS VARCHAR) AS Handsets,
  CAST(coalesce(kd.handset_models, 0) AS VARCHAR) AS HandsetModels,
  CAST(coalesce(kd.current_equipment_days, 0) AS VARCHAR) AS CurrentEquipmentDays,
  CAST(coalesce(dm.age_hh1, 0) AS VARCHAR) AS AgeHH1,
  CAST(coalesce(dm.age_hh2, 0) AS VARCHAR) AS AgeHH2,
  CAST(coalesce(dm.children_in_hh, 0) AS VARCHAR) AS ChildrenInHH,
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
  CAST(coalesce(s.retention_calls, 0) AS VARCHAR) AS RetentionCalls,
  CAST(coalesce(s.retention_offers_accepted, 0) AS VARCHAR) AS RetentionOffersAccepted,
  CASE WHEN s.new_cellphone_user IS NULL THEN '0' WHEN s.new_cellphone_user THEN 'True' ELSE 'False' END AS NewCellphoneUser,
  CASE WHEN (NOT s.new_cellphone_user) IS NULL THEN '0' WHEN (NOT s.new_cellphone_user) THEN 'True' ELSE 'False' END AS NotNewCellphoneUser,
  CAST(coalesce(s.referrals_made_by_subscriber, 0) AS VARCHAR) AS ReferralsMadeBySubscriber,
  CAST(coalesce(dm.income_group, 0) AS VARCHAR) AS IncomeGroup,
  CASE WHEN dm.owns_motorcycle IS NULL THEN '0' WHEN dm.owns_motorcycle THEN 'True' ELSE 'False' END AS OwnsMotorcycle,
  CAST(coalesce(s.adjustments_to_credit_rating, 0) AS VARCHAR) AS AdjustmentsToCreditRating,
  CAST(coalesce(kd.handset_price, 0) AS VARCHAR) AS HandsetPrice,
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
