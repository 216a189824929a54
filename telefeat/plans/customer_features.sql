-- Wide feature table at cursor 2025-01-01T00:00:00: a latest row has no later non-NULL date
-- for its customer; it is kept when updated after the cursor.
WITH kb AS (
  SELECT * FROM billing b
  WHERE b.customer_id IS NOT NULL AND b.period_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM billing x WHERE x.customer_id = b.customer_id AND x.period_date > b.period_date)
    AND b.updated_at > TIMESTAMP '2025-01-01 00:00:00'
), ku AS (
  SELECT * FROM usage_minutes u
  WHERE u.customer_id IS NOT NULL AND u.period_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM usage_minutes x WHERE x.customer_id = u.customer_id AND x.period_date > u.period_date)
    AND u.updated_at > TIMESTAMP '2025-01-01 00:00:00'
), kc AS (
  SELECT * FROM call_details c
  WHERE c.customer_id IS NOT NULL AND c.period_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM call_details x WHERE x.customer_id = c.customer_id AND x.period_date > c.period_date)
    AND c.updated_at > TIMESTAMP '2025-01-01 00:00:00'
), kd AS (
  SELECT * FROM device d
  WHERE d.customer_id IS NOT NULL AND d.activation_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM device x WHERE x.customer_id = d.customer_id AND x.activation_date > d.activation_date)
    AND d.updated_at > TIMESTAMP '2025-01-01 00:00:00'
)
SELECT
  s.id AS customer_id,
  kb.monthly_revenue AS MonthlyRevenue, ku.monthly_minutes AS MonthlyMinutes,
  kb.total_recurring_charge AS TotalRecurringCharge, kc.director_assisted_calls AS DirectorAssistedCalls,
  ku.overage_minutes AS OverageMinutes, ku.roaming_calls AS RoamingCalls,
  ku.perc_change_minutes AS PercChangeMinutes, kb.perc_change_revenues AS PercChangeRevenues,
  kc.dropped_calls AS DroppedCalls, kc.blocked_calls AS BlockedCalls, kc.unanswered_calls AS UnansweredCalls,
  kc.customer_care_calls AS CustomerCareCalls, kc.three_way_calls AS ThreewayCalls,
  kc.received_calls AS ReceivedCalls, kc.outbound_calls AS OutboundCalls, kc.inbound_calls AS InboundCalls,
  kc.peak_calls_in_out AS PeakCallsInOut, kc.off_peak_calls_in_out AS OffPeakCallsInOut,
  kc.dropped_blocked_calls AS DroppedBlockedCalls, kc.call_forwarding_calls AS CallForwardingCalls,
  kc.call_waiting_calls AS CallWaitingCalls, ku.updated_at AS updated_at,
  s.months_in_service AS MonthsInService, s.unique_subs AS UniqueSubs, s.active_subs AS ActiveSubs,
  s.service_area AS ServiceArea, kd.handsets AS Handsets, kd.handset_models AS HandsetModels,
  kd.current_equipment_days AS CurrentEquipmentDays, dm.age_hh1 AS AgeHH1, dm.age_hh2 AS AgeHH2,
  dm.children_in_hh AS ChildrenInHH, kd.handset_refurbished AS HandsetRefurbished,
  kd.handset_web_capable AS HandsetWebCapable, dm.truck_owner AS TruckOwner, dm.rv_owner AS RVOwner,
  dm.homeownership AS Homeownership, dm.buys_via_mail_order AS BuysViaMailOrder,
  dm.responds_to_mail_offers AS RespondsToMailOffers, dm.opt_out_mailings AS OptOutMailings,
  dm.non_us_travel AS NonUSTravel, dm.owns_computer AS OwnsComputer, dm.has_credit_card AS HasCreditCard,
  s.retention_calls AS RetentionCalls, s.retention_offers_accepted AS RetentionOffersAccepted,
  s.new_cellphone_user AS NewCellphoneUser, (NOT s.new_cellphone_user) AS NotNewCellphoneUser,
  s.referrals_made_by_subscriber AS ReferralsMadeBySubscriber, dm.income_group AS IncomeGroup,
  dm.owns_motorcycle AS OwnsMotorcycle, s.adjustments_to_credit_rating AS AdjustmentsToCreditRating,
  kd.handset_price AS HandsetPrice, s.made_call_to_retention_team AS MadeCallToRetentionTeam,
  s.credit_rating AS CreditRating, dm.prizm_code AS PrizmCode, dm.occupation AS Occupation,
  dm.marital_status AS MaritalStatus
FROM subscriber s
LEFT JOIN demographics dm ON dm.customer_id = s.id
LEFT JOIN kd ON kd.customer_id = s.id
LEFT JOIN kb ON kb.customer_id = s.id
LEFT JOIN ku ON ku.customer_id = s.id
LEFT JOIN kc ON kc.customer_id = s.id
