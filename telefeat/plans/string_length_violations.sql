-- Text values longer than their declared limit, in characters.
SELECT * FROM (
  SELECT 'subscriber' AS table_name, id, 'service_area' AS column_name, CAST(length(service_area) AS INTEGER) AS length FROM subscriber WHERE length(service_area) > 50
  UNION ALL SELECT 'subscriber', id, 'credit_rating', length(credit_rating) FROM subscriber WHERE length(credit_rating) > 10
  UNION ALL SELECT 'demographics', id, 'homeownership', length(homeownership) FROM demographics WHERE length(homeownership) > 20
  UNION ALL SELECT 'demographics', id, 'prizm_code', length(prizm_code) FROM demographics WHERE length(prizm_code) > 50
  UNION ALL SELECT 'demographics', id, 'occupation', length(occupation) FROM demographics WHERE length(occupation) > 50
  UNION ALL SELECT 'demographics', id, 'marital_status', length(marital_status) FROM demographics WHERE length(marital_status) > 20
)
