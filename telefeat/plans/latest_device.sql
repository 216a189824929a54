-- Latest device rows per customer changed after 2025-01-01, as export features.
SELECT customer_id, handsets AS Handsets, handset_models AS HandsetModels, current_equipment_days AS CurrentEquipmentDays, handset_refurbished AS HandsetRefurbished, handset_web_capable AS HandsetWebCapable, handset_price AS HandsetPrice
FROM device r
WHERE customer_id IS NOT NULL AND activation_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM device x WHERE x.customer_id = r.customer_id AND x.activation_date > r.activation_date)
  AND updated_at > TIMESTAMP '2025-01-01 00:00:00'
ORDER BY updated_at
