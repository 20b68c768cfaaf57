-- The ten most frequent vehicle types (exact text) among clean rows.
SELECT vehicle_type, count(*) AS violations FROM clean_violations WHERE vehicle_type IS NOT NULL
GROUP BY 1 ORDER BY violations DESC, vehicle_type LIMIT 10
