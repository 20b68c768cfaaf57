-- The hotspot table: junctions alphabetically from id 0, then clusters by label; risk against the largest.
SELECT CAST(row_number() OVER (ORDER BY grp, k_name COLLATE "binary", k_label) - 1 AS INTEGER) AS cluster_id,
  centroid_lat, centroid_lon, violation_count, center_count_mean,
  CASE WHEN grp = 0 THEN k_name ELSE 'Cluster near ' || top_police_station END AS top_junction,
  top_police_station, top_vehicle_type, top_violation, peak_hour, peak_day,
  ((((100 * violation_count) * 10) // (max(violation_count) OVER ()) + CASE WHEN 2 * (((100 * violation_count) * 10) % (max(violation_count) OVER ())) > (max(violation_count) OVER ()) OR (2 * (((100 * violation_count) * 10) % (max(violation_count) OVER ())) = (max(violation_count) OVER ()) AND (((100 * violation_count) * 10) // (max(violation_count) OVER ())) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS risk_score
FROM hotspot_profiles
