-- Congestion Impact Index and band per hotspot.
SELECT cluster_id, junction_name, violation_count, density_score, junction_multiplier, peak_hour_concentration,
  vehicle_severity_avg, road_capacity_score, choke_score, road_class, nearby_poi_type, CII,
  CASE WHEN CII <= 20 THEN 'Low' WHEN CII <= 40 THEN 'Medium' WHEN CII <= 70 THEN 'High' ELSE 'Critical' END AS CII_band,
  true AS is_estimated_metric
FROM cii
