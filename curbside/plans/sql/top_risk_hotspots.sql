-- The ten riskiest enriched hotspots.
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, cluster_id) AS INTEGER) AS rank, cluster_id, top_junction,
  violation_count, risk_score, peak_hour, peak_day, road_class, nearby_poi_type
FROM enriched_hotspots ORDER BY risk_score DESC, cluster_id LIMIT 10
