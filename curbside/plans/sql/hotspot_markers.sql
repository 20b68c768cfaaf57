-- Top fifteen hotspots by risk with marker colour and radius.
SELECT cluster_id, top_junction, centroid_lat, centroid_lon, violation_count, risk_score,
  CASE WHEN risk_score > 70 THEN 'red' WHEN risk_score >= 40 THEN 'orange' ELSE 'yellow' END AS color,
  least(greatest(8.0 + 17.0 * violation_count / (SELECT max(violation_count) FROM hotspots), 8.0), 25.0) AS radius
FROM hotspots ORDER BY risk_score DESC, cluster_id LIMIT 15
