-- Congestion Impact Index per hotspot.
WITH act AS (
  SELECT junction_name, count(*) AS n, count(*) FILTER (WHERE hour IN (8, 9, 10, 17, 18, 19, 20)) AS pk,
    sum(CAST(round(violation_severity_score * 10) AS BIGINT)) AS sev10
  FROM clean_violations WHERE junction_name IS NOT NULL GROUP BY 1
), h AS (
  SELECT e.*, e.top_junction AS junction_name,
    ((((100 * e.violation_count) * 10) // (max(e.violation_count) OVER ()) + CASE WHEN 2 * (((100 * e.violation_count) * 10) % (max(e.violation_count) OVER ())) > (max(e.violation_count) OVER ()) OR (2 * (((100 * e.violation_count) * 10) % (max(e.violation_count) OVER ())) = (max(e.violation_count) OVER ()) AND (((100 * e.violation_count) * 10) // (max(e.violation_count) OVER ())) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS density_score,
    CASE WHEN coalesce(lower(trim(e.top_junction, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28)
           || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160))) IN ('no junction', 'unknown', ''), true)
         THEN 1.0 ELSE 1.8 END AS junction_multiplier,
    CASE WHEN a.n > 0 THEN ((((100 * a.pk) * 10) // (a.n) + CASE WHEN 2 * (((100 * a.pk) * 10) % (a.n)) > (a.n) OR (2 * (((100 * a.pk) * 10) % (a.n)) = (a.n) AND (((100 * a.pk) * 10) // (a.n)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) ELSE 0.0 END AS peak_hour_concentration,
    CASE WHEN a.n > 0 THEN ((((a.sev10) * 100) // (10 * a.n) + CASE WHEN 2 * (((a.sev10) * 100) % (10 * a.n)) > (10 * a.n) OR (2 * (((a.sev10) * 100) % (10 * a.n)) = (10 * a.n) AND (((a.sev10) * 100) // (10 * a.n)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0) ELSE 1.2 END AS vehicle_severity_avg,
    100.0 * e.road_capacity_loss_factor AS road_capacity_score,
    100.0 * e.choke_proximity_score AS choke_score
  FROM enriched_hotspots e LEFT JOIN act a ON a.junction_name = e.top_junction
)
SELECT cluster_id, junction_name, violation_count, density_score, junction_multiplier, peak_hour_concentration,
  vehicle_severity_avg, road_capacity_score, choke_score, road_class, nearby_poi_type,
  CAST(round_even(least(greatest(
      0.25 * CAST(density_score AS DECIMAL(18,1))
    + 0.15 * (20 * CAST(junction_multiplier AS DECIMAL(18,1)))
    + 0.15 * CAST(peak_hour_concentration AS DECIMAL(18,1))
    + 0.10 * (20 * CAST(vehicle_severity_avg AS DECIMAL(18,2)))
    + 0.20 * (100 * CAST(road_capacity_loss_factor AS DECIMAL(18,2)))
    + 0.15 * (100 * CAST(choke_proximity_score AS DECIMAL(18,3))), 0), 100), 1) AS DOUBLE) AS CII,
  peak_hour, peak_day, top_vehicle_type, top_violation
FROM h
