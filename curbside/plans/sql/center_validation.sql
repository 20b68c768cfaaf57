-- Violation load against policing presence per hotspot.
WITH m AS (SELECT max(violation_count) AS mv, max(center_count_mean) AS mc FROM hotspots),
d AS (
  SELECT h.cluster_id, h.top_junction, h.violation_count, h.center_count_mean,
    CASE WHEN m.mv > 0 THEN h.violation_count / m.mv ELSE 0.0 END AS density_norm,
    CASE WHEN m.mc > 0 THEN h.center_count_mean / m.mc ELSE 0.0 END AS center_norm
  FROM hotspots h, m
)
SELECT *, density_norm - center_norm AS divergence,
  CASE WHEN density_norm - center_norm > 0.2 THEN 'Under-policed Hotspot'
       WHEN density_norm - center_norm < -0.2 THEN 'Over-policed Easy Spot' ELSE 'Balanced' END AS status
FROM d
