-- Enforcement Priority Index per hotspot with the profile forecast as the forecast term.
WITH f AS (SELECT junction_name, sum(predicted_violations) AS fsum FROM stand_in_forecast GROUP BY 1),
h AS (
  SELECT c.*, coalesce(f.fsum, 0) AS fsum,
    ((((100 * c.violation_count) * 10) // (max(c.violation_count) OVER ()) + CASE WHEN 2 * (((100 * c.violation_count) * 10) % (max(c.violation_count) OVER ())) > (max(c.violation_count) OVER ()) OR (2 * (((100 * c.violation_count) * 10) % (max(c.violation_count) OVER ())) = (max(c.violation_count) OVER ()) AND (((100 * c.violation_count) * 10) // (max(c.violation_count) OVER ())) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS violation_density_norm
  FROM cii c LEFT JOIN f USING (junction_name)
), s AS (
  SELECT *, CII AS congestion_impact_norm,
    CASE WHEN max(fsum) OVER () > 0 THEN ((((100 * fsum) * 10) // (max(fsum) OVER ()) + CASE WHEN 2 * (((100 * fsum) * 10) % (max(fsum) OVER ())) > (max(fsum) OVER ()) OR (2 * (((100 * fsum) * 10) % (max(fsum) OVER ())) = (max(fsum) OVER ()) AND (((100 * fsum) * 10) // (max(fsum) OVER ())) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) ELSE 0.0 END
      AS forecasted_violations_norm
  FROM h
), e AS (
  SELECT *, CAST(round_even(0.50 * CAST(violation_density_norm AS DECIMAL(18,1))
    + 0.35 * CAST(congestion_impact_norm AS DECIMAL(18,1))
    + 0.15 * CAST(forecasted_violations_norm AS DECIMAL(18,1)), 1) AS DOUBLE) AS EPI
  FROM s
)
SELECT cluster_id, CAST(row_number() OVER (ORDER BY EPI DESC, cluster_id) AS INTEGER) AS rank, junction_name, EPI,
  violation_density_norm, congestion_impact_norm, forecasted_violations_norm,
  'Deploy ' || CAST(least(6, greatest(1, ceil(violation_count / 2000))) AS INTEGER) || ' officers, ' || peak_day || ' '
    || peak_hour || ':00-' || (peak_hour + 2) || ':00, focus on ' || top_vehicle_type || ' ' || lower(top_violation)
    AS recommended_action
FROM e
