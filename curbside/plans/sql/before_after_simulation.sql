-- Peak-hour speed estimates for the ten hotspots with the highest CII.
WITH top AS (SELECT * FROM cii ORDER BY CII DESC, cluster_id LIMIT 10),
n AS (SELECT junction_name, hour, count(*) AS n FROM clean_violations WHERE junction_name IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT t.cluster_id, t.junction_name, t.peak_hour, coalesce(n.n, 0) AS violations_at_peak,
    0.8 * t.junction_multiplier * sqrt(greatest(coalesce(n.n, 0), 1)) AS f
  FROM top t LEFT JOIN n ON n.junction_name = t.junction_name AND n.hour = t.peak_hour
), v AS (SELECT *, greatest(35 - f, 5.0) AS cur FROM s),
p AS (SELECT *, greatest(35 - f / 4, cur) AS pred FROM v)
SELECT cluster_id, junction_name, peak_hour, violations_at_peak,
  round_even(cur * 10, 0) / 10 AS current_speed_kmh, round_even(pred * 10, 0) / 10 AS predicted_speed_kmh,
  round_even(100.0 * (pred - cur) / greatest(cur, 1.0) * 10, 0) / 10 AS improvement_pct, true AS is_estimated_metric
FROM p
